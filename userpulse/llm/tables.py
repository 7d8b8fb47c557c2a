"""Helpers shared by the corpus operations: stored intermediates and carried columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.session import work_dir

# What separates words: the ASCII white space characters.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared work folder and read it back.

    Later steps then neither recompute it nor depend on any executor that made it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(df: DataFrame, added: list[str]):
    """All columns of ``df`` as one struct, without those an operation is about to add.

    Carrying the caller's columns inside a struct keeps their names apart from the
    operation's own, whatever they are called. Names compare without regard to case.
    """
    taken = {name.lower() for name in added}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return F.struct(*kept) if kept else F.struct(F.lit(True).alias("_row"))


def words(text):
    """The words of a text column, in order (null: none)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")
