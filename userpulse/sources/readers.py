"""Scans and sinks: typed reads of the attempt log, catalogue and payments, and writers.

Reads use the declared schema, so Catalyst prunes every other column at the Parquet scan.
Spark would read a column that some part file lacks as NULL, so the schema of every part is
first compared with the declared one.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userpulse.sources import schemas


# Marks a source as a database of named tables.
DATABASE = "database:"
FOOTER_READERS = 32


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an incompatible type."""


# Stored type -> declared types it may be read as without losing information.
_WIDENINGS = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.IntegerType, T.LongType),
    T.IntegerType: (T.LongType,),
    T.FloatType: (T.DoubleType,),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if isinstance(declared, T.DecimalType) and isinstance(stored, (T.IntegerType, T.LongType)):
        return declared.precision - declared.scale >= (10 if isinstance(stored, T.IntegerType) else 19)
    return isinstance(declared, _WIDENINGS.get(type(stored), ()))


def mismatches(stored: T.StructType, schema: T.StructType) -> list[str]:
    """What keeps a table stored as ``stored`` from being read as ``schema``."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    return problems


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` with their declared types, or raise SchemaMismatch."""
    if problems := mismatches(df.schema, schema):
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_files(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """The Parquet table at ``path``, read as ``schema``; SchemaMismatch if any of its files does not fit.

    Only the files' footers are read for the check, many at a time.
    """
    table = spark.read.schema(schema).parquet(path)
    files = [unquote(f) for f in table.inputFiles()]
    # Columns that folders hold in their names, as in day=2024-09-02, are not in the files.
    in_folder = any(os.path.basename(f) != os.path.basename(path) for f in files)
    reader = spark.read.option("basePath", path) if in_folder else spark.read
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        stored = list(pool.map(lambda file: reader.parquet(file).schema, files))
    for file, found in zip(files, stored, strict=True):
        if problems := mismatches(found, schema):
            raise SchemaMismatch(f"{name}: {os.path.basename(file)}: " + "; ".join(problems))
    return table.select(*[f.name for f in schema.fields])


def read_table(spark: SparkSession, source: str, schema: T.StructType, name: str) -> DataFrame:
    """The table ``name`` of ``source``: a folder of Parquet tables, or a database named as ``database:NAME``."""
    if source.startswith(DATABASE):
        return conform(spark.table(f"{source.removeprefix(DATABASE)}.{name}"), schema, name)
    return read_files(spark, os.path.join(source, f"{name}.parquet"), schema, name)


def read_submits(spark: SparkSession, source: str) -> DataFrame:
    """The attempt log, one row per graded attempt, typed as declared."""
    return read_table(spark, source, schemas.SUBMITS, "submits")


def read_tasks(spark: SparkSession, source: str) -> DataFrame:
    """The task catalogue, typed as declared; repeated and conflicting rows are kept."""
    return read_table(spark, source, schemas.TASKS, "tasks")


def read_payments(spark: SparkSession, source: str) -> DataFrame:
    """Subscription charges and refunds, typed as declared."""
    return read_table(spark, source, schemas.PAYMENTS, "payments")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing what the same job wrote there before."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_training_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Export a training set as CSV with a header row, in the frame's order.

    Spark writes one file per partition; the sort on (user_id, day) is a global range
    sort, so reading the part files in name order gives the rows in key order.
    """
    df.write.mode("overwrite").option("header", True).option("compression", compression).csv(path)


def read_training_csv(
    spark: SparkSession, path: str, schema: T.StructType = schemas.TRAINING
) -> DataFrame:
    """Load an exported training file by its header, with the declared column types."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    header = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"training file: missing columns {', '.join(missing)}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
