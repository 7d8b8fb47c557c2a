"""Deduplication of lines that many documents share, against levelled sorted runs.

Documents are taken in batches from the largest ids down. The hashes of lines already
given a keeper lie in runs, tables sorted by hash. Each batch anti-joins the runs by
merging: a line they lack gets its keeper from this batch and is added as a new run. When a
level has collected several runs they are merged into one run of the next level, so a
batch always meets few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.llm.tables import LOWER, SPACE_CHARS, UPPER, carried, stored

MIN_CHARS, MIN_DOCS = 40, 5
BATCHES, RUNS_PER_LEVEL = 6, 3


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE_CHARS)), UPPER, LOWER)


def _hashes(lines: Column, min_chars: int) -> Column:
    """For each line the hash pair of its key, or null if the key is too short to count."""
    # Two independent 64-bit hashes: at 10 ** 12 lines a clash is still unlikely.
    hashed = lambda key: F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))
    return F.transform(F.transform(lines, line_key), hashed)


class SortedRuns:
    """Runs of (hash, keeper) by level; every hash lies in one run only."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def missing(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose hash no run has."""
        return reduce(lambda rest, run: rest.join(run.hint("merge"), "hash", "left_anti"), self.runs(), batch)

    def add(self, rows: DataFrame, level: int = 0) -> None:
        """Write ``rows`` as a run, then merge the level into the next if it is full."""
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(rows.repartition("hash").sortWithinPartitions("hash"), "line-run"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self.add(reduce(DataFrame.unionByName, full), level + 1)


def shared_lines(lines: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """(hash, keeper): the keeper of every line hash found in ``min_docs`` documents or more.

    ``lines`` has a row (doc_id, hash) for each document and hash. Only one row for each
    hash and batch takes part in the joins, however many documents share a line.
    """
    step = lines.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = step["low"] or 0, step["high"] or 0
    # Batches are equal ranges of ids, the last ids first.
    width = (high - low) // batches + 1
    batch = F.expr(f"cast(({high} - doc_id) div {width} as int)")
    held = lines.groupBy("hash", batch.alias("batch")).agg(F.max("doc_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
    frequent = held.groupBy("hash").agg(F.sum("n").alias("n"), F.collect_list(F.struct("batch", "keeper")).alias("held")).where(F.col("n") >= min_docs)
    by_batch = stored(frequent.select("hash", F.inline("held")), "frequent-lines")
    runs = SortedRuns()
    for number in range(batches):
        runs.add(runs.missing(by_batch.where(F.col("batch") == number).select("hash", "keeper")))
    return reduce(DataFrame.unionByName, runs.runs())


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Replace the text of every document by what is left after line deduplication.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents stays only in the document with the largest id among them.
    Adds n_lines (before) and n_dropped. A null or empty text has one empty line and comes
    back empty. Documents are told apart by ``doc_id``, an integer: rows that repeat an id
    count as one document, and rows without an id keep all their lines. Existing columns
    with the added names are replaced.
    """
    added = ["n_lines", "n_dropped"]
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    # Rows may repeat an id with another text, so places of lines belong to an id and a text.
    version = F.xxhash64(text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), version.alias("_version"), carried(docs, [*added, text]).alias("_doc"), lines.alias("_lines"))
    # Computed before lines are taken apart, or every line would carry the whole text.
    hashed = docs.where(F.col(doc_id).isNotNull() & (F.length(text) >= min_chars)).select(
        F.col(doc_id).cast("long").alias("doc_id"), version.alias("version"), _hashes(lines, min_chars).alias("hashes")
    )
    placed = hashed.select("doc_id", "version", F.posexplode("hashes").alias("place", "hash"))
    found = placed.where(F.col("hash").isNotNull()).groupBy("doc_id", "hash").agg(F.collect_list(F.struct("version", "place")).alias("places"))
    found = stored(found, "line-hashes")
    keepers = shared_lines(found.select("doc_id", "hash"), min_docs, batches)
    gone = found.join(keepers, "hash").where(F.col("doc_id") != F.col("keeper")).select("doc_id", F.inline("places"))
    gone = gone.distinct().groupBy("doc_id", F.col("version").alias("_version")).agg(F.array_sort(F.collect_list("place")).alias("_gone"))
    # One byte for each line up to the last dropped one, so that a line is looked up at once.
    before = lambda i: F.coalesce(F.get("_gone", i - 1), F.lit(-1))
    marks = F.transform(F.sequence(F.lit(0), F.size("_gone") - 1), lambda i: F.concat(F.repeat(F.lit("-"), F.get("_gone", i) - before(i) - 1), F.lit("x")))
    marked = gone.select("doc_id", "_version", F.size("_gone").cast("long").alias("_n"), F.encode(F.array_join(marks, ""), "UTF-8").alias("_marks"))
    out = rows.join(marked, ["doc_id", "_version"], "left")
    stays = lambda line, i: F.substr("_marks", i + 1, F.lit(1)) != F.lit(b"x")
    left = F.when(F.col("_marks").isNull(), F.col("_lines")).otherwise(F.filter("_lines", stays))
    whole = [F.array_join(left, "\n").alias(c) if c == text else F.col(f"_doc.`{c}`") for c in docs.columns if c.lower() not in added]
    return out.select(*whole, F.size("_lines").cast("long").alias("n_lines"), F.coalesce("_n", F.lit(0)).cast("long").alias("n_dropped"))
