"""Exact deduplication through an extendible-hash index kept in shared files.

Every distinct text has one entry in the index, addressed by the leading bits of its hash.
A directory maps those bits to buckets: while a bucket holds too many entries, the
directory looks at one more bit there and the bucket splits in two. Texts go to the bucket
that the directory names, and copies are found there, by hash and then by their bytes.
Different texts with one hash are chained. Tasks own ranges of buckets and write their files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.llm.tables import carried
from userpulse.session import work_dir

# Entries that a bucket may hold before it splits.
BUCKET_ENTRIES = 100_000
# The directory's size is bounded by two to this power.
MAX_DEPTH = 16


def split_buckets(sizes: dict[int, int], capacity: int, depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of each directory slot, given the entries per slot of a full directory.

    Buckets carry the number of the first slot they cover. At full depth a bucket may
    exceed ``capacity``, since the directory has no more bits to split it by.
    """
    directory = [0] * (1 << depth)
    waiting = [(0, 1 << depth)]
    while waiting:
        start, width = waiting.pop()
        if width > 1 and sum(sizes.get(slot, 0) for slot in range(start, start + width)) > capacity:
            waiting += [(start, width // 2), (start + width // 2, width // 2)]
        else:
            directory[start : start + width] = [start] * width
    return directory


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_index(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", capacity: int = BUCKET_ENTRIES, key: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Write the index of all texts to ``folder`` and return it.

    One row per distinct text: bucket, text_hash, chain (0 unless other texts share the
    hash), text_sha256, keep_id (largest doc_id) and group_size. A bucket holds up to
    ``capacity`` different hashes. Copies are combined before they are shuffled, so a text
    that fills a third of the table is no hot spot. A null text counts as empty; ``folder``
    must not exist yet. ``key`` makes the 64-bit hash of a text.
    """
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), key(whole).alias("text_hash"))
    hashes = keyed.select("text_hash").distinct()
    # At most 2 ** MAX_DEPTH small rows, here and in the directory.
    sizes = {r["slot"]: r["count"] for r in hashes.groupBy(_slot(F.col("text_hash")).alias("slot")).count().collect()}
    directory = spark.createDataFrame(list(enumerate(split_buckets(sizes, capacity))), "slot int, bucket int")
    routed = keyed.withColumn("slot", _slot(F.col("text_hash"))).join(F.broadcast(directory), "slot")
    entries = (
        routed.groupBy("bucket", "text_hash", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "text_hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    chained = F.row_number().over(Window.partitionBy("bucket", "text_hash").orderBy("text_sha256")) - 1
    index = entries.repartitionByRange("bucket", "text_hash").select("bucket", "text_hash", chained.alias("chain"), "text_sha256", "keep_id", "group_size")
    index.write.partitionBy("bucket").parquet(f"{folder}/buckets")
    return spark.read.schema(index.schema).parquet(f"{folder}/buckets").select(*index.columns)


def mark_duplicates(docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row of ``docs``.

    Of rows with equal texts the one with the largest doc_id is kept; a doc_id that occurs
    twice with one text keeps both rows, as nothing tells them apart. A group in which every
    doc_id is null has a null keep_id and keeps its rows. The index goes to ``folder``, by
    default a fresh one in the shared work folder; documents find their entry there by hash
    and SHA-256. Existing columns with the added names are replaced.
    """
    index = build_index(docs, folder or work_dir(docs.sparkSession, "text-index"), doc_id, text, capacity)
    whole = F.coalesce(F.col(text), F.lit(""))
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    rows = docs.select(carried(docs, added).alias("_doc"), F.col(doc_id).alias("_id"), F.xxhash64(whole).alias("text_hash"), F.sha2(whole, 256).alias("text_sha256"))
    return rows.join(index.select("text_hash", "text_sha256", "keep_id", "group_size"), ["text_hash", "text_sha256"]).select(
        "_doc.*", "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
