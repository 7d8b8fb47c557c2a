"""Shuffle documents into shards in two passes, with bounded memory.

The first pass scatters records over buckets by a seeded hash, small enough for one task's
memory each. The second shuffles every bucket in place with Fisher-Yates and writes it.
Buckets laid end to end form one uniformly shuffled order, which is cut into shards whose
row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userpulse.session import work_dir

BUCKET_BYTES = 32 * 1024 * 1024
# Bytes that a record takes beside its text.
RECORD_BYTES = 16


def shuffled(n: int, seed: int, bucket: int) -> np.ndarray:
    """The numbers below ``n`` in Fisher-Yates order, the same for the same seed and bucket."""
    return np.random.default_rng([seed, bucket]).permutation(n)


def shard_and_slot(position: np.ndarray, shards: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut positions 0 to ``total`` - 1 into ``shards`` even stretches."""
    shard = position * shards // total
    return shard, position - -(-shard * total // shards)


def write_shards(
    docs: DataFrame, shards: int, seed: int = 17, folder: str | None = None, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all rows of ``docs`` into shuffled shards and return the written table.

    Files lie in ``folder``/shard=N, by default in a fresh folder of the shared work
    folder. Adds shard, slot (the row's place in its shard, from 0) and size (bytes of the
    text, none for null, plus a fixed record size); existing columns with these names are
    replaced. Equal rows stay separate rows. Rows are scattered by ``doc_id``, those without
    one by their text, so only rows that repeat it have to share a bucket. The order depends on the ids, the seed and
    the number of buckets alone.
    """
    folder = folder or work_dir(docs.sparkSession, "shards")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    rows = docs.select(*[c for c in docs.columns if c.lower() not in ("shard", "slot", "size")], size.alias("size"))
    total_bytes = rows.agg(F.sum("size")).first()[0] or 0
    buckets = max(4 * shards, -(-total_bytes // bucket_bytes))
    # Rows without an id are scattered by their text.
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text))), F.lit(buckets)).cast("int")
    spare = "_" * max(map(len, rows.columns)) + "_bucket"
    # One number for each bucket reaches the driver and, as bucket starts, the tasks.
    counts = np.zeros(buckets + 1, dtype=np.int64)
    for r in rows.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[r["bucket"] + 1] = r["count"]
    starts = np.cumsum(counts)
    total = int(starts[-1])
    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffle(key: tuple, records: pa.Table) -> pa.Table:
        number = key[0].as_py()
        records = records.drop_columns([spare])
        # Rows arrive in no fixed order.
        records = records.sort_by([(doc_id, "ascending"), ("size", "ascending"), (text, "ascending")]).take(shuffled(len(records), seed, number))
        shard, slot = shard_and_slot(starts[number] + np.arange(len(records)), shards, total)
        return records.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    rows.withColumn(spare, bucket).groupBy(spare).applyInArrow(shuffle, schema).write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder).select(*schema.names)
