"""Structured Streaming jobs over the attempt log.

Both jobs read the log as a stream of Parquet files with the declared schema and write what
each micro-batch changes to a log: one folder per batch id, overwritten if the batch is
replayed after a failure, so a restart neither loses nor double-counts a row.

* Daily activity adds up counts per user, day and task. Each batch writes the counts of its
  own rows, and the current rollup is their sum. No state is kept and no row comes too late.
* User recency keeps one state row per user: first and last timestamp, running counts and
  the set of active days (bounded by the calendar). The current table is the latest version
  of every user across the batch folders (:func:`current_rows`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from userpulse.functions.columns import to_day
from userpulse.sources import schemas

CHANGES = "changes"
CHECKPOINT = "_checkpoint"


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """A table as a stream of Parquet files in folder ``source``, in arrival order.

    ``pattern`` restricts the files read (for example ``submits*.parquet`` in a folder that
    also holds other tables).
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def daily_counts(attempts: DataFrame) -> DataFrame:
    """Attempts and successes of each user per day and task."""
    return attempts.groupBy("user_id", to_day("timestamp").alias("day"), "task_id").agg(F.count("submit").alias("n_submits"), F.count_if("is_solved").alias("n_solved"))


def user_recency_updates(stream: DataFrame) -> DataFrame:
    """Running per-user first/last activity, attempt and success counts and active days."""
    return stream.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("is_solved").alias("solved"),
        F.size(F.collect_set(F.to_date("timestamp"))).cast("long").alias("active_days"),
    )


def start(
    updates: DataFrame, out_dir: str, reduce: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Write what each batch of ``updates`` changes, after ``reduce``, to the log under ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch) if reduce else batch
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, CHANGES, f"batch={batch_id}"))

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out_dir, CHECKPOINT)).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest version of every key in the upsert log."""
    log = spark.read.parquet(os.path.join(out_dir, CHANGES))
    values = [c for c in log.columns if c not in (*keys, "batch")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def summed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily rollup of everything that the batches under ``out_dir`` counted."""
    counts = spark.read.parquet(os.path.join(out_dir, CHANGES))
    return counts.groupBy("user_id", "day").agg(F.sum("n_submits").alias("n_submits"), F.count_distinct("task_id").alias("n_tasks"), F.sum("n_solved").alias("n_solved"))


def run_daily_activity(spark: SparkSession, source: str, out_dir: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available under ``source`` and return the current daily rollup."""
    start(read_stream(spark, source, schemas.SUBMITS, files_per_batch, pattern), out_dir, daily_counts).awaitTermination()
    return summed_days(spark, out_dir)


def run_user_recency(spark: SparkSession, source: str, out_dir: str, pattern: str | None = None) -> DataFrame:
    """Process everything available under ``source`` and return the current per-user table."""
    start(user_recency_updates(read_stream(spark, source, schemas.SUBMITS, pattern=pattern)), out_dir).awaitTermination()
    return current_rows(spark, out_dir, ["user_id"])
