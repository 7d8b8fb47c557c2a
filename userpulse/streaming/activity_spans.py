"""Alerts from live logs: students who fall silent, and payments that nobody studies after.

Both ask whether a student made an attempt within some time. For that it is enough to know
each student's spans of activity: runs of attempts that follow each other within this time.
A new attempt lengthens a span, joins two, opens one or changes nothing, in whatever order
attempts arrive and however often. So no row comes too late, and a student holds few rows
however many attempts they make.

Each micro-batch writes the spans after it to a folder of its own, with the alerts that it
raises and those that it withdraws because a late attempt disproves them. It reads only the
folders of the batch before. A batch that is repeated after a failure therefore writes the
same rows to the same place: no alert is lost or raised twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.sources import schemas
from userpulse.streaming.activity_stream import CHECKPOINT, CHANGES, read_stream

SPANS = "user_id bigint, start timestamp_ntz, end timestamp_ntz"
CLOCK = "now timestamp_ntz"
PAYMENTS = "payment_id bigint, user_id bigint, paid_at timestamp_ntz, amount decimal(12,2)"
SILENCES = "user_id bigint, silent_since timestamp_ntz, alert_at timestamp_ntz"


def join_spans(spans: DataFrame, within: dt.timedelta) -> DataFrame:
    """Join the spans (user_id, start, end) of each student that lie ``within`` this time of each other."""
    by_start = Window.partitionBy("user_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("start") > reached + F.lit(within)), F.col("start"))
    first = F.max("opened").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.withColumn("opened", opens).withColumn("first", first).groupBy("user_id", "first").agg(F.max("end").alias("end")).select("user_id", F.col("first").alias("start"), "end")


def spans_of(attempts: DataFrame, within: dt.timedelta) -> DataFrame:
    """The spans of activity in a table of attempts (user_id, timestamp, submit).

    Attempts are combined within each date first, so that a very active student brings few rows.
    """
    made = attempts.where(F.col("submit").isNotNull())
    # Within a day, attempts are never further apart than a day.
    step = to_day("timestamp") if within >= dt.timedelta(days=1) else F.col("timestamp")
    days = made.groupBy("user_id", step.alias("day")).agg(F.min("timestamp").alias("start"), F.max("timestamp").alias("end"))
    return join_spans(days.drop("day"), within)


class BatchTables:
    """The tables that each micro-batch leaves under ``root``, one folder for each batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, table: str, batch: int) -> str:
        return f"{self.root}/{table}/batch={batch}"

    def read(self, table: str, schema: str, batch: int) -> DataFrame:
        """The table after ``batch``; before the first batch it is empty."""
        return self.spark.read.schema(schema).parquet(self.path(table, batch)) if batch >= 0 else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, table: str, batch: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(table, batch))
        return self.spark.read.schema(df.schema).parquet(self.path(table, batch))

    def last(self, table: str) -> int:
        """The number of the last batch that wrote ``table``."""
        return self.spark.read.parquet(f"{self.root}/{table}").agg(F.max("batch")).first()[0]

    def write_changes(self, before: DataFrame, after: DataFrame, batch: int) -> None:
        """Write the rows that ``after`` adds to ``before``, and those it lacks, marked as withdrawn."""
        raised = after.exceptAll(before).withColumn("withdrawn", F.lit(False))
        self.write(raised.unionByName(before.exceptAll(after).withColumn("withdrawn", F.lit(True))), CHANGES, batch)


def silences(spans: DataFrame, clock: DataFrame, after: dt.timedelta) -> DataFrame:
    """Spans whose student stayed silent for ``after``, as far as ``clock`` (now) tells."""
    # The clock is one row.
    due = spans.join(F.broadcast(clock), F.col("end") + F.lit(after) <= F.col("now"))
    return due.select("user_id", F.col("end").alias("silent_since"), (F.col("end") + F.lit(after)).alias("alert_at"))


def unused(payments: DataFrame, spans: DataFrame) -> DataFrame:
    """Payments that no attempt follows within the time by which ``spans`` were joined.

    That time is part of ``payments`` as ``until``.
    """
    span = spans.select(F.col("user_id").alias("_user"), "start", "end")
    used = (F.col("user_id") == F.col("_user")) & (F.col("end") >= F.col("paid_at")) & (F.col("start") <= F.col("until"))
    return payments.join(span, used, "left_anti")


def _clock(tables: BatchTables, attempts: DataFrame, batch: int) -> DataFrame:
    """The latest timestamp seen up to and with this batch."""
    return tables.write(tables.read("clock", CLOCK, batch - 1).unionByName(attempts.select(F.col("timestamp").alias("now"))).agg(F.max("now").alias("now")), "clock", batch)


def _run(stream: DataFrame, root: str, each: Callable[[DataFrame, int], None]) -> None:
    """Take everything available through ``each`` batch, going on where an earlier call ended."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/{CHECKPOINT}").foreachBatch(each)
    writer.trigger(availableNow=True).start().awaitTermination()


def run_silence_alerts(spark: SparkSession, submits: str, root: str, after: dt.timedelta, files_per_batch: int | None = None) -> DataFrame:
    """Follow the attempt log ``submits`` and return the alerts that stand: students silent for ``after``.

    Alerts are raised as soon as the log's latest timestamp shows that the time is over. An
    attempt exactly at its end still counts. ``root``/changes holds what each batch raised
    and withdrew.
    """
    tables = BatchTables(spark, root)

    def each(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        before = tables.read("spans", SPANS, number - 1)
        spans = tables.write(join_spans(before.unionByName(spans_of(batch, after)), after), "spans", number)
        clock = _clock(tables, batch, number)
        tables.write_changes(silences(before, tables.read("clock", CLOCK, number - 1), after), silences(spans, clock, after), number)
        batch.unpersist()

    _run(read_stream(spark, submits, schemas.SUBMITS, files_per_batch), root, each)
    last = tables.last("spans")
    return silences(tables.read("spans", SPANS, last), tables.read("clock", CLOCK, last), after)


def run_unused_payments(spark: SparkSession, submits: str, payments: str, root: str, within: dt.timedelta, files_per_batch: int | None = None) -> DataFrame:
    """Follow both logs and return the payments whose student made no attempt ``within`` this time.

    Refunds are left out; a payment delivered again counts once. Payments that an attempt
    follows are settled for good, so only the others are kept from batch to batch.
    """
    tables = BatchTables(spark, root)
    attempts = read_stream(spark, submits, schemas.SUBMITS, files_per_batch).select("user_id", "timestamp", "submit")
    paid = read_stream(spark, payments, schemas.PAYMENTS, files_per_batch).where("amount is null or amount >= 0").select("payment_id", "user_id", "paid_at", "amount")
    either = attempts.unionByName(paid, allowMissingColumns=True)
    until = (F.col("paid_at") + F.lit(within)).alias("until")

    def reported(open_payments: DataFrame, clock: DataFrame) -> DataFrame:
        return open_payments.select("*", until).join(F.broadcast(clock), F.col("until") <= F.col("now")).select(*open_payments.columns)

    def each(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        made, new = batch.where("payment_id is null"), batch.where("payment_id is not null").select(*paid.columns)
        before = tables.read("payments", PAYMENTS, number - 1)
        spans = tables.write(join_spans(tables.read("spans", SPANS, number - 1).unionByName(spans_of(made, within)), within), "spans", number)
        every = before.unionByName(new).dropDuplicates(["payment_id"]).select("*", until)
        left = tables.write(unused(every, spans).drop("until"), "payments", number)
        clock = _clock(tables, made, number)
        tables.write_changes(reported(before, tables.read("clock", CLOCK, number - 1)), reported(left, clock), number)
        batch.unpersist()

    _run(either, root, each)
    last = tables.last("payments")
    return reported(tables.read("payments", PAYMENTS, last), tables.read("clock", CLOCK, last))
