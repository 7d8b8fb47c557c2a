"""Students grouped by value: scores from 1 to 5 for recency, frequency and money, and churn by payment method."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day, trimmed
from userpulse.operators import panel as P
from userpulse.operators import rollups
from userpulse.operators import windows as W
from userpulse.operators.panel import Calendar
from userpulse.plans.rfm import rfm_from_panel
from userpulse.session import stored

SPEND = "decimal(22,2)"
SCORES = 5


def score_limits(table: DataFrame, better: dict[str, Column], scores: int = SCORES) -> dict[str, list[tuple[int, object]]]:
    """For each measure, the scores that occur and the smallest value that earns each.

    A value's score depends on the share of rows with a smaller value. Distinct values are
    counted, dealt to tasks by range and summed up from the counts of earlier ranges, so no
    task orders a whole measure; a few numbers per measure reach the driver.
    """
    values = table.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.cast(SPEND).alias("value")) for m, v in better.items()])))
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(counted.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()), "measure-values")
    earlier = Window.partitionBy("measure").orderBy("part")
    parts = ranged.groupBy("measure", "part").agg(F.sum("n").alias("size"))
    parts = parts.select("measure", "part", (F.sum("size").over(earlier) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy("measure")).alias("total"))
    inside = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value")) - F.col("n")
    worse = ranged.withColumn("inside", inside).join(parts, ["measure", "part"])
    score = 1 + F.floor(scores * (F.col("before") + F.col("inside")) / F.col("total")).cast("int")
    limits: dict[str, list[tuple[int, object]]] = {m: [] for m in better}
    for row in worse.groupBy("measure", score.alias("score")).agg(F.min("value").alias("least")).collect():
        limits[row["measure"]].append((row["score"], row["least"]))
    return limits


def rfm_segments(submits: DataFrame, payments: DataFrame, score_day: dt.date, days: int = 90) -> DataFrame:
    """Every student's recency, frequency and spend on ``score_day``, each scored from 1 to 5 (best).

    Frequency and spend cover the ``days`` calendar dates ending with ``score_day``. Equal
    values get equal scores.
    """
    end, start = F.lit(score_day), F.lit(score_day - dt.timedelta(days=days - 1))
    day = to_day("timestamp")
    active = submits.where(F.col("submit").isNotNull() & (day <= end)).groupBy("user_id").agg(
        F.datediff(end, F.max(day)).cast("long").alias("days_offline"), F.count_if(day >= start).alias("attempts")
    )
    paid = payments.where(to_day("paid_at").between(start, end)).dropDuplicates(["payment_id"]).groupBy("user_id").agg(F.sum("amount").alias("paid"))
    table = active.join(paid, "user_id", "left").select("user_id", "days_offline", "attempts", F.coalesce("paid", F.lit(0)).cast(SPEND).alias("spend"))
    table = stored(table, "student-values")
    better = {"recency_score": -F.col("days_offline"), "frequency_score": F.col("attempts"), "monetary_score": F.col("spend")}
    limits = score_limits(table, better)
    scored = [F.greatest(F.lit(1), F.lit(1), *[F.when(better[m] >= least, s) for s, least in limits[m]]).cast("int").alias(m) for m in better]
    return table.select("*", *scored)


def payment_method(method: Column) -> Column:
    """A payment method in one spelling; 'unknown' where none is given."""
    plain = F.lower(trimmed(F.translate(method, "_", " ")))
    return F.when(F.coalesce(plain, F.lit("")) == "", "unknown").when(plain == "карта", "card").otherwise(plain)


def churn_by_payment_method(submits: DataFrame, payments: DataFrame, window: int = 14) -> DataFrame:
    """Churn rate per observed date, split by the method of each student's latest payment.

    Refunds are no payments. Counts of churned students are NULL until ``window`` observed
    dates have followed. Payments ride on the same per-student panel as the churn label.
    """
    calendar = Calendar.of(submits)
    daily = rollups.daily_activity(submits).select("user_id", "day", "n_submits", "n_solved")
    # Payments made before the log begins count from its first date on.
    day = F.greatest(to_day("paid_at"), F.lit(calendar.lo).cast("date"))
    latest = payments.where(~F.coalesce(F.col("amount") < 0, F.lit(False))).groupBy("user_id", day.alias("day")).agg(
        F.max(F.struct("paid_at", "payment_id", "method")).alias("paid")
    )
    panel = P.expand_panel([daily, latest], calendar, P.CONTINUOUS, fill={"n_submits": 0, "n_solved": 0}, users_from_first=True)
    panel = P.keep_observed(panel.withColumn("paid", F.max("paid").over(W.running())), calendar)
    table = rfm_from_panel(panel, window, keep=("paid",)).where("days_offline is not null and paid is not null")
    counts = table.groupBy("day", payment_method(F.col("paid.method")).alias("method")).agg(
        F.count(F.lit(1)).alias("students"), F.count_if(F.col("target_14d") == 1).alias("churned")
    )
    known = F.col("day") <= F.lit(calendar.last_settled(window)).cast("date")
    return counts.withColumn("churned", F.when(known, F.col("churned"))).withColumn("churn_rate", F.col("churned") / F.col("students"))
