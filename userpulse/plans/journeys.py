"""How students move through the platform: sessions, first success, giving up and leaving.

The log is reduced to one row per student, student and task, or student and date before
anything is ordered or joined, so the work of a very active student is combined early.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators import rollups
from userpulse.operators.panel import Calendar, dealt

SESSION_GAP = dt.timedelta(minutes=30)


def study_sessions(submits: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per study session: attempts of a student that follow each other within ``gap``.

    Re-delivered attempts count once. Sessions are found within each date first and then
    joined across midnight, so no task orders more than one student's date. What is left per
    student to join is bounded by the calendar, and a session's task set by the catalogue.
    """
    attempts = submits.count()
    once = dealt(rollups.with_day(submits), "user_id", "day", rows=attempts).dropDuplicates(["user_id", "day", "submit_id"])
    in_day = Window.partitionBy("user_id", "day").orderBy("timestamp")

    def opens(start: str, previous_end):
        return F.when(previous_end.isNull() | (F.col(start) > previous_end + F.lit(gap)), F.col(start))

    marked = once.withColumn("opened", opens("timestamp", F.lag("timestamp").over(in_day)))
    parts = (
        marked.withColumn("start", F.max("opened").over(in_day))
        .groupBy("user_id", "day", "start")
        .agg(
            F.max("timestamp").alias("end"),
            F.count(F.lit(1)).alias("attempts"),
            F.collect_set("task_id").alias("tasks"),
            F.count_if("is_solved").alias("solved"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("start")
    joined = dealt(parts, "user_id", rows=attempts).withColumn("opened", opens("start", F.lag("end").over(by_user)))
    sessions = (
        joined.withColumn("session_start", F.max("opened").over(by_user))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("end").alias("session_end"),
            F.sum("attempts").alias("attempts"),
            F.size(F.array_distinct(F.flatten(F.collect_list("tasks")))).cast("long").alias("tasks"),
            F.sum("solved").alias("solved"),
        )
    )
    seconds = (F.col("session_end") - F.col("session_start")).cast("interval second").cast("decimal(18,6)")
    return sessions.select(
        "user_id", "session_start", "session_end", (seconds.cast("double") / 60).alias("minutes"), "attempts", "tasks", "solved"
    )


def churn_survival(submits: DataFrame, window: int = 14) -> DataFrame:
    """Share of students still with the platform after each number of days (Kaplan-Meier).

    A lifetime runs from the first to the last active date and has ended if ``window``
    observed dates follow it; others are still open and only count while they last.
    """
    settled = F.lit(Calendar.of(submits).last_settled(window)).cast("date")
    day = to_day("timestamp")
    spans = submits.where(F.col("submit").isNotNull()).groupBy("user_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    ends = spans.groupBy(F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("left"), F.count_if(F.col("last") <= settled).alias("churned")
    )
    # One row per lifetime, so at most one for each date of the log.
    table = ends.agg(F.max("days").alias("longest"), F.map_from_entries(F.collect_list(F.struct("days", F.struct("left", "churned")))).alias("ends"))
    rows = table.select(F.explode(F.sequence(F.lit(0), "longest")).alias("days"), "ends").select(
        "days", *[F.coalesce(F.try_element_at("ends", F.col("days"))[c], F.lit(0)).alias(c) for c in ("left", "churned")]
    )
    ordered = Window.partitionBy(F.lit(0)).orderBy("days")
    at_risk = rows.withColumn("at_risk", F.sum("left").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stays = F.product(1 - F.col("churned") / F.col("at_risk")).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("days", "at_risk", "churned", stays.alias("survival"))


def quit_tasks(submits: DataFrame, window: int = 14) -> DataFrame:
    """Per task: students who tried it, and those who quit the platform after it.

    A student has quit if ``window`` observed dates follow their last attempt.
    """
    settled = F.lit(Calendar.of(submits).last_settled(window)).cast("date")
    latest = F.max(F.struct("timestamp", "submit_id", F.coalesce("is_solved", F.lit(False)).alias("solved")))
    pairs = submits.where(F.col("submit").isNotNull()).groupBy("user_id", "task_id").agg(latest.alias("at"))
    # A student has at most one row per task here.
    is_last = F.col("at") == F.max("at").over(Window.partitionBy("user_id"))
    flagged = pairs.select("task_id", "at", (is_last & (to_day("at.timestamp") <= settled)).alias("quit"))
    counts = flagged.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("quit").alias("quits"), F.count_if(F.col("quit") & ~F.col("at.solved")).alias("unsolved_quits")
    )
    return counts.withColumn("quit_rate", F.col("quits") / F.col("students"))


def time_to_first_solve(submits: DataFrame) -> DataFrame:
    """Per weekly cohort and number of days: students who first solved a task that long after starting.

    ``solved_share`` is cumulative, and NULL where the cohort's late joiners have not had
    that many days yet.
    """
    day = to_day("timestamp")
    users = submits.groupBy("user_id").agg(F.min(day).alias("start"), F.min(F.when(F.col("is_solved"), day)).alias("solve"), F.max(day).alias("last"))
    cohort = F.date_trunc("week", "start").cast("date")
    counts = users.groupBy(cohort.alias("cohort_week"), F.datediff("solve", "start").alias("days")).agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"))
    solved_on = F.map_from_entries(F.collect_list(F.when(F.col("days").isNotNull(), F.struct("days", "n"))))
    # One row per cohort from here on, then one per cohort and date of the log.
    cohorts = counts.groupBy("cohort_week").agg(F.sum("n").alias("students"), solved_on.alias("solved_on"), F.max("last").alias("last"))
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), F.datediff("last", "cohort_week"))).alias("days"))
    solved = grid.withColumn("solved", F.coalesce(F.try_element_at("solved_on", F.col("days")), F.lit(0)))
    so_far = F.sum("solved").over(Window.partitionBy("cohort_week").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    all_had_it = F.date_add("cohort_week", F.col("days") + 6) <= F.col("last")
    return solved.select("cohort_week", "days", "students", "solved", F.when(all_had_it, so_far / F.col("students")).alias("solved_share"))
