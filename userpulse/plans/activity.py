"""Activity rollups, dense panels and data-quality reports over the attempt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators import panel as P
from userpulse.operators import rollups
from userpulse.operators.panel import Calendar

COUNTS = ["n_submits", "n_tasks", "n_solved"]
ZEROS = {c: 0 for c in COUNTS}


def daily_activity(submits: DataFrame) -> DataFrame:
    """Attempts (non-NULL attempt numbers), distinct tasks and successes per active user-day."""
    return rollups.daily_activity(submits).select("user_id", "day", *COUNTS).orderBy("user_id", "day")


def daily_activity_rows(submits: DataFrame) -> DataFrame:
    """As :func:`daily_activity`, but counting every attempt row, NULL attempt numbers included."""
    return rollups.daily_activity(submits, count_rows=True).select("user_id", "day", *COUNTS)


def dense_activity(submits: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Daily rollup for every user on every observed date, zero where the user was silent."""
    calendar = calendar or Calendar.of(submits)
    panel = P.expand_panel(rollups.daily_activity(submits), calendar, P.OBSERVED, fill=ZEROS)
    return panel.select("user_id", "day", *COUNTS).orderBy("user_id", "day")


def dense_activity_continuous(submits: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Guarded daily counts for every user on every date from the first to the last day."""
    calendar = calendar or Calendar.of(submits)
    panel = P.expand_panel(rollups.guarded_daily_activity(submits), calendar, P.CONTINUOUS, fill=ZEROS)
    return panel.select("user_id", "day", *COUNTS)


def calendar_gaps(spark: SparkSession, submits: DataFrame) -> DataFrame:
    """Dates inside the log's span with no attempt at all."""
    return P.calendar_gaps(spark, Calendar.of(submits))


def user_day_grid(submits: DataFrame, kind: str = P.OBSERVED) -> DataFrame:
    """Every user x calendar date, with ``active`` marking days the user has rows."""
    return P.user_day_grid(submits, Calendar.of(submits), kind)


def daily_active_users(submits: DataFrame) -> DataFrame:
    """Per date: distinct active users, attempt rows and successful attempts.

    Rolled up per user-day first, so the distinct count needs no separate distinct
    aggregation: each user contributes one row per day.
    """
    per_user_day = rollups.with_day(submits).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_solved").alias("solved")
    )
    return per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("rows").alias("attempts"),
        F.sum("solved").alias("solved"),
    )


def repeated_attempt_rows(submits: DataFrame) -> DataFrame:
    """Per date: attempt rows, distinct rows (all seven columns, NULLs equal) and repeats."""
    copies = submits.groupBy(*submits.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy(to_day("timestamp").alias("day"))
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
    )


def unknown_task_attempts(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Attempts at task ids absent from the catalogue, per task.

    The log is reduced to one row per task before the anti join, so the join touches
    only task-sized inputs.
    """
    per_task = submits.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    known = tasks.select("task_id").where(F.col("task_id").isNotNull()).distinct()
    return per_task.join(P.broadcast_if_small(known), "task_id", "left_anti")


def repeated_catalogue_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks listed more than once, their distinct levels, and whether the levels conflict."""
    per_task = tasks.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("task_level")).alias("levels"),
        F.max(F.col("task_level").isNull().cast("int")).alias("has_null"),
    )
    return per_task.where(F.col("n_rows") > 1).select(
        "task_id",
        "n_rows",
        "levels",
        ((F.size("levels") + F.col("has_null")) >= 2).alias("conflicting"),
    )


def attempts_to_solve(submits: DataFrame) -> DataFrame:
    """Per user: tasks solved with a positive attempt number, and the mean first-success attempt."""
    first = (
        submits.where(F.col("is_solved") & (F.col("submit") > 0))
        .groupBy("user_id", "task_id")
        .agg(F.min("submit").alias("first_success"))
    )
    return first.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("tasks_solved"),
        F.avg("first_success").alias("avg_attempts_to_solve"),
    )


def sketch_estimate(col: str, lg_k: int = 14):
    """Distinct count of ``col`` from a mergeable HyperLogLog sketch (2^lg_k buckets).

    Small sets stay in the sketch's exact list mode, so counts below a few hundred are
    exact; larger ones carry a relative error near 1.04 / sqrt(2^lg_k) (0.8% at 14). Partial
    sketches merge on the map side, so no task ever holds a group's values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_active_users(submits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct active users per date."""
    return rollups.with_day(submits).groupBy("day").agg(sketch_estimate("user_id", lg_k).alias("active_users_approx"))


def approx_daily_tasks(submits: DataFrame, lg_k: int = 14) -> DataFrame:
    """Daily rollup with exact counts and a sketched distinct-task count."""
    return rollups.with_day(submits).groupBy("user_id", "day").agg(
        F.count("submit").alias("n_submits"),
        sketch_estimate("task_id", lg_k).alias("n_tasks_approx"),
        F.count_if("is_solved").alias("n_solved"),
    )


def task_weekly_difficulty(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per task and Monday-started week: attempts, students trying and solving it, and the solve rate.

    ``task_level`` is the task's catalogue level, NULL if it has none or several.
    ``level_solve_rate`` is the rate that week over all tasks of that level, so a task whose
    level no longer fits stands out. ``solve_rate_change`` is the change from the week
    before, NULL if nobody tried the task then. Attempts are first reduced per task, week and
    student, so a very popular task is spread over its students; all else runs on a table
    with one row per task and week.
    """
    week = F.date_trunc("week", to_day("timestamp")).cast("date")
    per_student = submits.groupBy("task_id", week.alias("week"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_solved").alias("s")
    )
    per_week = per_student.groupBy("task_id", "week").agg(
        F.sum("n").alias("attempts"),
        F.count(F.lit(1)).alias("attempters"),
        F.count_if(F.col("s") > 0).alias("solvers"),
    )
    lowest, highest = F.min("task_level"), F.max("task_level")
    levels = tasks.groupBy("task_id").agg(F.when(lowest == highest, lowest).alias("task_level"))
    rate = F.col("solvers") / F.col("attempters")
    by_task, by_level = Window.partitionBy("task_id").orderBy("week"), Window.partitionBy("task_level", "week")
    previous = F.when(F.lag("week").over(by_task) == F.date_sub("week", 7), F.lag(rate).over(by_task))
    of_level = F.sum("solvers").over(by_level) / F.sum("attempters").over(by_level)
    return (
        per_week.join(levels, "task_id", "left")
        .select(
            "task_id",
            "week",
            "attempts",
            "attempters",
            "solvers",
            rate.alias("solve_rate"),
            (rate - previous).alias("solve_rate_change"),
            "task_level",
            F.when(F.col("task_level").isNotNull(), of_level).alias("level_solve_rate"),
        )
        .orderBy("task_id", "week")
    )


def _median(values: Column) -> Column:
    """Median of a sorted numeric array: the middle value, or the mean of the two middle ones."""
    n = F.size(values)
    lower = F.element_at(values, F.floor((n + 1) / 2).cast("int")).cast("double")
    upper = F.element_at(values, (F.floor(n / 2) + 1).cast("int")).cast("double")
    return F.when(n > 0, (lower + upper) / 2)


def silent_day_alerts(spark: SparkSession, submits: DataFrame, weeks: int = 4, ratio: float = 0.5) -> DataFrame:
    """Dates whose active-student count falls below ``ratio`` times its usual level.

    The usual level is the median count on the same weekday over the previous ``weeks``
    weeks (fewer at the start of the log, none on the first week). Every date from the
    first to the last of the log is reported, a date with no attempts at all as 0, so
    outages that would distort the churn label stand out. The per-date table has one row
    per calendar date, so the weekday windows run on a small table.
    """
    calendar = Calendar.of(submits)
    counts = daily_active_users(submits).select("day", "active_users")
    days = calendar.continuous_days(spark).join(counts, "day", "left")
    active = F.coalesce(F.col("active_users"), F.lit(0)).alias("active_users")
    per_day = days.select("day", active, F.dayofweek("day").alias("weekday"))
    # The frame holds at most ``weeks`` counts; its median is taken from the sorted list.
    recent = F.array_sort(
        F.collect_list("active_users").over(Window.partitionBy("weekday").orderBy("day").rowsBetween(-weeks, -1))
    )
    return (
        per_day.select("day", "active_users", _median(recent).alias("baseline"))
        .select(
            "day",
            "active_users",
            "baseline",
            F.try_divide(F.col("active_users").cast("double"), F.col("baseline")).alias("ratio"),
            F.coalesce(F.col("active_users") < F.lit(ratio) * F.col("baseline"), F.lit(False)).alias("alert"),
        )
        .orderBy("day")
    )
