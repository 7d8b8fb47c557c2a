"""Daily rollups of the attempt log.

Every rollup groups by ``(user_id, day)`` and lets Spark combine partial aggregates on the
map side, so a single very active user (or a checking robot with a large share of all
rows) sends at most one row per day and task to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators.panel import dealt


def with_day(submits: DataFrame) -> DataFrame:
    return submits.withColumn("day", to_day("timestamp"))


def daily_activity(submits: DataFrame, count_rows: bool = False) -> DataFrame:
    """Attempts, distinct tasks and successful attempts per user per active day.

    ``n_submits`` counts non-NULL attempt numbers, or every row when ``count_rows``.
    """
    n_submits = F.count(F.lit(1)) if count_rows else F.count("submit")
    return with_day(submits).groupBy("user_id", "day").agg(
        n_submits.alias("n_submits"),
        F.count_distinct("task_id").alias("n_tasks"),
        F.count_if("is_solved").alias("n_solved"),
    )


def guarded_daily_activity(submits: DataFrame) -> DataFrame:
    """Daily rollup counting only positive attempt numbers and task ids."""
    return with_day(submits).groupBy("user_id", "day").agg(
        F.count_if(F.col("submit") > 0).alias("n_submits"),
        F.count_distinct(F.when(F.col("task_id") > 0, F.col("task_id"))).alias("n_tasks"),
        F.count_if("is_solved").alias("n_solved"),
    )


def user_task_days(submits: DataFrame) -> DataFrame:
    """One row per ``(user_id, day, task_id)`` with the partial counts later rollups need.

    Aggregating to this grain first makes every later join with the catalogue and every
    distinct count operate on at most one row per user, day and task. Most of these rows stand
    for one or two attempts, so attempts are dealt out by user and day before they are grouped,
    and rollups per user and day need no other shuffle.
    """
    solved = F.col("is_solved")
    return dealt(with_day(submits), "user_id", "day").groupBy("user_id", "day", "task_id").agg(
        F.count(F.lit(1)).alias("c_rows"),
        F.count("submit").alias("c_submit"),
        F.count_if(F.col("submit") > 0).alias("c_pos"),
        F.count_if(solved).alias("c_solved"),
        F.sum(F.when(solved, F.col("score"))).alias("score_solved"),
    )


def catalogue_stats(tasks: DataFrame) -> DataFrame:
    """Per task id: catalogue rows and the sum, count and maximum of their levels."""
    return tasks.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("cat_rows"),
        F.sum("task_level").alias("lvl_sum"),
        F.count("task_level").alias("lvl_cnt"),
        F.max("task_level").alias("lvl_max"),
    )


def daily_task_rollup(submits: DataFrame, tasks: DataFrame, broadcast=None) -> DataFrame:
    """Daily rollup of attempts paired with every catalogue row of their task.

    A task listed twice pairs each attempt twice; attempts at tasks missing from the
    catalogue drop out. The pairing is computed on per-task totals, so it is exact
    without materialising the pairs.
    """
    cat = catalogue_stats(tasks)
    if broadcast is not None:
        cat = broadcast(cat)
    pairs = user_task_days(submits).join(cat, "task_id", "inner")
    m = F.col("cat_rows")
    return pairs.groupBy("user_id", "day").agg(
        F.sum(F.col("c_submit") * m).alias("n_submits"),
        F.count(F.lit(1)).alias("n_tasks"),
        F.sum(F.col("c_solved") * m).alias("n_solved"),
        F.try_divide(
            F.sum(F.col("c_rows") * F.col("lvl_sum")).cast("double"),
            F.sum(F.col("c_rows") * F.col("lvl_cnt")).cast("double"),
        ).alias("avg_level_task"),
        F.max(F.when(F.col("c_solved") > 0, F.col("lvl_max"))).alias("max_level_task_solved"),
        F.sum(F.col("score_solved") * m).alias("day_score"),
    )
