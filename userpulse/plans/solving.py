"""What students solve, in which order and when: common paths, gateway tasks, shared solutions.

A student solves a task at their first successful attempt, and has one row per task from
there on. Tasks with ids of 0 or below are placeholders.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators.panel import Calendar
from userpulse.session import stored

WINDOW = 14
DAMPING = 0.85


def first_solves(submits: DataFrame) -> DataFrame:
    """(user_id, task_id, solved_at, place): when each student solved each task, and its place in their order."""
    first = F.min(F.struct("timestamp", "submit_id")).alias("first")
    solved = submits.where(F.col("is_solved") & (F.col("task_id") > 0)).groupBy("user_id", "task_id").agg(first)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("first", "task_id"))
    return solved.select("user_id", "task_id", F.col("first.timestamp").alias("solved_at"), place.alias("place"))


def days_with_outcome(submits: DataFrame, window: int = WINDOW) -> DataFrame:
    """(user_id, day, followed, churned) for every student's dates in the log.

    ``followed``: at least ``window`` observed dates follow; ``churned``: these hold no attempt
    of the student, and ``followed`` holds.
    """
    calendar = Calendar.of(submits)
    # One row per date.
    number = calendar.observed.withColumn("n", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("day")))
    number = number.withColumn("last", F.max("n").over(Window.partitionBy(F.lit(0))))
    days = submits.groupBy("user_id", to_day("timestamp").alias("day")).agg((F.count("submit") > 0).alias("active")).join(number, "day")
    later = Window.partitionBy("user_id").orderBy("n").rowsBetween(1, Window.unboundedFollowing)
    back = F.min(F.when(F.col("active"), F.col("n"))).over(later)
    followed = F.col("last") - F.col("n") >= window
    return days.select("user_id", "day", followed.alias("followed"), (followed & (back.isNull() | (back - F.col("n") > window))).alias("churned"))


def task_paths(submits: DataFrame, min_share: float = 0.01, window: int = WINDOW) -> DataFrame:
    """Ordered lists of tasks that at least ``min_share`` of the students solved in this order.

    Other tasks may lie between. Also reports how many of these students left after the last
    task. Paths grow by one task at a time. A student took a path in one way only, so each
    (path, student) is one row, which is joined with the student's later solves. Only pairs
    of tasks that are common paths themselves can lengthen a path, so only those are joined.
    """
    days = days_with_outcome(submits, window)
    solves = first_solves(submits).withColumn("day", to_day("solved_at")).join(days, ["user_id", "day"])
    solves = stored(solves.select("user_id", "task_id", "place", "followed", "churned"), "solves")
    students = solves.select("user_id").distinct().count()

    def common(taken: DataFrame) -> DataFrame:
        counts = taken.groupBy("path").agg(F.count(F.lit(1)).alias("students"), F.count_if("followed").alias("followed"), F.count_if("churned").alias("churned"))
        return stored(counts.where(F.col("students") / students >= min_share), "common-paths")

    def keep(taken: DataFrame, paths: DataFrame) -> DataFrame:
        return stored(taken.join(paths.select("path"), "path", "left_semi"), "paths-taken")

    taken = solves.withColumn("path", F.array("task_id"))
    found = [common(taken)]
    taken = keep(taken, found[0])
    later = taken.select("user_id", F.col("task_id").alias("next"), F.col("place").alias("next_place"), F.col("followed").alias("f"), F.col("churned").alias("c"))
    steps = None
    while not found[-1].isEmpty():
        if steps is None:
            longer = taken.join(later, "user_id").where("next_place > place")
        else:
            longer = taken.join(steps, ["user_id", "task_id"])
        longer = longer.select("user_id", F.col("next").alias("task_id"), F.col("next_place").alias("place"), F.col("f").alias("followed"), F.col("c").alias("churned"), F.concat("path", F.array("next")).alias("path"))
        found.append(common(longer))
        taken = keep(longer, found[-1])
        if steps is None:
            steps = taken.select("user_id", F.get("path", F.lit(0)).alias("task_id"), F.col("task_id").alias("next"), F.col("place").alias("next_place"), F.col("followed").alias("f"), F.col("churned").alias("c"))
    paths = reduce(DataFrame.unionByName, found)
    return paths.withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("followed").cast("double")))


def gateway_tasks(submits: DataFrame, damping: float = DAMPING, precision: float = 1e-12) -> DataFrame:
    """Solved tasks with their importance: how much further solving they lead to.

    Each task passes its importance back to the tasks that students solved just before it,
    in proportion to these students, until no importance changes by more than ``precision``
    of the total. Tasks that nobody reaches from another one pass theirs to all.
    """
    following = F.lead("task_id").over(Window.partitionBy("user_id").orderBy("place"))
    steps = first_solves(submits).select("task_id", following.alias("next"))
    pairs = stored(steps.groupBy("task_id", "next").agg(F.count(F.lit(1)).alias("n")), "task-steps")
    tasks = pairs.groupBy("task_id").agg(F.sum("n").alias("solvers"), F.coalesce(F.sum(F.when(F.col("next").isNotNull(), F.col("n"))), F.lit(0)).alias("led_on"))
    reached = pairs.where("next is not null").groupBy("next").agg(F.sum("n").alias("total"))
    shares = stored(pairs.join(reached, "next").select("task_id", "next", (F.col("n") / F.col("total")).alias("share")), "task-shares")
    n = tasks.count()
    now = stored(tasks.select("task_id", F.lit(1 / n if n else 0.0).alias("importance")), "importance")
    change = 1.0 if n else 0.0
    while change > precision:
        passed = now.select(F.col("task_id").alias("next"), "importance").join(shares, "next").groupBy("task_id").agg(F.sum(F.col("importance") * F.col("share")).alias("got"))
        moved = stored(now.join(passed, "task_id", "left").select("task_id", F.col("importance").alias("before"), (damping * F.coalesce("got", F.lit(0.0))).alias("got")), "importance")
        # What is not passed along the steps is shared by all tasks alike.
        rest = (1 - moved.agg(F.sum("got")).first()[0]) / n
        now = moved.select("task_id", (F.col("got") + rest).alias("importance"), "before")
        change = now.agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0]
        now = now.drop("before")
    return tasks.join(now, "task_id").select("task_id", "solvers", "led_on", "importance")


def close_solving_pairs(submits: DataFrame, within: dt.timedelta = dt.timedelta(minutes=30), min_tasks: int = 2) -> DataFrame:
    """Pairs of students who solved at least ``min_tasks`` of the same tasks ``within`` a short time of each other.

    Times are cut into buckets as long as ``within``, so solves are compared with those in the
    same bucket and the next one only, however many students solved the task.
    """
    solves = stored(first_solves(submits).drop("place"), "solve-times")
    micros = F.unix_micros(F.col("solved_at").cast("timestamp"))
    bucket = F.floor(micros / (within // dt.timedelta(microseconds=1)))
    earlier = solves.select("task_id", "user_id", micros.alias("at"), F.explode(F.array(bucket, bucket + 1)).alias("bucket"), bucket.alias("own"))
    other = solves.select("task_id", F.col("user_id").alias("other_user_id"), micros.alias("other_at"), bucket.alias("bucket"))
    near = earlier.join(other, ["task_id", "bucket"]).where(F.col("other_at") - F.col("at") <= within // dt.timedelta(microseconds=1))
    # In the same bucket both orders meet; keep one of them.
    once = near.where((F.col("bucket") > F.col("own")) | (F.col("at") < F.col("other_at")) | ((F.col("at") == F.col("other_at")) & (F.col("user_id") < F.col("other_user_id"))))
    first, swapped = F.col("at") < F.col("other_at"), F.col("user_id") > F.col("other_user_id")
    pairs = (
        once.select(F.least("user_id", "other_user_id").alias("user_id"), F.greatest("user_id", "other_user_id").alias("other_user_id"), (first & ~swapped).alias("a"), (first & swapped).alias("b"))
        .groupBy("user_id", "other_user_id")
        .agg(F.count(F.lit(1)).alias("close_tasks"), F.count_if("a").alias("user_first"), F.count_if("b").alias("other_first"))
        .where(F.col("close_tasks") >= min_tasks)
    )
    pairs = stored(pairs, "close-pairs")
    theirs = solves.select(F.col("user_id").alias("other_user_id"), "task_id")
    common = pairs.join(solves.select("user_id", "task_id"), "user_id").join(theirs, ["other_user_id", "task_id"]).groupBy("user_id", "other_user_id").agg(F.count(F.lit(1)).alias("common_tasks"))
    return pairs.join(common, ["user_id", "other_user_id"]).select("user_id", "other_user_id", "close_tasks", "common_tasks", "user_first", "other_first")
