"""Scores of all tasks for all students from how close the tasks are, and the best of them.

A student's score for a task is the sum of its closeness to each task they solved. As joined
rows that would be one for each student, solved task and task close to it. Here students and
tasks are dealt into blocks instead. One group holds a block of students with their solved
tasks, and the columns of the closeness matrix that belong to a block of tasks. It adds up
the matrix rows of each student's tasks and returns only the best tasks of the block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells of the closeness matrix in one group, and solved tasks of its students.
MATRIX_CELLS = 16_000_000
BLOCK_SOLVES = 10_000_000
# Scores that are added up at once: few enough for the processor's cache.
SLICE_SCORES = 100_000
# Scores are compared after rounding to this many decimals.
DECIMALS = 9


def _best_of_block(students: pa.Table, closeness: pa.Table, k: int) -> pa.Table:
    """The ``k`` best unsolved tasks of one block of tasks for each student of one block."""
    to, row = np.unique(closeness["task_id"].to_numpy(), return_inverse=True)
    offered, column = np.unique(closeness["other_id"].to_numpy(), return_inverse=True)
    # The last row is for solved tasks that are close to none of these.
    matrix = np.zeros((len(to) + 1, len(offered)))
    matrix[row, column] = closeness["closeness"].to_numpy()
    lists = students["tasks"].combine_chunks()
    users, solved = students["user_id"].to_numpy(), lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes

    def places(ids: np.ndarray) -> np.ndarray:
        """Where the solved tasks are in ``ids``, or its length if they are not."""
        at = np.searchsorted(ids, solved)
        return np.where(ids[np.minimum(at, len(ids) - 1)] == solved, at, len(ids))

    rows, own = places(to), places(offered)
    # Students with as many tasks stand together, so that each step adds one task to all of a slice.
    order = np.argsort(-sizes, kind="stable")
    found = []
    step = max(1, SLICE_SCORES // len(offered))
    for begin in range(0, len(order), step):
        part = order[begin : begin + step]
        scores = np.zeros((len(part), len(offered) + 1))
        for i in range(sizes[part[0]]):
            n = np.count_nonzero(sizes[part] > i)
            at = starts[part[:n]] + i
            scores[:n, :-1] += matrix[rows[at]]
        for i in range(sizes[part[0]]):
            n = np.count_nonzero(sizes[part] > i)
            scores[np.arange(n), own[starts[part[:n]] + i]] = 0.0
        scores = scores[:, :-1]
        rounded, each = np.rint(scores * 10**DECIMALS), np.arange(len(part))
        for _ in range(min(k, len(offered))):
            # The first of equal scores is that of the smallest task id.
            best = rounded.argmax(axis=1)
            some = rounded[each, best] > 0
            found.append((users[part[some]], offered[best[some]], scores[each, best][some]))
            rounded[each, best] = 0.0
    user_id, task_id, score = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({"user_id": user_id, "task_id": task_id, "score": score})


def best_unsolved(solved: DataFrame, close: DataFrame, k: int) -> DataFrame:
    """(user_id, task_id, score): each student's ``k`` best unsolved tasks of every block of tasks.

    ``solved`` has (user_id, task_id) once each, ``close`` (task_id, other_id, closeness) for both
    orders of two tasks. The best tasks of all are among the rows returned.
    """
    spark = solved.sparkSession
    size = solved.agg(F.count(F.lit(1)).alias("solves"), F.count_distinct("task_id").alias("tasks")).first()
    blocks = max(1, math.ceil(size["solves"] / BLOCK_SOLVES))
    parts = max(math.ceil(size["tasks"] ** 2 / MATRIX_CELLS), math.ceil(2 * spark.sparkContext.defaultParallelism / blocks))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A list has at most one entry per catalogue task.
    students = solved.groupBy("user_id").agg(F.collect_list("task_id").alias("tasks"))
    students = students.select("user_id", "tasks", F.pmod(F.hash("user_id"), F.lit(blocks)).alias("block"), numbers(parts).alias("part"))
    columns = close.select("task_id", "other_id", "closeness", numbers(blocks).alias("block"), F.pmod(F.hash("other_id"), F.lit(parts)).alias("part"))
    # With fixed partition counts, groups that are small but take long are not merged into few tasks.
    n = 4 * blocks * parts
    grouped = [df.repartition(n, "block", "part").groupBy("block", "part") for df in (students, columns)]
    schema = "user_id bigint, task_id bigint, score double"

    def best(students: pa.Table, closeness: pa.Table) -> pa.Table:
        if not students.num_rows or not closeness.num_rows:
            return pa.table({"user_id": pa.array([], pa.int64()), "task_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _best_of_block(students, closeness, k)

    return grouped[0].cogroup(grouped[1]).applyInArrow(best, schema)
