"""Joint fit of student skills and task difficulties to first attempts (a Rasch model).

The model minimises the logistic loss of skill minus difficulty over all first attempts,
plus half the squares of all skills and difficulties. Given the difficulties, each student's
skill is a problem of its own, solved inside the tasks; what remains is a smooth problem over
one number per catalogue task, minimised by L-BFGS steps on sums that Spark takes over all
students. Only vectors as long as the catalogue reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS, TOLERANCE, MEMORY = 200, 1e-9, 12


def _observations(batch: pa.RecordBatch, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(student, task, outcome) of a batch: positions of both and +1 or -1."""
    tasks = batch.column("tasks")
    owner = np.repeat(np.arange(len(tasks)), np.diff(tasks.offsets.to_numpy()))
    outcome = np.where(batch.column("won").flatten().to_numpy(zero_copy_only=False), 1.0, -1.0)
    return owner, np.searchsorted(ids, tasks.flatten().to_numpy()), outcome


def best_skills(owner: np.ndarray, hard: np.ndarray, outcome: np.ndarray, students: int) -> np.ndarray:
    """Each student's best skill against the difficulties they met.

    Newton steps, halved into the known range where they leave it.
    """
    skill = np.zeros(students)
    high = np.bincount(owner, minlength=students).astype(float)
    low = -high
    for _ in range(200):
        miss = 1 / (1 + np.exp(outcome * (skill[owner] - hard)))
        slope = skill - np.bincount(owner, outcome * miss, students)
        low, high = np.where(slope < 0, skill, low), np.where(slope > 0, skill, high)
        after = skill - slope / (1 + np.bincount(owner, miss * (1 - miss), students))
        after = np.where((after < low) | (after > high), (low + high) / 2, after)
        moved, skill = np.abs(after - skill).max(initial=0), after
        if moved < 1e-13 * (1 + np.abs(skill).max(initial=0)):
            break
    return skill


def _sums(students: DataFrame, ids: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature over the difficulties, with all skills at their best."""
    n = len(ids)

    def add_up(batches):
        total = np.zeros(2 * n + 1)
        for batch in batches:
            owner, task, outcome = _observations(batch, ids)
            skill = best_skills(owner, values[task], outcome, batch.num_rows)
            margin = outcome * (skill[owner] - values[task])
            miss = 1 / (1 + np.exp(margin))
            total[:n] += np.bincount(task, outcome * miss, n)
            total[n : 2 * n] += np.bincount(task, miss * (1 - miss), n)
            total[-1] += np.logaddexp(0, -margin).sum() + skill @ skill / 2
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    rows = students.mapInArrow(add_up, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    total = np.zeros(2 * n + 1)
    for at, value in rows:
        total[at] = value
    return total[-1] + values @ values / 2, total[:n] + values, total[n : 2 * n] + 1


def fit(students: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(task ids, their difficulty values) from one row per student with lists ``tasks`` and ``won``."""
    ids = np.array(sorted(r[0] for r in students.select(F.explode("tasks")).distinct().collect()), dtype=np.int64)
    values = np.zeros(len(ids))
    loss, slope, curve = _sums(students, ids, values)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_STEPS):
        if np.abs(slope).max(initial=0) < TOLERANCE * (1 + np.abs(curve).max(initial=0)):
            return ids, values
        # Two-loop recursion: the slope seen through the curvature of the latest moves.
        step, weights = slope.copy(), []
        for moved, turned in reversed(moves):
            weights.append(moved @ step / (moved @ turned))
            step -= weights[-1] * turned
        step /= curve
        for moved, turned in moves:
            step += (weights.pop() - turned @ step / (moved @ turned)) * moved
        while True:
            after = _sums(students, ids, values - step)
            if after[0] <= loss + 1e-12 * abs(loss):
                break
            step /= 2
        if step @ (slope - after[1]) > 0:
            moves = [*moves[1 - MEMORY :], (-step, after[1] - slope)]
        values, (loss, slope, curve) = values - step, after
    raise ArithmeticError(f"difficulties still move after {MAX_STEPS} steps")


def skills(students: DataFrame, fitted: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(user_id, skill) of every student under fitted difficulties."""
    ids, values = fitted

    def solve(batches):
        for batch in batches:
            owner, task, outcome = _observations(batch, ids)
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(best_skills(owner, values[task], outcome, batch.num_rows))], ["user_id", "skill"])

    return students.mapInArrow(solve, "user_id long, skill double")
