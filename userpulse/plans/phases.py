"""Phases of steady activity in each student's history."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators.panel import Calendar

# Costs that differ by less are equal.
EQUAL = 5e-10


def _entropy(part: np.ndarray) -> np.ndarray:
    return part * np.log(np.maximum(part, 1))


def steady_phases(active: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series of active and silent dates into phases (start, end) at the least total cost.

    A phase costs 2 ln(N), for the series' length N, and twice the negative log likelihood of
    its dates at its own share of active ones. Among equal costs, fewer phases and then
    earlier cuts win. Moving a cut within a run of like dates never lowers the cost on both
    sides, so only the ends of runs are tried.
    """
    n = len(active)
    cuts = np.r_[0, np.flatnonzero(np.diff(active)) + 1, n]
    so_far = np.r_[0, np.cumsum(active)][cuts]
    # Least cost from each cut on, the phases it takes, and the cut that ends the first of them.
    cost, phases, ends = np.zeros(len(cuts)), np.zeros(len(cuts), int), np.zeros(len(cuts), int)
    for i in range(len(cuts) - 2, -1, -1):
        days, on = cuts[i + 1 :] - cuts[i], so_far[i + 1 :] - so_far[i]
        total = 2 * math.log(n) + 2 * (_entropy(days) - _entropy(on) - _entropy(days - on)) + cost[i + 1 :]
        least = np.flatnonzero(total <= total.min() + EQUAL)
        best = least[phases[i + 1 + least].argmin()]
        cost[i], phases[i], ends[i] = total[best], phases[i + 1 + best] + 1, i + 1 + best
    found, at = [], 0
    while at < len(cuts) - 1:
        found.append((int(cuts[at]), int(cuts[ends[at]])))
        at = ends[at]
    return found


def activity_phases(submits: DataFrame) -> DataFrame:
    """One row per student and phase, from the student's first active date to the last date of the log.

    A student brings one entry per active date, so the most that a task holds of one student
    is bounded by the calendar.
    """
    calendar = Calendar.of(submits)
    # One entry for each date of the log.
    dates = np.array(sorted(r["day"] for r in calendar.observed.collect()), dtype="datetime64[D]")
    days = submits.where(F.col("submit").isNotNull()).select("user_id", to_day("timestamp").alias("day")).distinct()

    def split(histories: pd.Series) -> pd.Series:
        out = []
        for history in histories:
            on = np.searchsorted(dates, np.array(history, dtype="datetime64[D]"))
            active = np.zeros(len(dates) - on.min(), int)
            active[on - on.min()] = 1
            rows = []
            for number, (start, end) in enumerate(steady_phases(active), 1):
                first, last = (dates[on.min() + i].item() for i in (start, end - 1))
                count = int(active[start:end].sum())
                rows.append((number, first, last, end - start, count, count / (end - start)))
            out.append(rows)
        return pd.Series(out)

    phases = F.pandas_udf(split, "array<struct<phase:int,first_day:date,last_day:date,days:bigint,active_days:bigint,active_share:double>>")
    return days.groupBy("user_id").agg(F.collect_list("day").alias("history")).select("user_id", F.inline(phases("history")))
