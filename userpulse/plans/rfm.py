"""Recency, frequency and churn-label tables (the RFM family).

A churn label says whether a user is silent over the next 14 panel rows. The features
look only backwards; the label looks forwards, so on the last 14 dates it sees a
shortened horizon and is reported as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.functions.columns import safe_ratio
from userpulse.operators import panel as P
from userpulse.operators import rollups
from userpulse.operators import windows as W
from userpulse.operators.panel import Calendar

RFM_COLUMNS = ["day", "user_id", "days_offline", "avg_submits_14d", "success_rate_14d", "solved_total", "target_14d"]


def recency(active: Column) -> Column:
    """Days since the latest active day up to today; NULL before the first one."""
    last = F.max(F.when(active, F.col("day"))).over(W.running())
    return F.datediff(F.col("day"), last).cast("long")


def silent_ahead(n_submits: str, horizon: int, include_current: bool = False) -> Column:
    """1 when the next ``horizon`` rows hold no attempts (fewer rows at the end count)."""
    ahead = F.sum(n_submits).over(W.next_rows(horizon, include_current))
    return F.when(F.coalesce(ahead, F.lit(0)) == 0, 1).otherwise(0).cast("int")


def rfm_from_panel(
    panel: DataFrame, window: int = 14, label_includes_today: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """RFM features and label on a dense panel with ``n_submits`` and ``n_solved``.

    Columns named in ``keep`` are carried through after the label.
    """
    recent = W.last_rows(window)
    submits_w = F.sum("n_submits").over(recent)
    solved_w = F.sum("n_solved").over(recent)
    return panel.select(
        "day",
        "user_id",
        recency(F.col("n_submits") > 0).alias("days_offline"),
        (submits_w.cast("double") / F.lit(float(window))).alias("avg_submits_14d"),
        safe_ratio(solved_w, submits_w).alias("success_rate_14d"),
        F.sum("n_solved").over(W.running()).cast("long").alias("solved_total"),
        silent_ahead("n_submits", window, label_includes_today).alias("target_14d"),
        *keep,
    )


def observed_counts_panel(submits: DataFrame, calendar: Calendar, until: dt.date | None = None) -> DataFrame:
    daily = rollups.daily_activity(submits).select("user_id", "day", "n_submits", "n_solved")
    return P.expand_panel(daily, calendar, P.OBSERVED, fill={"n_submits": 0, "n_solved": 0}, until=until)


def rfm_features(submits: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """RFM table on the observed calendar; ``n_submits`` counts non-NULL attempt numbers."""
    calendar = calendar or Calendar.of(submits)
    return rfm_from_panel(observed_counts_panel(submits, calendar))


def rfm_features_sorted(submits: DataFrame) -> DataFrame:
    return rfm_features(submits).orderBy("user_id", "day")


def _continuous(submits: DataFrame, label_includes_today: bool) -> DataFrame:
    calendar = Calendar.of(submits)
    daily = rollups.guarded_daily_activity(submits).select("user_id", "day", "n_submits", "n_solved")
    panel = P.expand_panel(daily, calendar, P.CONTINUOUS, fill={"n_submits": 0, "n_solved": 0})
    return rfm_from_panel(panel, label_includes_today=label_includes_today)


def rfm_continuous(submits: DataFrame) -> DataFrame:
    """RFM table on the continuous calendar with guarded (positive) attempt counts."""
    return _continuous(submits, label_includes_today=False)


def rfm_inclusive_label(submits: DataFrame) -> DataFrame:
    """Continuous RFM table whose label window is today and the next 13 dates."""
    return _continuous(submits, label_includes_today=True)


def avg_submits_available_days(submits: DataFrame) -> DataFrame:
    """Mean attempts over the last 14 panel rows actually present (fewer at the start)."""
    panel = observed_counts_panel(submits, Calendar.of(submits))
    return panel.select(
        "day", "user_id", F.avg("n_submits").over(W.last_rows(14)).alias("avg_submits_avail")
    )


def churn_rate_by_day(submits: DataFrame) -> DataFrame:
    """Per observed date: users already active at least once, those labelled churned, and the rate."""
    rfm = rfm_features(submits)
    joined = F.col("days_offline").isNotNull()
    return (
        rfm.groupBy("day")
        .agg(
            F.count_if(joined).alias("joined"),
            F.count_if(joined & (F.col("target_14d") == 1)).alias("churned"),
        )
        .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("joined").cast("double")))
    )
