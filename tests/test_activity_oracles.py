"""Activity, panel and RFM jobs against independent DuckDB formulations at sf0.01."""

import os

import pytest

from userpulse import jobs
from userpulse.plans import sql

QUERIES = [
    "daily_activity",
    "daily_activity_rows",
    "dense_activity",
    "dense_activity_continuous",
    "calendar_gaps",
    "daily_active_users",
    "user_day_grid",
    "repeated_attempt_rows",
    "unknown_task_attempts",
    "repeated_catalogue_tasks",
    "attempts_to_solve",
    "task_weekly_difficulty",
    "silent_day_alerts",
    "rfm_features",
    "rfm_continuous",
    "rfm_inclusive_label",
    "avg_submits_available_days",
    "churn_rate_by_day",
]


def test_task_weekly_difficulty_by_hand(spark):
    import datetime as dt

    from userpulse.plans import activity
    from userpulse.sources import schemas

    t = dt.datetime
    rows = [
        (1, t(2024, 1, 1, 9), 1, 7, 1, 0.0, False),
        (2, t(2024, 1, 1, 10), 1, 7, 2, 1.0, True),
        # a re-delivered row counts as an attempt again but adds no student
        (2, t(2024, 1, 1, 10), 1, 7, 2, 1.0, True),
        (3, t(2024, 1, 2, 9), 2, 7, 1, None, None),
        (4, t(2024, 1, 9, 9), 2, 7, 2, 1.0, True),
        # nobody tried task 7 in the week before
        (5, t(2024, 1, 23, 9), 1, 7, 3, 0.0, False),
        (6, t(2024, 1, 23, 9), 1, 8, 1, 1.0, True),
        (7, t(2024, 1, 23, 9), 1, 9, 1, 1.0, True),
    ]
    # task 9 is listed at two levels
    tasks = spark.createDataFrame([(7, 2, None, 1, 0.5), (8, 2, None, 1, 0.5), (9, 2, None, 1, 0.5), (9, 3, None, 1, 0.5)], schemas.TASKS)
    got = [tuple(r) for r in activity.task_weekly_difficulty(spark.createDataFrame(rows, schemas.SUBMITS), tasks).collect()]
    assert got == [
        (7, dt.date(2024, 1, 1), 4, 2, 1, 0.5, None, 2, 0.5),
        (7, dt.date(2024, 1, 8), 1, 1, 1, 1.0, 0.5, 2, 1.0),
        (7, dt.date(2024, 1, 22), 1, 1, 0, 0.0, None, 2, 0.5),
        (8, dt.date(2024, 1, 22), 1, 1, 1, 1.0, None, 2, 0.5),
        (9, dt.date(2024, 1, 22), 1, 1, 1, 1.0, None, None, None),
    ]


def test_silent_day_alert_on_a_missing_monday(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from userpulse.plans import activity
    from userpulse.sources import schemas

    mondays = [dt.datetime(2024, 1, 1, 12) + dt.timedelta(weeks=k) for k in (0, 1, 2, 3, 5)]
    rows = [(i * 10 + u, day, u, 1, 1, 1.0, True) for i, day in enumerate(mondays) for u in (1, 2)]
    out = activity.silent_day_alerts(spark, spark.createDataFrame(rows, schemas.SUBMITS))
    alerts = [r["day"] for r in out.where(F.col("alert")).collect()]
    assert alerts == [dt.date(2024, 1, 29)]
    last = out.where(F.col("day") == F.lit(dt.date(2024, 2, 5))).first()
    assert (last["active_users"], last["baseline"]) == (2, 2.0)
    assert out.count() == 36
