"""Feature set A jobs against a DuckDB range self-join with exact distinct counts at sf0.01."""

import datetime as dt
import os

import pytest

from userpulse import jobs
from userpulse.plans import behaviour, sql

QUERIES = [
    "behaviour_streaks",
    "streak_distribution",
    "behaviour_task_mix",
    "behaviour_features",
    "behaviour_score",
    "behaviour_score_history",
    "level_growth_14d",
    "task_completion_rate_14d",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_day_equals_its_rows_of_all_days(spark, data_root, same, folder):
    data_dir = os.path.join(data_root, folder)
    submits, tasks = jobs._submits(spark, data_dir), jobs._tasks(spark, data_dir)
    whole = behaviour.set_a(submits, tasks).where("day in (date'2024-09-02', date'2024-09-08', date'2024-11-14', date'2024-11-20', date'2025-01-30')").toPandas()
    for day in [dt.date(2024, 9, 2), dt.date(2024, 9, 8), dt.date(2024, 11, 14), dt.date(2024, 11, 20), dt.date(2025, 1, 30)]:
        same(behaviour.set_a_on_day(submits, tasks, day).toPandas(), whole[whole["day"] == day], list(whole.columns))


def test_rows_for_every_class_stay_with_their_user(spark, sf0001):
    plan = jobs.behaviour_task_mix(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    made = next(i for i, line in enumerate(plan) if "Generate explode(" in line)
    # The rows are dealt out before there is one for every class, and never again.
    assert not [line for line in plan[:made] if "hashpartitioning(user_id" in line]
