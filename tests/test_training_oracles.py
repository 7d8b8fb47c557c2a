"""Feature set B jobs against a window-free DuckDB formulation at sf0.01."""

import os

import pytest

from userpulse import jobs
from userpulse.plans import sql

QUERIES = [
    "daily_task_rollup",
    "training_set",
    "training_set_mature",
    "churn_score",
    "churn_score_history",
    "churn_score_drift",
    "churn_class_on_day",
    "top_churn_risk",
    "label_balance",
    "training_file_shape",
]


@pytest.mark.parametrize("day", ["2024-09-05", "2024-11-14", "2024-12-01", "2025-01-30"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_day_equals_its_rows_of_the_training_table(spark, data_root, same, folder, day):
    import datetime as dt

    from userpulse.plans import training

    day, data_dir = dt.date.fromisoformat(day), os.path.join(data_root, folder)
    submits, tasks = jobs.load_submits(spark, data_dir), jobs.load_tasks(spark, data_dir)
    expected = training.training_set(submits, tasks).where(f"day = date'{day}'").drop(training.LABEL)
    actual = training.set_b_on_day(submits, tasks, day)
    assert [f.dataType for f in actual.schema] == [f.dataType for f in expected.schema]
    same(actual.toPandas(), expected.toPandas())
