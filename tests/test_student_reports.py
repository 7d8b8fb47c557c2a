"""Reports on sessions, lifetimes, segments, topics and task difficulty, against SQL and brute force."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from userpulse import jobs
from userpulse.operators import difficulty
from userpulse.plans import backtest, journeys, sql
from userpulse.sources import schemas

QUERIES = [
    "study_sessions",
    "churn_survival",
    "quit_tasks",
    "time_to_first_solve",
    "rfm_segments",
    "churn_by_payment_method",
    "publish_attempts",
    "student_topic_mastery",
    "next_task_suggestions",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, oracle, same, name, folder):
    data_dir = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    same(actual, oracle(data_dir, sql.load(name)), list(actual.columns))


def _submits(spark, rows):
    return spark.createDataFrame(rows, schemas.SUBMITS)


def test_sessions_cross_midnight_and_keep_exact_gaps(spark):
    t = dt.datetime
    rows = [
        (1, t(2024, 1, 1, 23, 40), 1, 7, 1, 1.0, True),
        (2, t(2024, 1, 2, 0, 10), 1, 7, 2, None, None),
        (2, t(2024, 1, 2, 0, 10), 1, 7, 2, None, None),
        (3, t(2024, 1, 2, 0, 40), 1, 8, 1, 1.0, True),
        (4, t(2024, 1, 2, 1, 10, 0, 1), 1, 8, 2, 0.0, False),
    ]
    got = sorted(tuple(r) for r in journeys.study_sessions(_submits(spark, rows)).collect())
    assert got == [
        (1, t(2024, 1, 1, 23, 40), t(2024, 1, 2, 0, 40), 60.0, 3, 2, 2),
        (1, t(2024, 1, 2, 1, 10, 0, 1), t(2024, 1, 2, 1, 10, 0, 1), 0.0, 1, 1, 0),
    ]


@pytest.mark.parametrize("name", ["study_sessions", "churn_survival", "quit_tasks", "time_to_first_solve"])
def test_empty_log_gives_no_rows(spark, name):
    assert getattr(journeys, name)(_submits(spark, [])).collect() == []


def test_published_and_quarantined_attempts_are_all_attempts(spark, sf0001):
    for _ in range(2):
        jobs.publish_attempts(spark, sf0001)
        sound, aside = spark.table("attempts"), spark.table("attempts_quarantine")
        ids = sound.select("submit_id").unionByName(aside.select("submit_id"))
        every = jobs.load_submits(spark, sf0001).select("submit_id").distinct().count()
        assert ids.count() == ids.distinct().count() == every
        assert aside.where(F.size("reasons") == 0).count() == 0


def test_skill_of_extreme_students_is_finite():
    won = difficulty.best_skills(np.zeros(3000, int), np.linspace(-9, 9, 3000), np.ones(3000), 1)
    assert 0 < won[0] < 20


def test_backtest_learns_only_from_labels_known_then(spark, sf0001, tmp_path):
    submits, tasks = jobs.load_submits(spark, sf0001), jobs.load_tasks(spark, sf0001)
    whole = {r["score_day"]: r for r in backtest.churn_backtest(submits, tasks, weights_path=str(tmp_path / "weights")).collect()}
    kept = spark.read.parquet(str(tmp_path / "weights"))
    assert {r["score_day"] for r in kept.select("score_day").distinct().collect()} == set(whole)
    day = max(d for d in whole if d.month == 12)
    days = sorted(r[0] for r in submits.select(F.to_date("timestamp")).distinct().collect())
    end = days[days.index(day) + 14]
    before = {r["score_day"]: r for r in backtest.churn_backtest(submits.where(F.to_date("timestamp") <= F.lit(end)), tasks).collect()}
    for name in ("n_train", "n_scored", "churned", "accuracy"):
        assert before[day][name] == whole[day][name]
    assert before[day]["auc_margin"] == pytest.approx(whole[day]["auc_margin"], abs=1e-9)


def test_jobs_read_named_tables_like_files(spark, sf0001, same, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS study LOCATION '{tmp_path}/study'")
    for name in ("submits", "tasks"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.mode("overwrite").saveAsTable(f"study.{name}")
    named = jobs.publish_attempts(spark, "database:study").toPandas()
    same(named, jobs.publish_attempts(spark, sf0001).toPandas())
    spark.sql("DROP DATABASE study CASCADE")
