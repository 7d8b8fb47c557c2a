"""How the student-by-date panel is dealt out."""

import datetime as dt
import math

import pytest

from userpulse import jobs
from userpulse.operators import panel as P


def test_partitions_grow_with_the_panel(spark, monkeypatch):
    rows = [(user, dt.datetime(2024, 3, 1 + user % 20)) for user in range(1000)]
    submits = spark.createDataFrame(rows, "user_id long, timestamp timestamp_ntz")
    calendar = P.Calendar.of(submits)
    monkeypatch.setattr(P, "PARTITION_ROWS", 500)
    panel = P.user_day_grid(submits, calendar)
    # 1000 students on 20 dates; their number is known to within a few hundredths.
    assert panel.rdd.getNumPartitions() >= 35
    assert panel.count() == 20_000


@pytest.mark.parametrize(
    "job, keys",
    [
        (jobs.daily_task_rollup, ["user_id", "day"]),
        (jobs.task_completion_rate_14d, ["user_id", "day"]),
        (jobs.behaviour_score, ["user_id"]),
        (jobs.student_topic_mastery, ["user_id", "topic"]),
        (jobs.study_sessions, ["user_id"]),
        (jobs.publish_attempts, ["submit_id"]),
    ],
)
def test_partitions_grow_with_the_log(spark, sf0001, monkeypatch, job, keys):
    dealt, repartition = [], type(spark.range(1)).repartition
    monkeypatch.setattr(type(spark.range(1)), "repartition", lambda df, n, *by: dealt.append((n, list(by))) or repartition(df, n, *by))
    monkeypatch.setattr(P, "PARTITION_ROWS", 100)
    result = job(spark, sf0001)
    attempts = jobs.load_submits(spark, sf0001)
    if job is jobs.behaviour_score:
        attempts = attempts.where(attempts.timestamp < dt.datetime.combine(jobs.SCORE_DAY + dt.timedelta(days=1), dt.time()))
    assert (math.ceil(attempts.count() / 100), keys) in dealt
    assert result.count() > 0
