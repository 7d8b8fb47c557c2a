"""Hand-worked expectations on a six-attempt edge case and one-change variants of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from userpulse.plans import activity, behaviour, rfm, training
from userpulse.sources import schemas

D = dt.date
TS = dt.datetime

# Made-up attempts: month/day boundaries, a task solved twice, a task missing from the
# catalogue (9), a level outside 1..4 (task 3), a user starting late and a 12-date gap.
ROWS = [
    (1, TS(2022, 11, 4, 9, 0, 0), 1, 1, 1, 0.25, False),
    (2, TS(2022, 11, 4, 23, 59, 59, 999999), 1, 1, 2, 1.0, True),
    (3, TS(2022, 11, 5, 0, 0, 0), 1, 1, 3, 1.0, True),
    (4, TS(2022, 11, 5, 10, 0, 0), 1, 2, 1, 0.5, False),
    (5, TS(2022, 11, 6, 12, 0, 0), 2, 9, 1, 0.75, True),
    (6, TS(2022, 11, 19, 8, 0, 0), 2, 3, 1, 0.5, True),
]
TASKS = [(1, 1, None, None, None), (2, 3, None, None, None), (3, 5, None, None, None)]


@pytest.fixture
def data(spark):
    def make(rows=ROWS, tasks=TASKS):
        s = spark.createDataFrame(rows, schemas.SUBMITS)
        t = spark.createDataFrame(tasks, schemas.TASKS)
        return s, t

    return make


def as_dict(df, keys=("user_id", "day")):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_daily_rollup_and_panels(data):
    s, _ = data()
    got = [tuple(r) for r in activity.daily_activity(s).collect()]
    assert got == [(1, D(2022, 11, 4), 2, 1, 1), (1, D(2022, 11, 5), 2, 2, 1), (2, D(2022, 11, 6), 1, 1, 1), (2, D(2022, 11, 19), 1, 1, 1)]
    dense = activity.dense_activity(s)
    assert dense.count() == 8
    assert dense.where("n_submits = 0").where("n_tasks != 0 or n_solved != 0").count() == 0
    assert activity.dense_activity_continuous(s).count() == 32
    assert [r["day"] for r in activity.calendar_gaps(s.sparkSession, s).orderBy("day").collect()] == [
        D(2022, 11, d) for d in range(7, 19)
    ]


EXPECTED_RFM = {
    (1, D(2022, 11, 4)): (0, 2 / 14, 0.5, 1, 0),
    (1, D(2022, 11, 5)): (0, 4 / 14, 0.5, 2, 1),
    (1, D(2022, 11, 6)): (1, 4 / 14, 0.5, 2, 1),
    (1, D(2022, 11, 19)): (14, 4 / 14, 0.5, 2, 1),
    (2, D(2022, 11, 4)): (None, 0.0, 0.0, 0, 0),
    (2, D(2022, 11, 5)): (None, 0.0, 0.0, 0, 0),
    (2, D(2022, 11, 6)): (0, 1 / 14, 1.0, 1, 0),
    (2, D(2022, 11, 19)): (0, 2 / 14, 1.0, 2, 1),
}
RFM_VALUES = ["days_offline", "avg_submits_14d", "success_rate_14d", "solved_total", "target_14d"]


def test_rfm_variants(data):
    s, _ = data()
    got = as_dict(rfm.rfm_features(s))
    assert set(got) == set(EXPECTED_RFM)
    for key, want in EXPECTED_RFM.items():
        assert tuple(got[key][c] for c in RFM_VALUES) == pytest.approx(want), key
    cont = as_dict(rfm.rfm_continuous(s))
    incl = as_dict(rfm.rfm_inclusive_label(s))
    assert len(cont) == 32
    for key, want in EXPECTED_RFM.items():
        want = list(want)
        if key == (1, D(2022, 11, 19)):
            want[1] = want[2] = 0.0
        assert tuple(cont[key][c] for c in RFM_VALUES) == pytest.approx(tuple(want)), key
        if key in ((1, D(2022, 11, 5)), (2, D(2022, 11, 19))):
            want[4] = 0
        assert tuple(incl[key][c] for c in RFM_VALUES) == pytest.approx(tuple(want)), key


SET_A = {
    "is_weekend": (1, 1, 1),
    "days_offline": (0, 14, 0),
    "max_days_off": (0, 14, 2),
    "days_online": (2, 0, 14),
    "max_days_on": (2, 2, 14),
    "avg_submits_14d": (4 / 14, 4 / 14, 2 / 14),
    "success_rate_14d": (0.5, 0.5, 1.0),
    "solved_total": (2, 2, 2),
    "subm_p_task_14d": (2.0, 0.0, 1.0),
    "solved_task_rate_14d": (1.0, 0.0, 1.0),
    "avg_score_14d": (2 / 14, 0.0, 1.25 / 14),
    "score_diff": (2 / 14, -2 / 14, 1.25 / 14),
    "avg_level_14d": (2.0, 0.0, 0.0),
    "avg_slvd_level_14d": (0.5, 0.0, 0.0),
}
SET_A_KEYS = [(1, D(2022, 11, 5)), (1, D(2022, 11, 19)), (2, D(2022, 11, 19))]


def test_feature_set_a(data):
    s, t = data()
    got = as_dict(behaviour.set_a(s, t))
    assert len(got) == 8
    for col, values in SET_A.items():
        assert tuple(got[k][col] for k in SET_A_KEYS) == pytest.approx(values), col
    scores = as_dict(behaviour.behaviour_score(s, t, D(2022, 11, 19)))
    assert scores[(1, D(2022, 11, 19))]["predict_14d"] == pytest.approx(-2.608429, abs=1e-6)
    assert scores[(2, D(2022, 11, 19))]["predict_14d"] == pytest.approx(-24.700018, abs=1e-6)
    history = as_dict(behaviour.behaviour_score_history(s, t))
    assert history[(1, D(2022, 11, 5))]["predict_14d"] == pytest.approx(-5.558929, abs=1e-6)


SET_B = {
    "month_day": (0.05, 0.19, 0.06, 0.19),
    "month": (1.1, 1.1, 1.1, 1.1),
    "week_day": (0.6, 0.6, 0.7, 0.6),
    "days_offline": (0, 14, None, 0),
    "online_days": (2, 2, 0, 1),
    "avg_online": (1.0, 0.5, 0.0, 0.25),
    "offline_days": (0, 2, 3, 3),
    "avg_ofline": (0.0, 0.5, 1.0, 0.75),
    "avg_submits_14d": (4 / 14, 4 / 14, 0.0, 1 / 14),
    "success_rate_14d": (0.5, 0.5, 0.0, 1.0),
    "solved_total": (2, 2, 0, 1),
    "avg_level_task": (2.0, 0.0, 0.0, 5.0),
    "max_level_task_solved": (1, 0, 0, 5),
    "day_score_14": (2.0, 2.0, 0.0, 0.5),
    "total_score": (2.0, 2.0, 0.0, 0.5),
    "target_14d": (1, 1, 0, 1),
}
SET_B_KEYS = [(1, D(2022, 11, 5)), (1, D(2022, 11, 19)), (2, D(2022, 11, 6)), (2, D(2022, 11, 19))]


def test_feature_set_b(data):
    s, t = data()
    got = as_dict(training.training_set(s, t))
    assert len(got) == 8
    for col, values in SET_B.items():
        assert tuple(got[k][col] for k in SET_B_KEYS) == pytest.approx(values), col
    history = as_dict(training.churn_score_history(s, t))
    want = (-3.710755, -2.364495, None, -4.791177)
    for key, value in zip(SET_B_KEYS, want):
        if value is None:
            assert history[key]["predict_14d"] is None
        else:
            assert history[key]["predict_14d"] == pytest.approx(value, abs=1e-6), key
    on_day = as_dict(training.churn_score(s, t, D(2022, 11, 19)))
    assert set(on_day) == {(1, D(2022, 11, 19)), (2, D(2022, 11, 19))}


def test_repeated_catalogue_row(data):
    s, t = data(tasks=TASKS + [(1, 1, None, None, None)])
    base_s, base_t = data()
    a, b = as_dict(behaviour.set_a(s, t)), as_dict(behaviour.set_a(base_s, base_t))
    assert a == b
    doubled = as_dict(training.training_set(s, t))
    assert doubled[(1, D(2022, 11, 5))]["avg_submits_14d"] == pytest.approx(7 / 14)


def test_task_at_two_levels(data):
    s, t = data(tasks=TASKS + [(1, 2, None, None, None)])
    base = as_dict(behaviour.set_a(*data()))
    got = as_dict(behaviour.set_a(s, t))
    first_eight = ["is_weekend", "days_offline", "max_days_off", "days_online", "max_days_on", "avg_submits_14d", "success_rate_14d", "solved_total"]
    for key in got:
        assert {c: got[key][c] for c in first_eight} == {c: base[key][c] for c in first_eight}
    # Task 1's three attempts now count twice: A = 7 matched positive attempts over 2 tasks.
    assert got[(1, D(2022, 11, 5))]["subm_p_task_14d"] == pytest.approx(3.5)


def test_zero_task_and_null_submit(data):
    extra = [
        (7, TS(2022, 11, 4, 12, 0, 0), 1, 0, 4, 0.0, False),
        (8, TS(2022, 11, 4, 13, 0, 0), 1, 2, None, 0.1, False),
    ]
    s, _ = data(rows=ROWS + extra)
    e1 = as_dict(activity.daily_activity(s))[(1, D(2022, 11, 4))]
    e2 = as_dict(activity.daily_activity_rows(s))[(1, D(2022, 11, 4))]
    e3 = as_dict(activity.dense_activity(s))[(1, D(2022, 11, 4))]
    e4 = as_dict(activity.dense_activity_continuous(s))[(1, D(2022, 11, 4))]
    assert (e1["n_submits"], e2["n_submits"]) == (3, 4)
    assert e3["n_tasks"] == 3 and e4["n_tasks"] == 2


def test_unobserved_scoring_day_and_empty_log(data, spark):
    s, t = data()
    assert training.churn_score(s, t, D(2022, 11, 10)).count() == 0
    assert behaviour.behaviour_score(s, t, D(2022, 11, 10)).count() == 0
    empty = spark.createDataFrame([], schemas.SUBMITS)
    for df in (
        activity.daily_activity(empty),
        activity.dense_activity(empty),
        activity.dense_activity_continuous(empty),
        rfm.rfm_features(empty),
        rfm.rfm_continuous(empty),
        behaviour.set_a(empty, t),
        training.training_set(empty, t),
        training.churn_score(empty, t, D(2022, 11, 19)),
    ):
        assert df.count() == 0
    assert rfm.rfm_features(empty).columns == rfm.RFM_COLUMNS
