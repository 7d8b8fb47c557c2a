"""Task paths, gateway tasks, close pairs, phases and hazards, against SQL or plain computation."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest

from userpulse import jobs
from userpulse.plans import hazard, phases, solving, sql
from userpulse.sources import schemas


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_close_pairs_match_sql(spark, data_root, oracle, same, folder):
    data_dir = os.path.join(data_root, folder)
    actual = jobs.close_solving_pairs(spark, data_dir).toPandas()
    same(actual, oracle(data_dir, sql.load("close_solving_pairs")), list(actual.columns))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_paths_match_sql(spark, data_root, oracle, same, folder):
    data_dir = os.path.join(data_root, folder)
    actual = jobs.task_paths(spark, data_dir).toPandas()
    assert actual["path"].map(len).max() > 3
    same(actual, oracle(data_dir, sql.load("task_paths")), list(actual.columns))


@pytest.mark.parametrize("name", ["student_silence_alerts", "unused_payments"])
def test_alerts_match_sql_on_odd_tables(spark, data_root, oracle, same, name):
    data_dir = os.path.join(data_root, "odd")
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    same(actual, oracle(data_dir, sql.load(name)), list(actual.columns))


def _log(spark, solves):
    """Attempts made up for the test: (user, task, minute, solved)."""
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, start + dt.timedelta(minutes=m), u, t, 1, 1.0, s) for i, (u, t, m, s) in enumerate(solves)], schemas.SUBMITS)


def test_close_pairs_at_bucket_edges(spark):
    # Exactly 30 minutes apart counts, also across a bucket's edge; later solves of a task don't.
    solves = [(1, 1, 0, True), (2, 1, 30, True), (1, 2, 29, True), (2, 2, 59, True), (1, 3, 0, True), (2, 3, 31, True), (1, 3, 31, True), (3, 1, 0, True), (3, 2, 29, True)]
    found = sorted(tuple(r) for r in solving.close_solving_pairs(_log(spark, solves)).collect())
    assert found == [(1, 2, 2, 3, 2, 0), (1, 3, 2, 2, 0, 0), (2, 3, 2, 2, 0, 2)]


def test_importance_solves_its_equation(spark, sf0001):
    found = {r["task_id"]: r for r in jobs.gateway_tasks(spark, sf0001).collect()}
    orders = {}
    for r in sorted(solving.first_solves(jobs.load_submits(spark, sf0001)).collect(), key=lambda r: r["place"]):
        orders.setdefault(r["user_id"], []).append(r["task_id"])
    tasks = sorted({t for o in orders.values() for t in o})
    counts = np.zeros((len(tasks), len(tasks)))
    for order in orders.values():
        for a, b in itertools.pairwise(order):
            counts[tasks.index(a), tasks.index(b)] += 1
    reached = counts.sum(0)
    steps = np.where(reached > 0, counts / np.maximum(reached, 1), 1 / len(tasks))
    want = np.linalg.solve(np.eye(len(tasks)) - 0.85 * steps, np.full(len(tasks), 0.15 / len(tasks)))
    assert [found[t]["importance"] for t in tasks] == pytest.approx(want, abs=1e-11)
    assert all(found[t]["solvers"] == sum(t in o for o in orders.values()) for t in tasks)
    assert all(found[t]["led_on"] == sum(t in o[:-1] for o in orders.values()) for t in tasks)


def test_importance_when_nothing_leads_on(spark):
    found = {r["task_id"]: r for r in solving.gateway_tasks(_log(spark, [(1, 5, 0, True), (2, 6, 0, True), (3, 0, 0, True), (3, 7, 0, False)])).collect()}
    assert set(found) == {5, 6} and all(r["importance"] == pytest.approx(0.5) and r["led_on"] == 0 for r in found.values())


def _plain_phases(active):
    """Every way to cut a short series, by cost, number of phases and cuts."""
    n, tried = len(active), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            total = 0
            for start, end in itertools.pairwise((0, *cuts, n)):
                size, on = end - start, sum(active[start:end])
                total += 2 * math.log(n) - 2 * sum(c * math.log(c / size) for c in (on, size - on) if c)
            tried.append((round(total, 9), k, cuts))
    return [*itertools.pairwise((0, *min(tried)[2], n))]


def test_phases_equal_all_ways_to_cut():
    rand = random.Random(8)
    series = [[1], [1, 0], [1] * 12, [1, 0] * 6, [1] * 6 + [0] * 6, [1, 1, 1, 1, 0, 0, 0, 0, 1, 1, 1, 1]]
    series += [[1] + [int(rand.random() < (0.9 if i < cut else 0.1)) for i in range(rand.randint(1, 12))] for cut in range(12) for _ in range(4)]
    for active in series:
        assert phases.steady_phases(np.array(active)) == _plain_phases(active), active


def test_phases_cover_each_history(spark, sf0001):
    rows = {}
    for r in sorted(jobs.activity_phases(spark, sf0001).collect(), key=lambda r: (r["user_id"], r["phase"])):
        rows.setdefault(r["user_id"], []).append(r)
    log = jobs.load_submits(spark, sf0001).select("user_id", "timestamp", "submit").collect()
    dates = sorted({r["timestamp"].date() for r in log})
    for user, found in rows.items():
        active = {r["timestamp"].date() for r in log if r["user_id"] == user and r["submit"] is not None}
        assert [r["phase"] for r in found] == list(range(1, len(found) + 1))
        assert (found[0]["first_day"], found[-1]["last_day"]) == (min(active), dates[-1])
        for r, following in itertools.zip_longest(found, found[1:]):
            within = [d for d in dates if r["first_day"] <= d <= r["last_day"]]
            assert (r["days"], r["active_days"]) == (len(within), len(active & set(within)))
            assert not following or dates.index(following["first_day"]) == dates.index(r["last_day"]) + 1


def test_hazard_is_where_the_likelihood_is_flat(spark, sf0001):
    found = {r["feature"]: r for r in jobs.churn_hazard(spark, sf0001).collect()}
    cases = hazard.study_days(jobs.load_submits(spark, sf0001)).toPandas()
    w = np.log([found[f]["hazard_ratio"] for f in hazard.FEATURES])
    gradient, information = np.zeros(3), np.zeros((3, 3))
    for _, group in cases.groupby("k"):
        x, left = group[list(hazard.FEATURES)].to_numpy(float), group["target_14d"].to_numpy() == 1
        risk = np.exp(x @ w) / np.exp(x @ w).sum()
        mean = risk @ x
        gradient += x[left].sum(0) - left.sum() * mean
        information += left.sum() * ((x * risk[:, None]).T @ x - np.outer(mean, mean))
    errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert np.abs(gradient * errors).max() < 1e-6
    assert [found[f]["std_error"] for f in hazard.FEATURES] == pytest.approx(errors, rel=1e-6)


def test_hazard_with_a_case_far_from_all_others(spark):
    # Made-up cases; one that is alone in its group says nothing about the risk.
    cases = [(k, float(a), int((7 * i + 3 * k) % 10 < 8 - a)) for k in range(3) for a in range(5) for i in range(200)]
    schema = "k int, a double, left int"
    fit = lambda rows: hazard.fit_hazard(spark.createDataFrame(rows, schema), ("a",), "k", "left")
    (want, error), (found, its_error) = fit(cases), fit([*cases, (3, 1e6, 1)])
    assert want[0] < -0.1
    assert found == pytest.approx(want, rel=1e-6)
    assert its_error == pytest.approx(error, rel=1e-6)


@pytest.mark.parametrize("plan", [solving.task_paths, solving.gateway_tasks, solving.close_solving_pairs, phases.activity_phases])
def test_an_empty_log_gives_no_rows(spark, plan):
    assert plan(_log(spark, [])).isEmpty()
