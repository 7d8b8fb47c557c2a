"""Reasons of churn scores and the effect of paying, against plain computation."""

import datetime as dt

import numpy as np
import pytest

from userpulse import jobs
from userpulse.functions.weights import SET_B_WEIGHTS
from userpulse.plans import outreach, training


def test_reasons_are_the_largest_contributions(spark, sf0001):
    day = dt.date(2025, 1, 30)
    found = {}
    for r in jobs.churn_reasons(spark, sf0001).orderBy("user_id", "rank").collect():
        found.setdefault(r["user_id"], []).append(r)
    rows = training.set_b_on_day(jobs.load_submits(spark, sf0001), jobs.load_tasks(spark, sf0001), day).toPandas().dropna()
    names, weights = [n for n, _ in SET_B_WEIGHTS], np.array([w for _, w in SET_B_WEIGHTS])
    values = rows[names].to_numpy(float)
    parts = weights * (values - values.mean(0))
    for user, value, part in zip(rows["user_id"], values, parts, strict=True):
        best = [i for i in np.lexsort((np.arange(len(part)), -part.round(9))) if round(part[i], 9) > 0][:3]
        got = found.get(user, [])
        assert [(r["rank"], r["feature"], r["value"]) for r in got] == [(n, names[i], value[i]) for n, i in enumerate(best, 1)]
        assert [r["contribution"] for r in got] == pytest.approx(part[best], abs=1e-9)


def test_payers_are_compared_with_the_nearest_others(spark, sf001):
    found = {r["measure"]: r for r in jobs.paying_effect(spark, sf001).collect()}
    students = outreach.early_payers(jobs.load_submits(spark, sf001), spark.read.parquet(f"{sf001}/payments.parquet")).toPandas()
    x = np.column_stack([students["days_offline"], np.log1p(students["avg_submits_14d"]), students["success_rate_14d"], np.ones(len(students))]).astype(float)
    paid = students["payer"].to_numpy() == 1
    w, ridge = np.zeros(4), np.diag([1.0, 1, 1, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(ridge + (x * (p * (1 - p))[:, None]).T @ x, ridge @ w + x.T @ (p - paid))
    cents = np.round((x @ w) * 100).astype(int)
    assert 10 < paid.sum() < len(paid) / 2
    for measure in outreach.MEASURES:
        value = students[measure].to_numpy(float)
        away = np.abs(cents[~paid] - cents[paid][:, None])
        matches = [value[~paid][a == a.min()].mean() for a in away]
        r = found[measure]
        assert (r["payers"], r["others"], r["matched"]) == pytest.approx((value[paid].mean(), value[~paid].mean(), np.mean(matches)), abs=1e-9)


def test_without_payers_there_is_nothing_to_compare(spark, sf0001):
    payments = spark.read.parquet(f"{sf0001}/payments.parquet")
    assert outreach.paying_effect(jobs.load_submits(spark, sf0001), payments.limit(0)).isEmpty()
