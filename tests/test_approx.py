"""Sketched distinct counts stay within 5% of the exact counts, and are exact below 100."""

from userpulse import jobs


def _check(pairs):
    assert pairs, "no rows compared"
    for exact, approx in pairs:
        if exact < 100:
            assert approx == exact, (exact, approx)
        else:
            assert abs(approx - exact) <= 0.05 * exact, (exact, approx)


def test_daily_active_users(spark, sf001):
    exact = jobs.daily_active_users(spark, sf001)
    approx = jobs.approx_daily_active_users(spark, sf001)
    rows = exact.join(approx, "day", "full").select("active_users", "active_users_approx").collect()
    _check([(r[0], r[1]) for r in rows])


def test_daily_tasks(spark, sf001):
    exact = jobs.daily_activity(spark, sf001)
    approx = jobs.approx_daily_tasks(spark, sf001)
    joined = exact.join(approx, ["user_id", "day"], "full")
    rows = joined.select("n_tasks", "n_tasks_approx").collect()
    _check([(r[0], r[1]) for r in rows])
    mismatched = joined.where(
        (exact["n_submits"] != approx["n_submits"]) | (exact["n_solved"] != approx["n_solved"])
    ).count()
    assert mismatched == 0


def test_distinct_tasks_14d(spark, sf001):
    exact = jobs.task_completion_rate_14d(spark, sf001)
    approx = jobs.approx_distinct_tasks_14d(spark, sf001)
    rows = exact.join(approx, ["user_id", "day"], "full").select("attempted", "tasks_14d_approx").collect()
    assert len(rows) == exact.count()
    _check([(r[0], r[1]) for r in rows])
