"""Retention cohorts and churn by paying status against DuckDB SQL, and on hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from userpulse import jobs
from userpulse.plans import retention, sql
from userpulse.sources import schemas


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["weekly_retention_cohorts", "payer_churn_rate", "reactivation_rate", "cohort_revenue", "label_horizon_sensitivity"])
def test_matches_reference_sql(spark, data_root, oracle, same, name, folder):
    data_dir = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = oracle(data_dir, sql.load(name))
    same(actual, expected, list(actual.columns))


def _submits(spark, rows):
    return spark.createDataFrame(rows, schemas.SUBMITS)


def test_cohorts_by_hand(spark):
    t = dt.datetime
    rows = [
        # student 1: first week of 2024-01-01 (a Monday), back two weeks later
        (1, t(2024, 1, 1, 9), 1, 10, 1, 1.0, True),
        (2, t(2024, 1, 7, 23, 59), 1, 11, 1, 0.0, False),
        (3, t(2024, 1, 15, 0, 0), 1, 10, 2, 1.0, True),
        # the same row delivered twice, and a NULL attempt number
        (4, t(2024, 1, 3, 12), 2, 10, None, None, None),
        (4, t(2024, 1, 3, 12), 2, 10, None, None, None),
        # student 3 starts on a Sunday, in the same cohort week as 1 and 2
        (5, t(2024, 1, 7, 8), 3, 12, 1, 1.0, True),
        (6, t(2024, 1, 8, 8), 3, 12, 2, 1.0, True),
        # student 4 joins the next week
        (7, t(2024, 1, 10, 8), 4, 12, 1, 1.0, True),
    ]
    got = [tuple(r) for r in retention.weekly_retention_cohorts(_submits(spark, rows)).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 0, 3, 3, 1.0),
        (dt.date(2024, 1, 1), 1, 3, 1, 1 / 3),
        (dt.date(2024, 1, 1), 2, 3, 1, 1 / 3),
        (dt.date(2024, 1, 8), 0, 1, 1, 1.0),
        # nobody of this cohort was active a week later
        (dt.date(2024, 1, 8), 1, 1, 0, 0.0),
    ]


def test_cohort_sizes_add_up_to_users(spark, sf001):
    submits = jobs.load_submits(spark, sf001)
    cohorts = retention.weekly_retention_cohorts(submits)
    sizes = cohorts.where(F.col("week_offset") == 0).agg(F.sum("cohort_size")).first()[0]
    assert sizes == submits.select("user_id").distinct().count()
    assert cohorts.where(F.col("active_users") > F.col("cohort_size")).count() == 0


def test_payer_split_adds_up_to_churn_rate(spark, sf001):
    split = jobs.payer_churn_rate(spark, sf001).groupBy("day").agg(F.sum("joined").alias("j"), F.sum("churned").alias("c"))
    total = jobs.churn_rate_by_day(spark, sf001)
    mismatched = split.join(total, "day", "full").where(
        (F.col("j") != F.col("joined")) | (F.col("c") != F.col("churned")) | F.col("j").isNull() | F.col("joined").isNull()
    )
    assert mismatched.count() == 0


def test_reactivated_never_exceed_churned_and_match_churn_counts(spark, sf001):
    react = jobs.reactivation_rate(spark, sf001)
    assert react.where(F.col("reactivated") > F.col("churned")).count() == 0
    churn = jobs.churn_rate_by_day(spark, sf001)
    assert react.join(churn, "day").where(react["churned"] != churn["churned"]).count() == 0


def test_cohort_revenue_by_hand(spark):
    import decimal

    t = dt.datetime
    submits = _submits(
        spark,
        [
            (1, t(2024, 1, 2, 9), 1, 10, 1, 1.0, True),
            (2, t(2024, 1, 16, 9), 1, 10, 2, 1.0, True),
            (3, t(2024, 1, 3, 9), 2, 11, 1, 0.0, False),
        ],
    )
    d = decimal.Decimal
    payments = spark.createDataFrame(
        [
            # paid the week before the first attempt: counts in week 0
            (1, 1, t(2023, 12, 28, 10), d("10.00"), "card"),
            # the same charge delivered twice, then a partial refund in week 2
            (2, 1, t(2024, 1, 15, 10), d("5.00"), "card"),
            (2, 1, t(2024, 1, 15, 10), d("5.00"), "card"),
            (3, 1, t(2024, 1, 17, 10), d("-2.50"), "card"),
            # a NULL amount adds nothing; student 9 never attempts anything
            (4, 2, t(2024, 1, 4, 10), None, "card"),
            (5, 9, t(2024, 1, 4, 10), d("99.00"), "card"),
        ],
        schemas.PAYMENTS,
    )
    got = [tuple(r) for r in retention.cohort_revenue(submits, payments).collect()]
    assert got == [
        (dt.date(2024, 1, 1), 0, 2, d("10.00"), d("10.00"), 5.0),
        (dt.date(2024, 1, 1), 1, 2, d("0.00"), d("10.00"), 5.0),
        (dt.date(2024, 1, 1), 2, 2, d("2.50"), d("12.50"), 6.25),
    ]


def test_fourteen_day_horizon_matches_churn_rate_and_rates_grow_with_horizon(spark, sf001):
    sens = jobs.label_horizon_sensitivity(spark, sf001)
    churn = jobs.churn_rate_by_day(spark, sf001)
    assert sens.join(churn, "day").where(sens["churned_14"] != churn["churned"]).count() == 0
    assert sens.where((F.col("churned_7") < F.col("churned_14")) | (F.col("churned_14") < F.col("churned_28"))).count() == 0


def test_rates_are_null_until_their_horizon_has_ended(spark):
    t = dt.datetime
    # Student 1 is active on 20 dates in a row, student 2 on the first of them only.
    rows = [(i, t(2024, 1, 1, 9) + dt.timedelta(days=i), 1, 7, 1, 1.0, True) for i in range(20)]
    submits = _submits(spark, [*rows, (99, t(2024, 1, 1, 9), 2, 7, 1, 1.0, True)])
    sens = retention.label_horizon_sensitivity(submits).collect()
    assert [r["churned_7"] for r in sens] == [1] * 13 + [None] * 7
    assert [r["churn_rate_14"] for r in sens] == [0.5] * 6 + [None] * 14
    assert {r["churned_28"] for r in sens} == {None}
    back = retention.reactivation_rate(submits, horizon=17).collect()
    assert [(r["churned"], r["reactivated"]) for r in back[:7]] == [(1, 0)] * 3 + [(1, None)] * 3 + [(None, None)]
