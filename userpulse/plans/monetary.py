"""Monetary features: what each student paid over the last 14 calendar days.

Payments are deduplicated by ``payment_id`` (re-delivered webhooks repeat a payment in
every column), summed per user and calendar day with NULL amounts ignored, and then
summed over ``[day - 13, day]`` in exact decimal arithmetic. Payment days need not be
observed dates, and a payment up to 13 days before the log's first date still counts, so
the window runs on a continuous panel that starts 13 days early and is then cut to the
observed dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators import panel as P
from userpulse.operators import rollups
from userpulse.operators import windows as W
from userpulse.operators.panel import Calendar
from userpulse.plans.rfm import rfm_from_panel

SPEND = "decimal(22,2)"
WINDOW = 14


def daily_spend(payments: DataFrame) -> DataFrame:
    """Net amount per user and payment date, each payment counted once."""
    once = payments.dropDuplicates(["payment_id"])
    return once.groupBy("user_id", to_day("paid_at").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SPEND).alias("spend_day")
    )


def _panel(submits: DataFrame, payments: DataFrame) -> tuple[DataFrame, Calendar]:
    calendar = Calendar.of(submits)
    daily = rollups.daily_activity(submits).select("user_id", "day", "n_submits", "n_solved")
    fill = {"n_submits": 0, "n_solved": 0, "spend_day": F.lit(0).cast(SPEND)}
    panel = P.expand_panel(
        [daily, daily_spend(payments)],
        calendar,
        P.CONTINUOUS,
        fill=fill,
        lead_days=WINDOW - 1,
        users_from_first=True,
    )
    spend = F.sum("spend_day").over(W.last_days(WINDOW)).cast(SPEND)
    with_spend = panel.select("user_id", "day", "day_n", "n_submits", "n_solved", spend.alias("spend_14d"))
    return P.keep_observed(with_spend, calendar), calendar


def monetary_14d(submits: DataFrame, payments: DataFrame) -> DataFrame:
    """14-day spend for every user of the attempt log on every observed date."""
    panel, _ = _panel(submits, payments)
    return panel.select("day", "user_id", "spend_14d")


def rfm_monetary(submits: DataFrame, payments: DataFrame) -> DataFrame:
    """The labelled RFM table plus 14-day spend, from one panel."""
    panel, _ = _panel(submits, payments)
    return rfm_from_panel(panel, keep=("spend_14d",))
