"""Retention views of the attempt log: weekly cohorts and their revenue, churn by paying status, reactivation.

Cohorts follow the usual product-analytics definition: a student's cohort is the
Monday-started week of their first attempt, and the student is retained in week ``k`` of
the cohort if they attempted anything in that week. The log is first reduced to one row
per student and active week (partial aggregation on the map side, so a very active
student sends at most one row per week to the exchange); the cohort is a per-student
minimum over those rows, whose number per student is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.operators import rollups
from userpulse.operators import windows as W
from userpulse.operators.panel import Calendar
from userpulse.plans import monetary
from userpulse.plans.rfm import observed_counts_panel, recency, silent_ahead

REVENUE = "decimal(22,2)"


def active_weeks(submits: DataFrame) -> DataFrame:
    """One row per (user_id, week) with at least one attempt; weeks start on Monday."""
    week = F.date_trunc("week", F.col("day")).cast("date")
    return rollups.with_day(submits).select("user_id", week.alias("week")).distinct()


def _with_cohort(weeks: DataFrame) -> DataFrame:
    """Active weeks with each student's cohort week (the first of them) and the week offset."""
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    tagged = weeks.select("user_id", "week", cohort.alias("cohort_week"))
    return tagged.withColumn("week_offset", _offset("week"))


def _offset(week: str) -> Column:
    # Both weeks start on a Monday, so the difference is a whole number of weeks.
    return (F.datediff(week, "cohort_week") / 7).cast("int")


def _every_week(counts: DataFrame, zeros: dict[str, Column]) -> DataFrame:
    """Add the elapsed weeks that ``counts`` (cohort_week, week_offset, measures) lacks, with zeros.

    ``counts`` has at most one row for each cohort and week of the log.
    """
    latest = F.max(F.date_add("cohort_week", F.col("week_offset") * 7))
    measures = F.map_from_entries(F.collect_list(F.struct("week_offset", F.struct(*zeros))))
    cohorts = counts.groupBy("cohort_week").agg(measures.alias("by_week"), latest.alias("latest"))
    weeks = (F.datediff(F.max("latest").over(Window.partitionBy(F.lit(0))), "cohort_week") / 7).cast("int")
    grid = cohorts.withColumn("weeks", weeks).select("cohort_week", "by_week", F.explode(F.sequence(F.lit(0), "weeks")).alias("week_offset"))
    return grid.select(
        "cohort_week", "week_offset", *[F.coalesce(F.try_element_at("by_week", F.col("week_offset"))[c], zero).alias(c) for c, zero in zeros.items()]
    )


def _cohort_size() -> Column:
    # Every student is active in offset 0 of their own cohort, so that count is the size.
    return F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))


def weekly_retention_cohorts(submits: DataFrame) -> DataFrame:
    """Per cohort week and elapsed week: cohort size, students active (maybe none), and the retained share."""
    tagged = _with_cohort(active_weeks(submits))
    counts = _every_week(tagged.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")), {"active_users": F.lit(0)})
    return counts.select(
        "cohort_week",
        "week_offset",
        _cohort_size().alias("cohort_size"),
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    ).orderBy("cohort_week", "week_offset")


def cohort_revenue(submits: DataFrame, payments: DataFrame) -> DataFrame:
    """Net payments per weekly cohort and week offset, cumulated into revenue per student.

    Payments are counted once per ``payment_id`` and summed per student and week, then
    meet the student's active weeks in one exchange by student, where the cohort week is
    found; each side sends at most one row per student-week. Payments made before a
    student's first attempt count in the cohort's first week; students who never attempt
    anything belong to no cohort. Every elapsed week gets a row.
    """
    activity = active_weeks(submits).select(
        "user_id", "week", F.lit(True).alias("active"), F.lit(None).cast(REVENUE).alias("amount")
    )
    week = F.date_trunc("week", to_day("paid_at")).cast("date")
    paid = (
        payments.dropDuplicates(["payment_id"])
        .groupBy("user_id", week.alias("week"))
        .agg(F.sum("amount").cast(REVENUE).alias("amount"))
        .select("user_id", "week", F.lit(False).alias("active"), "amount")
    )
    cohort = F.min(F.when(F.col("active"), F.col("week"))).over(Window.partitionBy("user_id"))
    tagged = activity.unionByName(paid).select("week", "active", "amount", cohort.alias("cohort_week"))
    per_offset = (
        tagged.where(F.col("cohort_week").isNotNull())
        .groupBy("cohort_week", F.greatest(_offset("week"), F.lit(0)).alias("week_offset"))
        .agg(F.count_if("active").alias("active_users"), F.sum("amount").alias("revenue"))
    )
    per_offset = _every_week(per_offset, {"active_users": F.lit(0), "revenue": F.lit(0)})
    amount = F.col("revenue").cast(REVENUE)
    by_cohort = Window.partitionBy("cohort_week")
    running = F.sum(amount).over(
        by_cohort.orderBy("week_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ).cast(REVENUE)
    size = _cohort_size()
    return per_offset.select(
        "cohort_week",
        "week_offset",
        size.alias("cohort_size"),
        amount.alias("revenue"),
        running.alias("cumulative_revenue"),
        (running.cast("double") / size.cast("double")).alias("revenue_per_student"),
    ).orderBy("cohort_week", "week_offset")


def payer_churn_rate(submits: DataFrame, payments: DataFrame) -> DataFrame:
    """Churn rate per observed date, split by whether the student paid in the last 14 days.

    ``paying`` is true where the student's net spend over the 14 calendar days ending that
    date is positive. Joined students and the churn label are those of the RFM table.
    """
    table = monetary.rfm_monetary(submits, payments)
    joined = F.col("days_offline").isNotNull()
    return (
        table.groupBy("day", (F.col("spend_14d") > 0).alias("paying"))
        .agg(
            F.count_if(joined).alias("joined"),
            F.count_if(joined & (F.col("target_14d") == 1)).alias("churned"),
        )
        .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("joined").cast("double")))
        .orderBy("day", "paying")
    )


def _once_settled(count: str, calendar: Calendar, horizon: int) -> Column:
    """``count`` on dates that ``horizon`` observed dates follow, NULL on later ones."""
    return F.when(F.col("day") <= F.lit(calendar.last_settled(horizon)).cast("date"), F.col(count)).alias(count)


def reactivation_rate(submits: DataFrame, horizon: int = 30, window: int = 14) -> DataFrame:
    """Per observed date: students labelled churned, and how many come back within ``horizon`` days.

    A student is churned on a date when they were active on or before it and are silent
    over the next ``window`` observed dates (the label of the RFM table). They reactivate
    when they attempt anything in the ``horizon`` calendar days after the date. The share
    says how final the churn label is. Counts are NULL on dates too recent to tell. Both
    frames run on the RFM panel's partitioning.
    """
    calendar = Calendar.of(submits)
    panel = observed_counts_panel(submits, calendar)
    joined = recency(F.col("n_submits") > 0).isNotNull()
    churned = joined & (silent_ahead("n_submits", window) == 1)
    back = F.coalesce(F.sum("n_submits").over(W.days_between(1, horizon)), F.lit(0)) > 0
    flags = panel.select("day", churned.alias("is_churned"), (churned & back).alias("is_back"))
    return (
        flags.groupBy("day")
        .agg(F.count_if("is_churned").alias("churned"), F.count_if("is_back").alias("reactivated"))
        .withColumn("churned", _once_settled("churned", calendar, window))
        .withColumn("reactivated", F.when(F.date_add("day", horizon) <= F.lit(calendar.hi).cast("date"), _once_settled("reactivated", calendar, window)))
        .withColumn(
            "reactivation_rate", F.try_divide(F.col("reactivated").cast("double"), F.col("churned").cast("double"))
        )
        .orderBy("day")
    )


def label_horizon_sensitivity(submits: DataFrame, horizons: tuple[int, ...] = (7, 14, 28)) -> DataFrame:
    """Churn rate per observed date under several label horizons (in observed dates).

    The same joined students are labelled churned when silent over the next ``h``
    observed dates, for each ``h``; comparing the rates shows how much the 14-day choice
    drives the label. A horizon's counts are NULL until it has ended. All horizons are
    windows over one panel partitioned by student.
    """
    calendar = Calendar.of(submits)
    panel = observed_counts_panel(submits, calendar)
    joined = recency(F.col("n_submits") > 0).isNotNull()
    flags = panel.select(
        "day",
        joined.alias("joined"),
        *[(joined & (silent_ahead("n_submits", h) == 1)).alias(f"churned_{h}") for h in horizons],
    )
    rates = [
        F.try_divide(F.col(f"churned_{h}").cast("double"), F.col("joined").cast("double")).alias(f"churn_rate_{h}")
        for h in horizons
    ]
    return (
        flags.groupBy("day")
        .agg(F.count_if("joined").alias("joined"), *[F.count_if(f"churned_{h}").alias(f"churned_{h}") for h in horizons])
        .select("day", "joined", *[_once_settled(f"churned_{h}", calendar, h) for h in horizons])
        .select("day", "joined", *[f"churned_{h}" for h in horizons], *rates)
        .orderBy("day")
    )
