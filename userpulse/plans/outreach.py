"""What outreach needs beside a churn score: why a student is at risk, and whether paying keeps students."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import to_day
from userpulse.functions.weights import SET_B_WEIGHTS
from userpulse.operators.linear_models import fit_logistic
from userpulse.operators.panel import Calendar
from userpulse.plans.rfm import rfm_features
from userpulse.plans.training import set_b_on_day, set_b_score
from userpulse.session import stored

MEASURES = ("days_offline", "avg_submits_14d", "success_rate_14d", "stayed")


def churn_reasons(submits: DataFrame, tasks: DataFrame, score_day: dt.date, k: int = 3) -> DataFrame:
    """The up to ``k`` features that raise each student's churn score most above the average student's.

    A feature contributes its weight times the student's distance from the mean. Contributions
    are compared after rounding to 9 decimals, and equal ones by the features' order.
    """
    students = stored(set_b_on_day(submits, tasks, score_day).where(set_b_score().isNotNull()), "scored-students")
    means = students.agg(*[F.avg(name).alias(name) for name, _ in SET_B_WEIGHTS]).first()
    parts = []
    for place, (name, weight) in enumerate(SET_B_WEIGHTS):
        value = F.col(name).cast("double")
        part = F.lit(weight) * (value - F.lit(means[name]))
        parts.append(F.struct((-F.round(part, 9)).alias("order"), F.lit(place).alias("place"), F.lit(name).alias("feature"), value.alias("value"), part.alias("contribution")))
    reasons = F.slice(F.array_sort(F.filter(F.array(*parts), lambda p: p["order"] < 0)), 1, k)
    ranked = students.select("user_id", F.posexplode(reasons).alias("at", "reason"))
    return ranked.select("user_id", (F.col("at") + 1).alias("rank"), "reason.feature", "reason.value", "reason.contribution")


def early_payers(submits: DataFrame, payments: DataFrame, window: int = 14) -> DataFrame:
    """Students on their check day, the ``window``th date from their first attempt on: features, stayed and whether they had paid.

    Only students whose check day ``window`` more observed dates follow are compared.
    """
    calendar = Calendar.of(submits)
    # One row per date.
    ordered = Window.partitionBy(F.lit(0)).orderBy("day")
    checks = calendar.observed.select("day", F.lead("day", window - 1).over(ordered).alias("check"), F.lead("day", 2 * window - 1).over(ordered).alias("end")).where("end is not null")
    first = submits.where(F.col("submit").isNotNull()).groupBy("user_id").agg(F.min(to_day("timestamp")).alias("day"))
    paid = payments.where("amount is null or amount >= 0").groupBy("user_id").agg(F.min(to_day("paid_at")).alias("paid"))
    students = first.join(checks, "day").join(paid, "user_id", "left").select("user_id", F.col("check").alias("day"), F.coalesce(F.col("paid") <= F.col("check"), F.lit(False)).cast("int").alias("payer"))
    return rfm_features(submits, calendar).join(students, ["user_id", "day"]).withColumn("stayed", 1 - F.col("target_14d"))


def paying_effect(submits: DataFrame, payments: DataFrame) -> DataFrame:
    """Means of early payers, of all other students, and of the others most similar to the payers.

    Students are alike if a logistic model finds them equally likely to pay. A payer is
    compared with all others whose margin, rounded to 2 decimals, is nearest. Others are
    summed up by margin first, so each payer's match is found among few rows.
    """
    students = stored(early_payers(submits, payments).withColumn("log_submits", F.log1p("avg_submits_14d")), "check-days")
    sizes = students.groupBy("payer").count().collect()
    schema = "measure string, payers double, others double, matched double"
    if len(sizes) < 2:
        # Without payers or others there is nothing to compare.
        return students.sparkSession.createDataFrame([], schema)
    model = fit_logistic(students, ["days_offline", "log_submits", "success_rate_14d"], "payer")
    cents = F.round(F.round(model.margin(), 2) * 100).cast("long")
    sums = [F.sum(F.when(F.col("payer") == side, F.col(m).cast("double"))).alias(f"{m}_{side}") for side in (0, 1) for m in MEASURES]
    counts = [F.count_if(F.col("payer") == side).alias(f"n_{side}") for side in (0, 1)]
    # One row for each rounded margin from here on.
    margins = students.groupBy(cents.alias("cents")).agg(*sums, *counts)
    other = F.when(F.col("n_0") > 0, F.struct("cents", "n_0", *[f"{m}_0" for m in MEASURES]))
    ordered = Window.partitionBy(F.lit(0)).orderBy("cents")
    below = F.last(other, True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first(other, True).over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    near = margins.withColumns({"below": below, "above": above}).withColumns({"down": F.col("cents") - F.col("below.cents"), "up": F.col("above.cents") - F.col("cents")})
    use_below = F.coalesce(F.col("down") <= F.col("up"), F.col("down").isNotNull())
    use_above = F.coalesce(F.col("up") <= F.col("down"), F.col("up").isNotNull()) & (F.coalesce(F.col("down") + F.col("up"), F.lit(1)) > 0)
    part = lambda name: F.when(use_below, F.col(f"below.{name}")).otherwise(0) + F.when(use_above, F.col(f"above.{name}")).otherwise(0)
    means = near.agg(
        *[(F.sum(f"{m}_{side}") / F.sum(f"n_{side}")).alias(f"{m}_{side}") for side in (0, 1) for m in MEASURES],
        *[(F.sum(F.when(F.col("n_1") > 0, F.col("n_1") * part(f"{m}_0") / part("n_0"))) / F.sum("n_1")).alias(f"{m}_matched") for m in MEASURES],
    )
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_1").alias("payers"), F.col(f"{m}_0").alias("others"), F.col(f"{m}_matched").alias("matched")) for m in MEASURES])
    return means.select(F.inline(rows))
