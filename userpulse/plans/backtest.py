"""Backtest of the churn model: retrain each month on what was known, then compare with who left."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userpulse.operators import linear_models as LM
from userpulse.operators.panel import Calendar
from userpulse.plans import training as TR
from userpulse.session import stored, work_dir

METRICS = "score_day date, n_train bigint, n_scored bigint, churned bigint, accuracy double, auc_margin double"


def churn_backtest(submits: DataFrame, tasks: DataFrame, alpha: float = 1.0, horizon: int = 14, weights_path: str | None = None) -> DataFrame:
    """Accuracy of a ridge classifier retrained for the first observed date of each month.

    A model learns from rows whose label was known on its score date, ``horizon`` observed
    dates later. Training periods only grow, so one pass takes the sums of each month's new
    rows and every model is solved from the sums up to its date. Weights are written to
    ``weights_path`` (by default a fresh folder of the work folder) and scores use that table.
    """
    spark = submits.sparkSession
    calendar = Calendar.of(submits)
    days = sorted(r["day"] for r in calendar.observed.collect())
    first = [i for i, day in enumerate(days) if i == 0 or day.month != days[i - 1].month]
    dates = {days[i]: days[i - horizon] for i in first if horizon <= i < len(days) - horizon}
    if not dates:
        return spark.createDataFrame([], METRICS)
    rows = stored(TR.training_set(submits, tasks, calendar).dropna(), "backtest-rows")

    period = F.lit(None).cast("int")
    for i, known_until in reversed(list(enumerate(dates.values()))):
        period = F.when(F.col("day") <= F.lit(known_until), i).otherwise(period)
    known = rows.withColumn("period", period).where(F.col("period").isNotNull())
    labels = np.zeros((len(dates), 2), dtype=np.int64)
    for row in known.groupBy("period", TR.LABEL).count().collect():
        labels[row["period"], row[TR.LABEL]] = row["count"]
    seen = labels.cumsum(axis=0)
    moments, shift = LM.fold_moments(known, TR.FEATURES, TR.LABEL, "period", len(dates))
    fitted = [
        (day, term, weight)
        for i, day in enumerate(dates)
        if seen[i].all()
        for term, weight in LM.solve_ridge(moments, shift, range(i + 1), alpha, list(TR.FEATURES)).terms()
    ]
    kept = stored(spark.createDataFrame(fitted, "score_day date, term string, weight double"), "backtest-weights", weights_path or work_dir(spark, "backtest-weights"))

    out = []
    for i, day in enumerate(dates):
        if not seen[i].all():
            continue
        weights = {r["term"]: r["weight"] for r in kept.where(F.col("score_day") == F.lit(day)).collect()}
        model = LM.LinearModel(list(TR.FEATURES), np.array([weights[f] for f in TR.FEATURES]), weights["intercept"])
        scored = rows.where(F.col("day") == F.lit(day)).select(TR.LABEL, model.margin().alias("margin"))
        right = (F.col("margin") > 0) == (F.col(TR.LABEL) == 1)
        n, churned, hits = scored.agg(F.count(F.lit(1)), F.count_if(F.col(TR.LABEL) == 1), F.count_if(right)).first()
        out.append((day, int(seen[i].sum()), n, churned, hits / n if n else None, TR.roc_auc(scored, "margin")))
    return spark.createDataFrame(out, METRICS)
