"""How the risk of leaving after a day of study depends on what a student did before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userpulse.operators.panel import Calendar
from userpulse.plans.rfm import rfm_features
from userpulse.session import stored

FEATURES = ("avg_submits_14d", "success_rate_14d", "solved_total")
WINDOW = 14


def study_days(submits: DataFrame, window: int = WINDOW) -> DataFrame:
    """Active days with a known label: user_id, day, k (the student's active days so far), features and target_14d."""
    calendar = Calendar.of(submits)
    settled = F.lit(calendar.last_settled(window)).cast("date")
    active = rfm_features(submits, calendar).where("days_offline = 0")
    k = F.count(F.lit(1)).over(Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return active.withColumn("k", k).where(F.col("day") <= settled).select("user_id", "day", "k", *FEATURES, "target_14d")


def fit_hazard(cases: DataFrame, features: tuple[str, ...] = FEATURES, group: str = "k", event: str = "target_14d", max_steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a proportional hazards model and their standard errors.

    Cases of one ``group`` are compared with each other only. Each Newton step needs sums over
    the groups' cases, which Spark adds up; one row for each group reaches the driver.
    """
    p = len(features)
    scale = cases.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)], *[F.stddev(f).alias(f"s{i}") for i, f in enumerate(features)]).first()
    # The result does not depend on where features are centred; their spread is put back at the end.
    spread = np.array([scale[f"s{i}"] or 1.0 for i in range(p)])
    x = [(F.col(f) - float(scale[f"m{i}"] or 0)) / float(spread[i]) for i, f in enumerate(features)]
    ready = stored(cases.select(group, F.col(event).cast("double").alias("_event"), *[c.cast("double").alias(f"x{i}") for i, c in enumerate(x)]), "hazard-cases")
    pairs = [(i, j) for i in range(p) for j in range(i, p)]

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margin = sum((float(w[i]) * F.col(f"x{i}") for i in range(1, p)), float(w[0]) * F.col("x0"))
        # Each group is measured from its case of highest risk, so that cases far from the others neither overflow nor cancel out.
        highest = ready.groupBy(group).agg(F.max(F.struct(margin.alias("top"), *[F.col(f"x{i}").alias(f"c{i}") for i in range(p)])).alias("case"))
        measured = ready.join(F.broadcast(highest.select(group, "case.*")), group).select(
            group, "_event", (margin - F.col("top")).alias("margin"), *[(F.col(f"x{i}") - F.col(f"c{i}")).alias(f"x{i}") for i in range(p)]
        )
        margin = F.col("margin")
        risk = F.exp(margin)
        rows = (
            measured.groupBy(group)
            .agg(
                F.sum("_event"), F.sum(F.col("_event") * margin), F.sum(risk),
                *[F.sum(F.col("_event") * F.col(f"x{i}")) for i in range(p)],
                *[F.sum(risk * F.col(f"x{i}")) for i in range(p)],
                *[F.sum(risk * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs],
            )
            .collect()
        )
        v = np.array([tuple(r)[1:] for r in rows], float).reshape(-1, 3 + 2 * p + len(pairs))
        events, risks = v[:, 0], v[:, 2]
        mean = v[:, 3 + p : 3 + 2 * p] / risks[:, None]
        second = np.zeros((len(v), p, p))
        for at, (i, j) in enumerate(pairs):
            second[:, i, j] = second[:, j, i] = v[:, 3 + 2 * p + at] / risks
        likelihood = v[:, 1].sum() - events @ np.log(risks)
        gradient = v[:, 3 : 3 + p].sum(0) - events @ mean
        return likelihood, gradient, np.einsum("k,kij->ij", events, second - mean[:, :, None] * mean[:, None, :])

    w = np.zeros(p)
    value, gradient, information = sums(w)
    for _ in range(max_steps):
        step = np.linalg.lstsq(information, gradient, rcond=None)[0]
        if gradient @ step < 1e-16 * (1 + abs(value)):
            return w / spread, np.sqrt(np.diag(np.linalg.pinv(information))) / spread
        while True:
            ahead = sums(w + step)
            if ahead[0] >= value - 1e-12 * (1 + abs(value)):
                break
            step /= 2
        w, (value, gradient, information) = w + step, ahead
    raise ArithmeticError(f"the hazard model still moves after {max_steps} steps")


def churn_hazard(submits: DataFrame) -> DataFrame:
    """By how much one more unit of each feature multiplies the risk that a student leaves after a day of study."""
    weights, errors = fit_hazard(study_days(submits))
    rows = [(f, float(np.exp(w)), float(e)) for f, w, e in zip(FEATURES, weights, errors, strict=True)]
    return submits.sparkSession.createDataFrame(rows, "feature string, hazard_ratio double, std_error double")
