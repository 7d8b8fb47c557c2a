"""Feature set B: the model's training table, its fixed-weight churn score and reports on it.

Daily values come from attempts paired with the task catalogue (attempts at unknown tasks
drop out, and a task listed twice counts twice); the panel still spans every user of the
log, so a user whose day held only unknown tasks is offline that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userpulse.functions.columns import iso_weekday, linear_score, safe_ratio, to_day
from userpulse.functions.weights import SET_B_INTERCEPT, SET_B_WEIGHTS
from userpulse.operators import panel as P
from userpulse.operators import rollups
from userpulse.operators import windows as W
from userpulse.operators.panel import Calendar
from userpulse.plans.rfm import recency, silent_ahead
from userpulse.sources import readers, schemas
from userpulse.session import work_dir

FEATURES = schemas.SET_B_FEATURES
LABEL = "target_14d"
DAILY = {
    "n_submits": 0,
    "n_solved": 0,
    "avg_level_task": 0.0,
    "max_level_task_solved": 0,
    "day_score": 0.0,
}


def daily_task_rollup(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per active user-day: paired attempt counts, distinct tasks, level and score of successes."""
    cat = P.broadcast_if_small(rollups.catalogue_stats(tasks))
    return rollups.daily_task_rollup(submits, tasks, broadcast=lambda _df: cat)


def set_b_panel(submits: DataFrame, tasks: DataFrame, calendar: Calendar, by_range: bool = False) -> DataFrame:
    daily = daily_task_rollup(submits, tasks).select("user_id", "day", *DAILY)
    users = submits.select("user_id").distinct()
    return P.expand_panel(daily, calendar, P.OBSERVED, users=users, fill=DAILY, present="on", by_range=by_range)


def set_b_from_panel(panel: DataFrame, window: int = 14) -> DataFrame:
    cum = W.running()
    recent = W.last_rows(window)
    rows_so_far = F.count(F.lit(1)).over(cum)
    online = F.count_if(F.col("on")).over(cum)
    offline = rows_so_far - online
    submits_w = F.sum("n_submits").over(recent)
    return panel.select(
        "day",
        "user_id",
        (F.dayofmonth("day") / F.lit(100.0)).alias("month_day"),
        (F.month("day") / F.lit(10.0)).alias("month"),
        (iso_weekday("day") / F.lit(10.0)).alias("week_day"),
        recency(F.col("n_submits") > 0).alias("days_offline"),
        online.alias("online_days"),
        (online / rows_so_far).alias("avg_online"),
        offline.alias("offline_days"),
        (offline / rows_so_far).alias("avg_ofline"),
        (submits_w.cast("double") / F.lit(float(window))).alias("avg_submits_14d"),
        safe_ratio(F.sum("n_solved").over(recent), submits_w).alias("success_rate_14d"),
        F.sum("n_solved").over(cum).cast("long").alias("solved_total"),
        F.col("avg_level_task").cast("double").alias("avg_level_task"),
        F.col("max_level_task_solved").cast("int").alias("max_level_task_solved"),
        F.sum("day_score").over(recent).alias("day_score_14"),
        F.sum("day_score").over(cum).alias("total_score"),
        silent_ahead("n_submits", window).alias(LABEL),
    )


def training_set(submits: DataFrame, tasks: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Feature set B and the 14-row churn label for every user on every observed date."""
    calendar = calendar or Calendar.of(submits)
    return set_b_from_panel(set_b_panel(submits, tasks, calendar))


def training_set_sorted(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """The training set in the order of student and day.

    Students are dealt out in ranges before their rows are built, so the many finished rows
    need no global sort.
    """
    return set_b_from_panel(set_b_panel(submits, tasks, Calendar.of(submits), by_range=True)).sortWithinPartitions("user_id", "day")


def mature(training: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows whose label horizon ends by the scoring date: ``day <= cutoff``, cut after the windows."""
    return training.where(F.col("day") <= F.lit(cutoff))


def complete_rows(training: DataFrame, cutoff: dt.date) -> DataFrame:
    """Training rows: mature and without any missing value."""
    return mature(training, cutoff).dropna()


def set_b_score() -> Column:
    return linear_score(SET_B_WEIGHTS, SET_B_INTERCEPT)


def set_b_on_day(submits: DataFrame, tasks: DataFrame, day: dt.date, window: int = 14) -> DataFrame:
    """Feature set B of every user on one observed date (no rows on other dates).

    Equals the rows of that date in the training table, without its label. On one date every
    feature is a sum over the user's earlier active days, so no panel is built.
    """
    until = submits.where(to_day("timestamp") <= F.lit(day))
    days = sorted(r["day"] for r in until.select(to_day("timestamp").alias("day")).distinct().collect())
    today, recent = F.col("day") == F.lit(day), F.col("day") >= F.lit(days[-window:][0] if days else day)
    sums = daily_task_rollup(until, tasks).groupBy("user_id").agg(
        F.max(F.when(F.col("n_submits") > 0, F.col("day"))).alias("last"),
        F.count(F.lit(1)).alias("online"),
        F.sum(F.when(recent, F.col("n_submits"))).alias("submits_w"),
        F.sum(F.when(recent, F.col("n_solved"))).alias("solved_w"),
        F.sum("n_solved").alias("solved"),
        F.max(F.when(today, F.col("avg_level_task"))).alias("level"),
        F.max(F.when(today, F.col("max_level_task_solved"))).alias("solved_level"),
        F.sum(F.when(recent, F.col("day_score"))).alias("score_w"),
        F.sum("day_score").alias("score"),
    )
    # Users of the log who had not started by then have rows too.
    users = submits.select("user_id").distinct().where(F.lit(bool(days) and days[-1] == day))
    or_zero = lambda name, kind="long": F.coalesce(F.col(name), F.lit(0)).cast(kind)
    rows_so_far = F.lit(max(len(days), 1))
    return users.join(sums, "user_id", "left").select(
        F.lit(day).alias("day"),
        "user_id",
        F.lit(day.day / 100.0).alias("month_day"),
        F.lit(day.month / 10.0).alias("month"),
        F.lit(day.isoweekday() / 10.0).alias("week_day"),
        F.datediff(F.lit(day), "last").cast("long").alias("days_offline"),
        or_zero("online").alias("online_days"),
        (or_zero("online") / rows_so_far).alias("avg_online"),
        (rows_so_far - or_zero("online")).alias("offline_days"),
        ((rows_so_far - or_zero("online")) / rows_so_far).alias("avg_ofline"),
        (or_zero("submits_w") / F.lit(float(window))).alias("avg_submits_14d"),
        safe_ratio(F.col("solved_w"), F.col("submits_w")).alias("success_rate_14d"),
        or_zero("solved").alias("solved_total"),
        or_zero("level", "double").alias("avg_level_task"),
        or_zero("solved_level", "int").alias("max_level_task_solved"),
        or_zero("score_w", "double").alias("day_score_14"),
        or_zero("score", "double").alias("total_score"),
    )


def churn_score(submits: DataFrame, tasks: DataFrame, score_day: dt.date) -> DataFrame:
    """Fixed set B score of every user on ``score_day`` (no rows if it is not an observed date)."""
    return set_b_on_day(submits, tasks, score_day).select("day", "user_id", set_b_score().alias("predict_14d"))


def churn_score_history(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """The fixed set B score on every row of the training set."""
    return training_set(submits, tasks).select("day", "user_id", set_b_score().alias("predict_14d"))


def churn_score_drift(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Change of each student's fixed set B score since their previous observed date.

    A rising score flags a student drifting towards churn before the 14-day label can
    confirm it. The lag runs on the training table's partitioning by user, so it adds a
    sort but no exchange.
    """
    scores = churn_score_history(submits, tasks)
    prev = F.lag("predict_14d").over(Window.partitionBy("user_id").orderBy("day"))
    return scores.select(
        "day",
        "user_id",
        "predict_14d",
        prev.alias("prev_predict_14d"),
        (F.col("predict_14d") - prev).alias("drift"),
    )


def with_class(scores: DataFrame, margin: str = "predict_14d") -> DataFrame:
    """Adds ``predicted_churn``: 1 above a zero margin, 0 otherwise, NULL for a NULL margin."""
    m = F.col(margin)
    return scores.withColumn("predicted_churn", F.when(m.isNull(), None).when(m > 0, 1).otherwise(0).cast("int"))


def top_churn_risk(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest scores, ties to the smaller user id, ranked from 1.

    The limit is the report itself; Spark keeps a top-k per partition and merges them.
    """
    top = scores.where(F.col("predict_14d").isNotNull()).orderBy(F.desc("predict_14d"), "user_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("predict_14d"), "user_id"))
    return top.select(rank.cast("int").alias("rank"), "user_id", "predict_14d")


def label_balance(training: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows and share of each label value among complete training rows."""
    counts = complete_rows(training, cutoff).groupBy(LABEL).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        LABEL, "n_rows", (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share")
    )


def export_training_file(training: DataFrame, path: str) -> None:
    """Write training rows as CSV with a header, sorted by user and day."""
    readers.write_training_csv(training.orderBy("user_id", "day"), path)


def training_file_shape(spark: SparkSession, training: DataFrame, path: str | None = None) -> DataFrame:
    """Export ``training`` as gzipped CSV in its own order, read it back by its header, drop incomplete rows, report the shape."""
    path = path or work_dir(spark, "training-file")
    readers.write_training_csv(training, path, "gzip")
    loaded = readers.read_training_csv(spark, path)
    n_columns = len(loaded.columns)
    return loaded.dropna().agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.lit(n_columns - 3).cast("int").alias("n_features"),
    )


def confusion(df: DataFrame, predicted: Column, label: str = LABEL) -> DataFrame:
    """One row of confusion counts: true/false positives and negatives."""
    p, y = predicted, F.col(label)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )


def hard_metrics(conf: DataFrame) -> DataFrame:
    """Accuracy and the ROC AUC of hard 0/1 predictions (mean of the two class recalls)."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return conf.select(
        "n_rows",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n_rows").cast("double")).alias("accuracy"),
        F.when(
            (pos > 0) & (neg > 0),
            (F.col("tp") / pos + F.col("tn") / neg) / F.lit(2.0),
        ).alias("auc_hard"),
    )


def roc_auc(df: DataFrame, score: str, label: str = LABEL) -> float | None:
    """Exact ROC AUC of a score column (ties count one half); None if a class is absent."""
    classes = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not classes["p"] or not classes["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))


def fixed_weight_evaluation(spark: SparkSession, training: DataFrame, cutoff: dt.date) -> DataFrame:
    """Accuracy and ROC AUC (hard classes and margins) of the fixed set B score on training rows."""
    rows = complete_rows(training, cutoff).select(LABEL, set_b_score().alias("margin")).persist()
    predicted = (F.col("margin") > 0).cast("int")
    metrics = hard_metrics(confusion(rows, predicted)).first()
    auc_margin = roc_auc(rows, "margin")
    rows.unpersist()
    schema = T.StructType(
        [
            T.StructField("n_rows", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("auc_hard", T.DoubleType()),
            T.StructField("auc_margin", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(metrics["n_rows"], metrics["accuracy"], metrics["auc_hard"], auc_margin)], schema)
