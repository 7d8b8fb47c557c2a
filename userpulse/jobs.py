"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds ``submits.parquet``,
``tasks.parquet`` and ``payments.parquet``, or is ``database:NAME`` for the named SQL tables
of a database. The functions they compose live in :mod:`userpulse.plans` and take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from userpulse.plans import activity, backtest, behaviour, catalogue, forecasts, hazard, incremental, journeys, knowledge, modelling, monetary, outreach, phases, retention, rfm, segments, solve_times, solving, training
from userpulse.session import work_dir
from userpulse.sources import readers
from userpulse.streaming import activity_spans, activity_stream

# Scoring date of the published scores, and the label cutoff 14 days before it.
SCORE_DAY = dt.date(2025, 1, 30)
CUTOFF = dt.date(2025, 1, 16)
# A date whose following 30 days the log covers, so that its forecast can be checked.
YEAR_END = dt.date(2024, 12, 31)
TOP_K = 100


def _submits(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_submits(spark, data_dir)


def _kept(df: DataFrame, name: str, *order: str, path: str | None = None) -> DataFrame:
    """Write a job's result as a table to ``path``, by default a fresh folder of the shared work folder, and return it.

    The table is returned in the order of the columns named.
    """
    path = path or work_dir(df.sparkSession, name)
    readers.write_table(df, path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.orderBy(*order) if order else table


def load_submits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log with its declared types, written as a table; fails on a missing or retyped column."""
    return _kept(_submits(spark, data_dir), "submits")


def load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task catalogue with its declared types, written as a table."""
    return _kept(readers.read_tasks(spark, data_dir), "tasks")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(activity.daily_activity(_submits(spark, data_dir)), "daily-activity", "user_id", "day")


def daily_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_activity_rows(_submits(spark, data_dir))


def dense_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.dense_activity(_submits(spark, data_dir))


def dense_activity_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.dense_activity_continuous(_submits(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.calendar_gaps(spark, _submits(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(_submits(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_active_users(_submits(spark, data_dir))


def approx_daily_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_tasks(_submits(spark, data_dir))


def user_day_grid(spark: SparkSession, data_dir: str, calendar: str = "observed") -> DataFrame:
    """Every student on every date of the ``observed`` or the ``continuous`` calendar."""
    return activity.user_day_grid(_submits(spark, data_dir), calendar)


def repeated_attempt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeated_attempt_rows(_submits(spark, data_dir))


def unknown_task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unknown_task_attempts(_submits(spark, data_dir), readers.read_tasks(spark, data_dir))


def repeated_catalogue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repeated_catalogue_tasks(readers.read_tasks(spark, data_dir))


def attempts_to_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.attempts_to_solve(_submits(spark, data_dir))


def silent_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.silent_day_alerts(spark, _submits(spark, data_dir))


def task_weekly_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.task_weekly_difficulty(_submits(spark, data_dir), readers.read_tasks(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(rfm.rfm_features(_submits(spark, data_dir)), "rfm-features", "user_id", "day")


def rfm_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_continuous(_submits(spark, data_dir))


def rfm_inclusive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_inclusive_label(_submits(spark, data_dir))


def avg_submits_available_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.avg_submits_available_days(_submits(spark, data_dir))


def churn_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.churn_rate_by_day(_submits(spark, data_dir))


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_tasks(spark, data_dir)


def daily_task_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.daily_task_rollup(_submits(spark, data_dir), _tasks(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The labelled training rows, exported to ``path`` as CSV with a header, sorted by student and day, and read back from it."""
    path = path or work_dir(spark, "training-set")
    readers.write_training_csv(training.training_set_sorted(_submits(spark, data_dir), _tasks(spark, data_dir)), path)
    return readers.read_training_csv(spark, path)


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_set(_submits(spark, data_dir), _tasks(spark, data_dir))


def training_set_mature(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return training.mature(_training(spark, data_dir), cutoff)


def training_file_shape(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return training.training_file_shape(spark, training.mature(training.training_set_sorted(_submits(spark, data_dir), _tasks(spark, data_dir)), cutoff))


def label_balance(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return training.label_balance(_training(spark, data_dir), cutoff)


def churn_score(spark: SparkSession, data_dir: str, score_day: dt.date = SCORE_DAY) -> DataFrame:
    return training.churn_score(_submits(spark, data_dir), _tasks(spark, data_dir), score_day)


def churn_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.churn_score_history(_submits(spark, data_dir), _tasks(spark, data_dir))


def churn_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.churn_score_drift(_submits(spark, data_dir), _tasks(spark, data_dir))


def churn_class_on_day(spark: SparkSession, data_dir: str, score_day: dt.date = SCORE_DAY) -> DataFrame:
    return training.with_class(churn_score(spark, data_dir, score_day))


def top_churn_risk(spark: SparkSession, data_dir: str, score_day: dt.date = SCORE_DAY, k: int = TOP_K) -> DataFrame:
    return training.top_churn_risk(churn_score(spark, data_dir, score_day), k)


def fixed_weight_evaluation(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return training.fixed_weight_evaluation(spark, _training(spark, data_dir), cutoff)


def behaviour_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.behaviour_streaks(_submits(spark, data_dir))


def streak_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.streak_distribution(_submits(spark, data_dir))


def behaviour_task_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.behaviour_task_mix(_submits(spark, data_dir), _tasks(spark, data_dir))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.set_a(_submits(spark, data_dir), _tasks(spark, data_dir))


def behaviour_score(spark: SparkSession, data_dir: str, score_day: dt.date = SCORE_DAY) -> DataFrame:
    return behaviour.behaviour_score(_submits(spark, data_dir), _tasks(spark, data_dir), score_day)


def behaviour_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.behaviour_score_history(_submits(spark, data_dir), _tasks(spark, data_dir))


def level_growth_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.level_growth(_submits(spark, data_dir), _tasks(spark, data_dir))


def task_completion_rate_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.task_completion_rate(_submits(spark, data_dir))


def approx_distinct_tasks_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.approx_distinct_tasks(_submits(spark, data_dir))


def assign_folds(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return modelling.assign_folds(_training(spark, data_dir), cutoff)


def fit_ridge_classifier(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Weights of the ridge classifier, written as a table for later scoring."""
    return _kept(modelling.fit_ridge_classifier(spark, _training(spark, data_dir), cutoff), "ridge-weights")


def fit_ridge_classifier_cv(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return modelling.fit_ridge_classifier_cv(spark, _training(spark, data_dir), cutoff)


def fit_logistic(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return modelling.fit_logistic(spark, _training(spark, data_dir), cutoff)


def fit_logistic_cv(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return modelling.fit_logistic_cv(spark, _training(spark, data_dir), cutoff)


def compare_models(spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, weights_table: str = "model_weights") -> DataFrame:
    """Metrics of the four classifiers; the SQL table ``weights_table`` (model, term, weight) has their weights."""
    report = modelling.compare_models(spark, _training(spark, data_dir), cutoff)
    catalogue.save_named(report.weights, weights_table)
    return report.metrics


def trained_churn_score(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF, score_day: dt.date = SCORE_DAY
) -> DataFrame:
    return modelling.trained_churn_score(spark, _submits(spark, data_dir), _tasks(spark, data_dir), cutoff, score_day)


def monetary_14d(spark: SparkSession, data_dir: str) -> DataFrame:
    return monetary.monetary_14d(_submits(spark, data_dir), readers.read_payments(spark, data_dir))


def rfm_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monetary.rfm_monetary(_submits(spark, data_dir), readers.read_payments(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.weekly_retention_cohorts(_submits(spark, data_dir))


def reactivation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.reactivation_rate(_submits(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_revenue(_submits(spark, data_dir), readers.read_payments(spark, data_dir))


def label_horizon_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.label_horizon_sensitivity(_submits(spark, data_dir))


def payer_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.payer_churn_rate(_submits(spark, data_dir), readers.read_payments(spark, data_dir))


def churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_by_payment_method(_submits(spark, data_dir), readers.read_payments(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str, score_day: dt.date = SCORE_DAY, days: int = 90) -> DataFrame:
    return segments.rfm_segments(_submits(spark, data_dir), readers.read_payments(spark, data_dir), score_day, days)


def churn_backtest(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Accuracy of each month's model; the models' weights are written to ``weights_path``."""
    return backtest.churn_backtest(_submits(spark, data_dir), _tasks(spark, data_dir), weights_path=weights_path)


def churn_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.churn_survival(_submits(spark, data_dir))


def quit_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.quit_tasks(_submits(spark, data_dir))


def study_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = journeys.SESSION_GAP) -> DataFrame:
    return journeys.study_sessions(_submits(spark, data_dir), gap)


def time_to_first_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.time_to_first_solve(_submits(spark, data_dir))


def task_paths(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    return solving.task_paths(_submits(spark, data_dir), min_share)


def gateway_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return solving.gateway_tasks(_submits(spark, data_dir))


def close_solving_pairs(spark: SparkSession, data_dir: str, minutes: int = 30, min_tasks: int = 2) -> DataFrame:
    return solving.close_solving_pairs(_submits(spark, data_dir), dt.timedelta(minutes=minutes), min_tasks)


def activity_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phases.activity_phases(_submits(spark, data_dir))


def churn_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    return hazard.churn_hazard(_submits(spark, data_dir))


def publish_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sound attempts as the SQL table ``attempts``; the others go to ``attempts_quarantine``."""
    return catalogue.publish_attempts(_submits(spark, data_dir), _tasks(spark, data_dir))


def student_topic_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.student_topic_mastery(_submits(spark, data_dir), _tasks(spark, data_dir))


def topic_knowledge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each student knew a topic on each date; the SQL tables ``topic_chances`` and ``topic_fit_rounds`` tell how topics were fitted."""
    return knowledge.topic_knowledge(_submits(spark, data_dir), _tasks(spark, data_dir))


def next_task_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return catalogue.next_task_suggestions(_submits(spark, data_dir), _tasks(spark, data_dir), k)


def calibrated_task_difficulty(spark: SparkSession, data_dir: str, skills_path: str | None = None) -> DataFrame:
    """Difficulty of every task; the students' skills are written to ``skills_path``."""
    return catalogue.calibrated_task_difficulty(_submits(spark, data_dir), skills_path)


def _stream_source(data_dir: str, table: str = "submits") -> str:
    """A table as a pattern, since Spark streams a single file only by pattern; it fits a folder too."""
    return f"{data_dir}/{table}.parque[t]"


def streaming_daily_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the attempt log into the upsert log under ``out_dir`` and return the daily rollup.

    A second call with the same folder goes on where the first one ended; by default each
    call takes a fresh folder.
    """
    return activity_stream.run_daily_activity(spark, _stream_source(data_dir), out_dir or work_dir(spark, "stream-daily-activity"))


def streaming_user_recency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the attempt log into the per-user table under ``out_dir`` and return it; restarts like the rollup."""
    return activity_stream.run_user_recency(spark, _stream_source(data_dir), out_dir or work_dir(spark, "stream-user-recency"))


def student_silence_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 14) -> DataFrame:
    """Follow the attempt log and return one alert for each time a student was silent for ``days``.

    ``out_dir`` keeps what is known, and under ``changes`` what each batch of the log raised
    or withdrew; a second call with it goes on where the first one ended.
    """
    return activity_spans.run_silence_alerts(spark, _stream_source(data_dir), out_dir or work_dir(spark, "silence-alerts"), dt.timedelta(days=days))


def unused_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 7) -> DataFrame:
    """Follow payments and attempts, and return payments that no attempt followed within ``days``; restarts like the alerts."""
    return activity_spans.run_unused_payments(
        spark, _stream_source(data_dir), _stream_source(data_dir, "payments"), out_dir or work_dir(spark, "unused-payments"), dt.timedelta(days=days)
    )


def rfm_incremental_upsert(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replay the log one date per nightly run into ``store`` and return the stored table.

    A second call with the same folder only folds in dates it lacks.
    """
    return incremental.replay(spark, _submits(spark, data_dir), store or work_dir(spark, "rfm-store"))


def weekly_solve_times(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replay the log one date per nightly run into ``store`` and return solve times per week; restarts like the RFM table."""
    return solve_times.replay(spark, _submits(spark, data_dir), store or work_dir(spark, "solve-times"))


def churn_reasons(spark: SparkSession, data_dir: str, score_day: dt.date = SCORE_DAY, k: int = 3) -> DataFrame:
    return outreach.churn_reasons(_submits(spark, data_dir), _tasks(spark, data_dir), score_day, k)


def paying_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return outreach.paying_effect(_submits(spark, data_dir), readers.read_payments(spark, data_dir))


def churn_probability(spark: SparkSession, data_dir: str, score_days: tuple[dt.date, ...] = (CUTOFF, SCORE_DAY)) -> DataFrame:
    """Each student's chance to leave; the SQL tables ``churn_probability_weights`` and ``churn_probability_report`` have the models and how they did."""
    return forecasts.churn_probability(_submits(spark, data_dir), _tasks(spark, data_dir), score_days)


def expected_spend(spark: SparkSession, data_dir: str, score_days: tuple[dt.date, ...] = (YEAR_END, SCORE_DAY), days: int = 30) -> DataFrame:
    """What each paying student will spend next; the SQL table ``expected_spend_report`` compares past forecasts with what came in."""
    return forecasts.expected_spend(_submits(spark, data_dir), readers.read_payments(spark, data_dir), score_days, days)
