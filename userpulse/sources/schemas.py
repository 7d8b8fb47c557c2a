"""Declared schemas of the inputs and of the exported training file.

Every reader checks the stored table against these types before any job runs, so a
renamed or retyped column fails loudly instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBMITS = T.StructType(
    [
        T.StructField("submit_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("submit", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_solved", T.BooleanType()),
    ]
)

TASKS = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_level", T.IntegerType()),
        T.StructField("task_tags", T.ArrayType(T.StringType())),
        T.StructField("task_steps", T.IntegerType()),
        T.StructField("task_min_score", T.DoubleType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("method", T.StringType()),
    ]
)

# Feature set B with its label, in the column order of the exported training file.
SET_B_FEATURES = [
    "month_day",
    "month",
    "week_day",
    "days_offline",
    "online_days",
    "avg_online",
    "offline_days",
    "avg_ofline",
    "avg_submits_14d",
    "success_rate_14d",
    "solved_total",
    "avg_level_task",
    "max_level_task_solved",
    "day_score_14",
    "total_score",
]

TRAINING = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("month_day", T.DoubleType()),
        T.StructField("month", T.DoubleType()),
        T.StructField("week_day", T.DoubleType()),
        T.StructField("days_offline", T.LongType()),
        T.StructField("online_days", T.LongType()),
        T.StructField("avg_online", T.DoubleType()),
        T.StructField("offline_days", T.LongType()),
        T.StructField("avg_ofline", T.DoubleType()),
        T.StructField("avg_submits_14d", T.DoubleType()),
        T.StructField("success_rate_14d", T.DoubleType()),
        T.StructField("solved_total", T.LongType()),
        T.StructField("avg_level_task", T.DoubleType()),
        T.StructField("max_level_task_solved", T.IntegerType()),
        T.StructField("day_score_14", T.DoubleType()),
        T.StructField("total_score", T.DoubleType()),
        T.StructField("target_14d", T.IntegerType()),
    ]
)
