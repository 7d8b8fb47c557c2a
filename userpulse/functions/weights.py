"""The two fixed linear churn scores.

These weights were fitted once, outside this library, and are applied as published: they
are constants that scores must reproduce exactly, listed in the order the score adds them.
"""

from __future__ import annotations

# Feature set A score weights (no intercept), in summation order.
SET_A_WEIGHTS = [
    ("is_weekend", 0.009),
    ("days_offline", 0.001),
    ("max_days_off", -0.019),
    ("days_online", -0.637),
    ("max_days_on", -1.048),
    ("avg_submits_14d", -0.189),
    ("success_rate_14d", -0.096),
    ("solved_total", -0.087),
    ("subm_p_task_14d", -0.526),
    ("solved_task_rate_14d", -0.249),
    ("avg_score_14d", -0.055),
    ("score_diff", -0.046),
    ("avg_level_14d", -0.234),
    ("avg_slvd_level_14d", -0.277),
]

# Feature set B score weights and intercept, in summation order.
SET_B_WEIGHTS = [
    ("month_day", 0.06534785),
    ("month", -0.5257531),
    ("week_day", 0.05685462),
    ("days_offline", 0.01856204),
    ("online_days", -0.07516209),
    ("avg_online", -0.64478201),
    ("offline_days", 0.0026427),
    ("avg_ofline", -0.09769561),
    ("avg_submits_14d", -2.47956163),
    ("success_rate_14d", -0.41700846),
    ("solved_total", -0.20706006),
    ("avg_level_task", -0.29862989),
    ("max_level_task_solved", -0.2011549),
    ("day_score_14", 0.08495633),
    ("total_score", 0.18994795),
]
SET_B_INTERCEPT = -0.79502429
