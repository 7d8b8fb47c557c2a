"""Feature set A: streaks, 14-row activity and 14-calendar-day task mix, and its fixed score.

Everything is computed on one user-partitioned panel, without joins between feature
groups. Attempts are first reduced to one row per user, day and task; the catalogue's
levels are attached to those rows. The panel then runs over the continuous calendar for
the calendar-day windows (attempt, success and score sums, and the exact distinct-task
counts of :mod:`userpulse.operators.sliding_distinct`), is cut to observed dates, and
the row-based features (streaks, 14-row averages, running totals) follow on the same
partitioning.

Levels: an attempt counts once per distinct ``(task_id, task_level)`` pair its task has in
the catalogue (a task listed at two levels counts twice in the row sums), and once,
without level, when its task is missing from the catalogue. Levels outside 1 to 4 add to
the denominators only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userpulse.functions.columns import iso_weekday, linear_score, safe_ratio
from userpulse.functions.weights import SET_A_WEIGHTS
from userpulse.operators import panel as P
from userpulse.operators import rollups
from userpulse.operators import windows as W
from userpulse.operators.panel import Calendar
from userpulse.operators.sliding_distinct import coverage_events
from userpulse.plans.rfm import recency

LEVELS = (1, 2, 3, 4)
WINDOW = 14
# Coverage classes: 0 = attempted with a positive attempt number; k = attempted at level k;
# 4 + k = solved at level k.
ATTEMPTED = 0
CLASSES = [ATTEMPTED, *LEVELS, *[4 + k for k in LEVELS]]

STREAK_COLUMNS = ["is_weekend", "days_offline", "max_days_off", "days_online", "max_days_on"]
RFM_COLUMNS = ["avg_submits_14d", "success_rate_14d", "solved_total"]
MIX_COLUMNS = [
    "subm_p_task_14d",
    "solved_task_rate_14d",
    "avg_score_14d",
    "score_diff",
    "avg_level_14d",
    "avg_slvd_level_14d",
]


def task_levels(tasks: DataFrame) -> DataFrame:
    """Per catalogue task id: number of distinct (task_id, task_level) pairs and level flags."""
    pairs = tasks.select("task_id", "task_level").distinct()
    return pairs.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        *[F.max((F.col("task_level") == k).cast("int")).alias(f"has_{k}") for k in LEVELS],
    )


def _leveled_task_days(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    levels = P.broadcast_if_small(task_levels(tasks))
    joined = rollups.user_task_days(submits).join(levels, "task_id", "left")
    return joined.select(
        "user_id",
        "day",
        "task_id",
        "c_submit",
        "c_pos",
        "c_solved",
        "score_solved",
        F.coalesce(F.col("pairs"), F.lit(1)).alias("pairs"),
        *[F.coalesce(F.col(f"has_{k}"), F.lit(0)).alias(f"has_{k}") for k in LEVELS],
    )


DAILY_SUMS = ["n_submits", "n_solved", "a_day", "s_day", "score_day"]


def _sightings_and_sums(task_days: DataFrame) -> DataFrame:
    """Coverage sightings of every class, plus one row per task-day carrying its daily sums.

    The carrying rows have a NULL class. Feeding both to one coverage pass reads the
    task-day rollup (and so the attempt log) once.
    """
    classes = [F.when(F.col("c_pos") > 0, F.lit(ATTEMPTED))]
    classes += [F.when(F.col(f"has_{k}") == 1, F.lit(k)) for k in LEVELS]
    classes += [F.when((F.col(f"has_{k}") == 1) & (F.col("c_solved") > 0), F.lit(4 + k)) for k in LEVELS]
    rows = task_days.select(
        "*",
        F.explode(
            F.concat(F.array(F.lit(None).cast("int")), F.filter(F.array(*classes), lambda c: c.isNotNull()))
        ).alias("cls"),
    )
    m = F.col("pairs")
    carried = F.col("cls").isNull()
    sums = {
        "n_submits": F.col("c_submit"),
        "n_solved": F.col("c_solved"),
        "a_day": F.col("c_pos") * m,
        "s_day": F.col("c_solved") * m,
        "score_day": F.col("score_solved") * m,
    }
    return rows.select(
        "user_id",
        F.col("task_id").alias("item"),
        F.unix_date("day").alias("day_n"),
        "cls",
        *[F.when(carried, sums[c]).alias(c) for c in DAILY_SUMS],
    )


def _level_mean(counts: dict[int, Column], total: Column) -> Column:
    weighted = None
    for k in LEVELS:
        term = F.lit(k) * counts[k]
        weighted = term if weighted is None else weighted + term
    return safe_ratio(weighted, total)


def set_a_panel(
    submits: DataFrame, tasks: DataFrame, calendar: Calendar, until: dt.date | None = None
) -> DataFrame:
    """Observed-calendar panel with every input that feature set A needs.

    Adds per row: ``n_submits``/``n_solved`` (daily, unmatched attempts), the 14-day
    task-mix quantities ``u`` (distinct positive-attempt tasks), ``a``/``s`` (matched
    positive attempts and successes), ``u{k}``/``v{k}`` (distinct tasks and solved tasks at
    level k), ``score_w``/``score_p`` (success scores in the last 14 days and the 14 before)
    and the same level means 14 days earlier (``lvl_prev``, ``slvd_prev``).
    """
    # Dealt out by user before each row becomes one for every class, so that these many rows
    # are never shuffled: windows and sums over them stay within the user.
    task_days = _leveled_task_days(submits, tasks).repartition(calendar.partitions(submits.sparkSession), "user_id")
    per_day = coverage_events(_sightings_and_sums(task_days), CLASSES, WINDOW, carry=DAILY_SUMS)
    zeros = {c: 0 for c in ("n_submits", "n_solved", "a_day", "s_day")}
    zeros.update({f"d{c}": 0 for c in CLASSES})
    zeros["score_day"] = 0.0
    panel = P.expand_panel(per_day, calendar, P.CONTINUOUS, fill=zeros, until=until)

    recent = W.last_days(WINDOW)
    counts = {c: F.sum(f"d{c}").over(W.running()) for c in CLASSES}
    cont = panel.select(
        "user_id",
        "day",
        "day_n",
        "n_submits",
        "n_solved",
        counts[ATTEMPTED].alias("u"),
        F.sum("a_day").over(recent).alias("a"),
        F.sum("s_day").over(recent).alias("s"),
        F.sum("score_day").over(recent).alias("score_w"),
        F.coalesce(F.sum("score_day").over(W.days_between(-(2 * WINDOW - 1), -WINDOW)), F.lit(0.0)).alias(
            "score_p"
        ),
        *[counts[k].alias(f"u{k}") for k in LEVELS],
        *[counts[4 + k].alias(f"v{k}") for k in LEVELS],
    )
    lvl = _level_mean({k: F.col(f"u{k}") for k in LEVELS}, F.col("u"))
    slvd = _level_mean({k: F.col(f"v{k}") for k in LEVELS}, F.col("s"))
    # On the continuous calendar the row 14 back is the day 14 back: the previous window.
    back = W.by_user()
    with_prev = cont.select(
        "*",
        lvl.alias("lvl_now"),
        slvd.alias("slvd_now"),
        F.coalesce(F.lag(lvl, WINDOW).over(back), F.lit(0.0)).alias("lvl_prev"),
        F.coalesce(F.lag(slvd, WINDOW).over(back), F.lit(0.0)).alias("slvd_prev"),
    )
    return P.keep_observed(with_prev, calendar)


def task_mix(panel: DataFrame) -> list[Column]:
    return [
        safe_ratio(F.col("a"), F.col("u")).alias("subm_p_task_14d"),
        safe_ratio(F.col("s"), F.col("u")).alias("solved_task_rate_14d"),
        (F.col("score_w") / F.lit(float(WINDOW))).alias("avg_score_14d"),
        (F.col("score_w") / F.lit(float(WINDOW)) - F.col("score_p") / F.lit(float(WINDOW))).alias("score_diff"),
        F.col("lvl_now").alias("avg_level_14d"),
        F.col("slvd_now").alias("avg_slvd_level_14d"),
    ]


def streaks_and_activity(window: int = WINDOW) -> list[Column]:
    """Row-based set A features over observed rows; the maxima need a second projection."""
    cum = W.running()
    active = F.col("n_submits") > 0
    last_off = F.max(F.when(~active, F.col("day"))).over(cum)
    recent = W.last_rows(window)
    submits_w = F.sum("n_submits").over(recent)
    return [
        F.when(iso_weekday("day") >= 6, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.coalesce(recency(active), F.count_if(~active).over(cum)).cast("long").alias("days_offline"),
        F.coalesce(F.datediff(F.col("day"), last_off).cast("long"), F.count_if(active).over(cum)).alias(
            "days_online"
        ),
        (submits_w.cast("double") / F.lit(float(window))).alias("avg_submits_14d"),
        safe_ratio(F.sum("n_solved").over(recent), submits_w).alias("success_rate_14d"),
        F.sum("n_solved").over(cum).cast("long").alias("solved_total"),
    ]


def with_longest_streaks(df: DataFrame) -> DataFrame:
    cum = W.running()
    return df.select(
        "*",
        F.max("days_offline").over(cum).alias("max_days_off"),
        F.max("days_online").over(cum).alias("max_days_on"),
    )


def set_a(submits: DataFrame, tasks: DataFrame, until: dt.date | None = None) -> DataFrame:
    """All fourteen set A features for every user on every observed date."""
    panel = set_a_panel(submits, tasks, Calendar.of(submits), until)
    rows = panel.select("day", "user_id", "day_n", *streaks_and_activity(), *task_mix(panel))
    return with_longest_streaks(rows).select("day", "user_id", *[name for name, _ in SET_A_WEIGHTS])


def _streaks_until(days: DataFrame, dates: DataFrame) -> DataFrame:
    """Per user: the last active date and its streak, and the longest streaks up to then.

    ``days`` has the users' active dates, ``dates`` every observed date with its number n and
    the date before it.
    """
    by_date = Window.partitionBy("user_id").orderBy("n")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = days.join(P.broadcast_if_small(dates), "day").withColumns({"last_n": F.lag("n").over(by_date), "last_day": F.lag("day").over(by_date)})
    opens = F.col("last_n").isNull() | (F.col("last_n") < F.col("n") - 1)
    off = F.when(F.col("last_n").isNull(), F.col("n") - 1).otherwise(F.datediff("day_before", "last_day"))
    # A streak counts from the silent date before it; one that began with the log counts its dates.
    silent = F.last(F.when(opens, F.struct("day_before")), True).over(so_far)["day_before"]
    on = F.coalesce(F.datediff("day", silent), F.col("n"))
    return rows.select("user_id", "day", "n", off.alias("off"), on.alias("on")).groupBy("user_id").agg(
        F.max(F.struct("n", "day", "on")).alias("last"), F.max("off").alias("longest_off"), F.max("on").alias("longest_on")
    )


def set_a_on_day(submits: DataFrame, tasks: DataFrame, day: dt.date, window: int = WINDOW) -> DataFrame:
    """Feature set A of every user on one observed date (no rows on other dates).

    Equals the rows of that date in :func:`set_a`. Streaks follow from each user's active
    dates, all else from sums over the latest dates, so no panel is built.
    """
    ordered = Window.partitionBy(F.lit(0)).orderBy("day")
    # One row per date.
    dates = Calendar.of(submits).observed.where(F.col("day") <= F.lit(day))
    dates = dates.select("day", F.row_number().over(ordered).alias("n"), F.lag("day").over(ordered).alias("day_before"))
    latest = dates.orderBy(F.desc("day")).limit(window).collect()
    observed = bool(latest) and latest[0]["day"] == day
    n, first_row = (latest[0]["n"], latest[-1]["day"]) if observed else (0, day)
    # Dealt out by user, as all sums below are per user.
    until = submits.where(F.to_date("timestamp") <= F.lit(day))
    task_days = P.dealt(_leveled_task_days(until, tasks), "user_id", rows=until.count())
    active = task_days.groupBy("user_id", "day").agg(F.sum("c_submit").alias("made")).where("made > 0").select("user_id", "day")
    ago = F.datediff(F.lit(day), "day")
    recent, earlier, in_rows = ago < window, (ago >= window) & (ago < 2 * window), F.col("day") >= F.lit(first_row)
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0))
    m = F.col("pairs")
    # A task that a user tried on several days counts once, so tasks are summed up first.
    per_task = task_days.groupBy("user_id", "task_id").agg(
        total(in_rows, F.col("c_submit")).alias("submits"),
        total(in_rows, F.col("c_solved")).alias("solved"),
        F.sum("c_solved").alias("solved_total"),
        total(recent, F.col("c_pos") * m).alias("a"),
        total(recent, F.col("c_solved") * m).alias("s"),
        total(recent, F.col("score_solved") * m).alias("score_w"),
        total(earlier, F.col("score_solved") * m).alias("score_p"),
        F.max(F.when(recent, (F.col("c_pos") > 0).cast("int"))).alias("u"),
        *[F.max(F.when(recent, F.col(f"has_{k}"))).alias(f"u{k}") for k in LEVELS],
        *[F.max(F.when(recent & (F.col("c_solved") > 0), F.col(f"has_{k}"))).alias(f"v{k}") for k in LEVELS],
    )
    names = [c for c in per_task.columns if c not in ("user_id", "task_id")]
    sums = per_task.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in names])
    users = submits.select("user_id").distinct().where(F.lit(observed))
    joined = users.join(sums, "user_id", "left").join(_streaks_until(active, dates), "user_id", "left").fillna(0, names)
    rows = joined.withColumns(
        {
            "lvl_now": _level_mean({k: F.col(f"u{k}") for k in LEVELS}, F.col("u")),
            "slvd_now": _level_mean({k: F.col(f"v{k}") for k in LEVELS}, F.col("s")),
            "days_offline": F.coalesce(F.datediff(F.lit(day), "last.day"), F.lit(n)).cast("long"),
        }
    )
    return rows.select(
        F.lit(day).alias("day"),
        "user_id",
        F.lit(int(day.isoweekday() >= 6)).alias("is_weekend"),
        "days_offline",
        F.greatest(F.col("longest_off").cast("long"), F.col("days_offline")).alias("max_days_off"),
        F.when(F.col("last.n") == n, F.col("last.on")).otherwise(0).cast("long").alias("days_online"),
        F.coalesce("longest_on", F.lit(0)).cast("long").alias("max_days_on"),
        (F.col("submits").cast("double") / F.lit(float(window))).alias("avg_submits_14d"),
        safe_ratio(F.col("solved"), F.col("submits")).alias("success_rate_14d"),
        F.col("solved_total").cast("long").alias("solved_total"),
        *task_mix(rows),
    )


def behaviour_streaks(submits: DataFrame) -> DataFrame:
    """Offline/online streaks and their running maxima on the observed calendar."""
    from userpulse.plans.rfm import observed_counts_panel

    panel = observed_counts_panel(submits, Calendar.of(submits))
    rows = panel.select("day", "user_id", "day_n", *streaks_and_activity()[:3])
    return with_longest_streaks(rows).select("day", "user_id", *STREAK_COLUMNS)


STREAK_BUCKETS = [("streak_1", 1, 1), ("streak_2_3", 2, 3), ("streak_4_7", 4, 7), ("streak_8_plus", 8, None)]


def streak_distribution(submits: DataFrame) -> DataFrame:
    """Per observed date, how many students are on an online streak of each length bucket.

    A student's streak on a date is ``days_online`` of :func:`behaviour_streaks` (calendar
    days since their last offline observed date); students offline that day are in no
    bucket. The counts are combined per date on the map side.
    """
    streak = F.col("days_online")
    counts = []
    for name, lo, hi in STREAK_BUCKETS:
        inside = (streak >= lo) if hi is None else streak.between(lo, hi)
        counts.append(F.count_if(inside & (F.col("days_offline") == 0)).alias(name))
    return behaviour_streaks(submits).groupBy("day").agg(*counts).orderBy("day")


def behaviour_task_mix(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """The six 14-calendar-day task-mix features."""
    panel = set_a_panel(submits, tasks, Calendar.of(submits))
    return panel.select("day", "user_id", *task_mix(panel))


def level_growth(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Change of the attempted and solved level means from the previous 14 days to the last 14."""
    panel = set_a_panel(submits, tasks, Calendar.of(submits))
    return panel.select(
        "day",
        "user_id",
        (F.col("lvl_now") - F.col("lvl_prev")).alias("level_growth"),
        (F.col("slvd_now") - F.col("slvd_prev")).alias("solved_level_growth"),
    )


def set_a_score() -> Column:
    return linear_score(SET_A_WEIGHTS)


def behaviour_score(submits: DataFrame, tasks: DataFrame, score_day: dt.date) -> DataFrame:
    """Fixed set A score of every user on ``score_day`` (no rows if it is not an observed date)."""
    return set_a_on_day(submits, tasks, score_day).select("day", "user_id", set_a_score().alias("predict_14d"))


def behaviour_score_history(submits: DataFrame, tasks: DataFrame) -> DataFrame:
    """Fixed set A score on every user and observed date."""
    return set_a(submits, tasks).select("day", "user_id", set_a_score().alias("predict_14d"))


def task_completion_rate(submits: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct tasks attempted (positive attempt number) and solved in the last 14 calendar days."""
    calendar = Calendar.of(submits)
    # Dealt out by user, so that windows and sums over the sightings stay within the user.
    task_days = rollups.user_task_days(submits).repartition(calendar.partitions(submits.sparkSession), "user_id")
    sightings = task_days.select(
        "user_id",
        F.col("task_id").alias("item"),
        F.unix_date("day").alias("day_n"),
        F.explode(
            F.filter(
                F.array(F.when(F.col("c_pos") > 0, F.lit(0)), F.when(F.col("c_solved") > 0, F.lit(1))),
                lambda c: c.isNotNull(),
            )
        ).alias("cls"),
    )
    deltas = coverage_events(sightings, [0, 1], window)
    users = submits.select("user_id").distinct()
    # Events can fall on dates nobody was active, so the running sums use every date.
    panel = P.expand_panel(deltas, calendar, P.CONTINUOUS, users=users, fill={"d0": 0, "d1": 0})
    counts = panel.select(
        "day",
        "user_id",
        F.sum("d0").over(W.running()).alias("attempted"),
        F.sum("d1").over(W.running()).alias("solved"),
    )
    return P.keep_observed(counts, calendar).select(
        "day", "user_id", "attempted", "solved", safe_ratio(F.col("solved"), F.col("attempted")).alias("completion_rate")
    )


def approx_distinct_tasks(submits: DataFrame, window: int = WINDOW, lg_k: int = 14) -> DataFrame:
    """Sketched distinct tasks with a positive attempt number over the last 14 calendar days.

    Each active user-day keeps one HyperLogLog sketch; the window merges at most 14 of them,
    so the cost per row is bounded by the sketch size whatever the user's activity.
    """
    calendar = Calendar.of(submits)
    daily = (
        rollups.with_day(submits)
        .where(F.col("submit") > 0)
        .groupBy("user_id", "day")
        .agg(F.hll_sketch_agg("task_id", lg_k).alias("sketch"))
    )
    panel = P.expand_panel(daily, calendar, P.OBSERVED, users=submits.select("user_id").distinct())
    merged = F.hll_union_agg("sketch", True).over(W.last_days(window))
    return panel.select(
        "day",
        "user_id",
        F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias("tasks_14d_approx"),
    )
