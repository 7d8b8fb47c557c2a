"""Calendars and the dense user-by-day panel.

The panel has one row per user per calendar day, however sparse the activity. Building it
as ``users x days`` followed by a left join would shuffle the full panel twice (once for
the join on ``(user_id, day)``, once more for the per-user windows). Instead each user's
active days are gathered into one small map (at most one entry per calendar day, so the
group is bounded by the calendar, not by the user's attempt count), and the map is
expanded over the calendar with ``sequence``. The expanded rows are still hash
partitioned by ``user_id``, so every per-user window that follows runs without another
exchange. Only the active user-days cross the network.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userpulse.functions.columns import day_number, to_day

# Largest table broadcast without a shuffle; the bound is a row count, checked before use.
BROADCAST_MAX_ROWS = 2_000_000

# Rows of one partition, so that a task's memory stays the same however many users there are.
PARTITION_ROWS = 500_000

OBSERVED = "observed"
CONTINUOUS = "continuous"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``rows`` may pass a bound already known (for example a calendar span); otherwise the
    rows are counted. Beyond the bound the join is left to Spark, which shuffles.
    """
    n = rows if rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Deal ``df`` out by ``keys`` into partitions of about ``PARTITION_ROWS`` rows.

    Grouping by these and further columns then needs no other shuffle, and a task's memory
    stays the same however long the log is. ``rows`` may pass about how many rows there are;
    otherwise they are counted.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / PARTITION_ROWS)), *keys)


@dataclass
class Calendar:
    """The dates of the attempt log.

    ``observed`` holds every date with at least one attempt; ``lo`` and ``hi`` are the
    first and last of them, and ``users`` about how many users it has. The observed dates are
    few (one row per date) and cached.
    """

    observed: DataFrame
    lo: dt.date | None
    hi: dt.date | None
    users: int = 0

    @property
    def span(self) -> int:
        return 0 if self.lo is None else (self.hi - self.lo).days + 1

    @classmethod
    def of(cls, submits: DataFrame, ts: str = "timestamp") -> Calendar:
        observed = submits.select(to_day(ts).alias("day")).distinct().persist()
        lo, hi, users = submits.agg(F.min(to_day(ts)), F.max(to_day(ts)), F.approx_count_distinct("user_id")).first()
        return cls(observed, lo, hi, users)

    def partitions(self, spark: SparkSession, lead_days: int = 0) -> int:
        """Into how many partitions a panel's users are dealt."""
        least = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return max(least, math.ceil(self.users * (self.span + lead_days) / PARTITION_ROWS))

    def last_settled(self, horizon: int) -> dt.date | None:
        """The latest observed date that ``horizon`` others follow; None if there is none."""
        latest = self.observed.orderBy(F.desc("day")).limit(horizon + 1).collect()
        return latest[horizon]["day"] if len(latest) > horizon else None

    def observed_days(self) -> DataFrame:
        return broadcast_if_small(self.observed, rows=self.span)

    def continuous_days(self, spark: SparkSession) -> DataFrame:
        """Every date from ``lo`` to ``hi``, generated in parallel from a range."""
        if self.lo is None:
            return spark.createDataFrame([], T.StructType([T.StructField("day", T.DateType())]))
        return spark.range(self.span).select(F.date_add(F.lit(self.lo), F.col("id").cast("int")).alias("day"))


def expand_panel(
    measures: DataFrame | list[DataFrame],
    calendar: Calendar,
    kind: str = OBSERVED,
    users: DataFrame | None = None,
    fill: dict[str, object] | None = None,
    present: str | None = None,
    until: dt.date | None = None,
    lead_days: int = 0,
    partitions: int | None = None,
    users_from_first: bool = False,
    by_range: bool = False,
) -> DataFrame:
    """Dense ``(user_id, day)`` panel over a calendar.

    ``measures`` is one DataFrame, or several, each keyed uniquely by ``(user_id, day)``
    and with distinct measure column names. Every user in them (and in ``users`` if given)
    gets one row per calendar date, including dates before their first activity. Several
    frames are gathered in the same per-user grouping, so they need no join. Columns
    listed in ``fill`` take the given value where a frame has no row for the user-day;
    ``present`` names a boolean saying whether the first frame had one. ``until`` cuts the
    calendar (features that look only backwards can stop at a scoring date), and
    ``lead_days`` starts the expansion that many days before the calendar so that
    calendar-day windows can see activity just before the log begins. With
    ``users_from_first`` only users present in the first frame (or ``users``) get rows.

    The result is hash partitioned by ``user_id``, or with ``by_range`` split into ascending
    ranges of it, and carries ``day_n`` (the day as an
    integer) for window ordering.
    """
    frames = measures if isinstance(measures, list) else [measures]
    fill = fill or {}
    cols = [[c for c in f.columns if c not in ("user_id", "day")] for f in frames]
    entry_types = []
    parts = []
    for i, (frame, names) in enumerate(zip(frames, cols)):
        entry = F.struct(F.col("day").alias("k"), F.struct(*[F.col(c) for c in names]).alias("v"))
        parts.append(frame.select("user_id", entry.alias(f"e{i}")))
        entry_types.append(parts[-1].schema[f"e{i}"].dataType)

    def padded(df: DataFrame, i: int | None, anchor: bool) -> DataFrame:
        return df.select(
            "user_id",
            *[
                (F.col(f"e{j}") if j == i else F.lit(None).cast(entry_types[j])).alias(f"e{j}")
                for j in range(len(frames))
            ],
            F.lit(anchor).alias("anchor"),
        )

    entries = padded(parts[0], 0, True)
    for i in range(1, len(parts)):
        entries = entries.unionByName(padded(parts[i], i, False))
    if users is not None:
        entries = entries.unionByName(padded(users.select("user_id"), None, True))
    n = partitions or calendar.partitions(frames[0].sparkSession, lead_days)
    dealt = entries.repartitionByRange(n, "user_id") if by_range else entries.repartition(n, "user_id")
    per_user = dealt.groupBy("user_id").agg(
        *[F.map_from_entries(F.collect_list(f"e{i}")).alias(f"m{i}") for i in range(len(frames))],
        F.max("anchor").alias("anchored"),
    )
    if users_from_first:
        per_user = per_user.where(F.col("anchored"))
    hi = calendar.hi if until is None or calendar.hi is None else min(calendar.hi, until)
    if calendar.lo is None or hi < calendar.lo:
        start = end = F.lit(None).cast("date")
    else:
        start = F.lit(calendar.lo - dt.timedelta(days=lead_days))
        end = F.lit(hi)
    days = F.transform(
        F.sequence(start, end),
        lambda d: F.struct(
            d.alias("day"), *[F.try_element_at(F.col(f"m{i}"), d).alias(f"v{i}") for i in range(len(frames))]
        ),
    )
    grid = per_user.select("user_id", F.inline(days))
    if kind == OBSERVED:
        grid = grid.join(calendar.observed_days(), "day", "left_semi")
    elif kind != CONTINUOUS:
        raise ValueError(f"unknown calendar {kind!r}")
    out = [F.col("user_id"), F.col("day"), day_number("day").alias("day_n")]
    for i, names in enumerate(cols):
        for c in names:
            v = F.col(f"v{i}")[c]
            out.append((F.coalesce(v, F.lit(fill[c])) if c in fill else v).alias(c))
    if present:
        out.append(F.col("v0").isNotNull().alias(present))
    return grid.select(out)


def keep_observed(panel: DataFrame, calendar: Calendar) -> DataFrame:
    """Restrict a continuous panel to observed dates; keeps its partitioning by user."""
    return panel.join(calendar.observed_days(), "day", "left_semi")


def user_day_grid(submits: DataFrame, calendar: Calendar, kind: str = OBSERVED) -> DataFrame:
    """Every distinct user x calendar date, with ``active`` true where the user has a row."""
    seen = submits.groupBy("user_id", to_day("timestamp").alias("day")).agg(F.lit(True).alias("seen"))
    panel = expand_panel(seen.drop("seen"), calendar, kind, present="active")
    return panel.select("user_id", "day", "active")


def calendar_gaps(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Dates between the first and last observed date on which nobody was active."""
    return calendar.continuous_days(spark).join(calendar.observed_days(), "day", "left_anti")
