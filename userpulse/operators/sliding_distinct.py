"""Exact distinct counts over trailing calendar-day windows.

Spark cannot evaluate ``count(DISTINCT x) OVER (RANGE ...)``. Merging per-day sets over
the window works, but its cost grows with the window length times the set size, and one
very active user can hold sets of thousands of tasks on every row.

Here each item's presence is turned into coverage intervals instead. An item seen on day
``a`` is inside every ``n``-day window ending on days ``a .. a + n - 1``. Per
``(user, class, item)``, consecutive sightings less than ``n`` days apart extend one
interval, so an interval starts at a sighting whose previous sighting is ``n`` or more
days back (or absent) and ends ``n`` days after a sighting whose next one is ``n`` or more
days ahead (or absent). Emitting +1 at every start and -1 at every end, the number of
distinct items in the window ending on day ``d`` is the running sum of the events up to
``d``. The work is linear in the number of distinct ``(user, item, day)`` sightings, and
no set is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def coverage_events(
    sightings: DataFrame,
    classes: Sequence[int],
    window_days: int,
    prefix: str = "d",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Window-coverage deltas per user and event day.

    ``sightings`` has one row per distinct ``(user_id, cls, item, day_n)`` where ``cls`` is
    an integer class id and ``day_n`` the day as an integer. The result has one row per
    ``(user_id, day)`` with an event, and one column ``{prefix}{c}`` per class holding the
    net change of that class's distinct count on that day. A running sum of a column
    over all days up to ``d`` is the distinct count of the window ``d - window_days + 1 .. d``.

    Rows whose ``cls`` is NULL are not sightings: they carry the columns named in
    ``carry``, which are summed per ``(user_id, day_n)`` into the same result. Other daily
    totals of the same input can so share its single shuffle instead of scanning the
    input a second time.
    """
    w = Window.partitionBy("user_id", "cls", "item").orderBy("day_n")
    prev = F.lag("day_n").over(w)
    nxt = F.lead("day_n").over(w)
    n = F.lit(window_days)
    is_sighting = F.col("cls").isNotNull()
    flagged = sightings.select(
        "user_id",
        "cls",
        "day_n",
        (is_sighting & (prev.isNull() | ((F.col("day_n") - prev) >= n))).alias("opens"),
        (is_sighting & (nxt.isNull() | ((nxt - F.col("day_n")) >= n))).alias("closes"),
        *carry,
    )
    start = F.struct(
        F.col("day_n").alias("ev"),
        F.when(F.col("opens"), 1).otherwise(0).alias("delta"),
        (~is_sighting).alias("carries"),
        *[F.col(c) for c in carry],
    )
    end = F.struct(
        (F.col("day_n") + n).alias("ev"),
        F.when(F.col("closes"), -1).otherwise(0).alias("delta"),
        F.lit(False).alias("carries"),
        *[F.lit(None).cast(flagged.schema[c].dataType).alias(c) for c in carry],
    )
    events = flagged.select("user_id", "cls", F.inline(F.array(start, end))).where(
        (F.col("delta") != 0) | F.col("carries")
    )
    return events.groupBy("user_id", F.date_from_unix_date("ev").alias("day")).agg(
        *[F.sum(F.when(F.col("cls") == c, F.col("delta")).otherwise(0)).alias(f"{prefix}{c}") for c in classes],
        *[F.sum(c).alias(c) for c in carry],
    )
