"""Per-user window frames over the panel.

All frames partition by ``user_id`` and order by ``day_n`` (the day as an integer), so
Spark evaluates every window of a job on one exchange and one sort. ROWS frames count
panel rows (which skip unobserved dates); RANGE frames count calendar days.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def by_user() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("day_n")


def running() -> WindowSpec:
    """All rows up to and including the current one."""
    return by_user().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before() -> WindowSpec:
    """All rows strictly before the current one."""
    return by_user().rowsBetween(Window.unboundedPreceding, -1)


def last_rows(n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return by_user().rowsBetween(-(n - 1), Window.currentRow)


def next_rows(n: int, include_current: bool = False) -> WindowSpec:
    """The ``n`` rows after the current one, or the current row and ``n - 1`` after it."""
    return by_user().rowsBetween(0, n - 1) if include_current else by_user().rowsBetween(1, n)


def last_days(n: int) -> WindowSpec:
    """Calendar days ``day - (n - 1)`` to ``day``."""
    return by_user().rangeBetween(-(n - 1), Window.currentRow)


def days_between(start: int, end: int) -> WindowSpec:
    """Calendar days ``day + start`` to ``day + end`` (offsets may be negative)."""
    return by_user().rangeBetween(start, end)
