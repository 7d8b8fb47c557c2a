"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(ts: str | Column = "timestamp") -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def day_number(day: str | Column = "day") -> Column:
    """Days since 1970-01-01; an integer ordering key that RANGE frames can offset."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day)


def iso_weekday(day: str | Column = "day") -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(day) + 1


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, and 0 where ``den`` is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def trimmed(text: Column) -> Column:
    """A text without white space of any kind at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def linear_score(terms: Sequence[tuple[str, float]], intercept: float | None = None) -> Column:
    """Left-to-right weighted sum ``w1*x1 + w2*x2 + ... [+ b]``; NULL if any term is NULL."""
    total = None
    for name, weight in terms:
        term = F.lit(float(weight)) * F.col(name).cast("double")
        total = term if total is None else total + term
    if intercept is not None:
        total = total + F.lit(float(intercept))
    return total
