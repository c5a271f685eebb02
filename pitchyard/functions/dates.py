"""Date parsing and calendar predicates for the text dates of the game feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A game date is exactly four, two and two ASCII digits joined by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def strict_date(column: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else (or an invalid day) gives NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A literal date for ``as_of``; today's date when it is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def is_future(date: Column, as_of: dt.date | str | None = None, by: str = "year") -> Column:
    """True when a parsed date lies after ``as_of``: by calendar year, or by day.

    NULL dates give False, so they are never counted as future.
    """
    ref = as_of_date(as_of)
    if by == "year":
        cond = F.year(date) > F.year(ref)
    elif by == "day":
        cond = date > ref
    else:
        raise ValueError(f"by must be 'year' or 'day', not {by!r}")
    return F.coalesce(cond, F.lit(False))


def day_start_micros(date: Column) -> Column:
    """Microseconds since the epoch at midnight UTC of a date, independent of the session time zone."""
    return F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)
