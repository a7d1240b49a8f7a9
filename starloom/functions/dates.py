"""Calendar helpers (all built-in Spark functions, no time-zone reads)."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date reported for open versions.
OPEN_END = dt.date(9999, 12, 31)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def month_end(c: Column) -> Column:
    return F.last_day(c)


def full_month_name(c: Column) -> Column:
    """English month name in full (``monthname`` abbreviates)."""
    return F.date_format(c, "MMMM")


def full_day_name(c: Column) -> Column:
    """English weekday name in full (``dayname`` abbreviates)."""
    return F.date_format(c, "EEEE")


def day_of_week(c: Column) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(c)


def is_weekend(c: Column) -> Column:
    return F.dayofweek(c).isin(1, 7).cast("tinyint")


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end``; the end day is not counted."""
    return F.datediff(end, start)


def month_ends_between(start: Column, end: Column) -> Column:
    """Array of month-end dates of every month from ``start``'s to ``end``'s.

    Steps month starts (always day 1, so no day-of-month drift) and maps each
    to its last day.  Empty when ``start`` is after ``end``.
    """
    first = F.trunc(start, "month")
    last = F.trunc(end, "month")
    months = F.when(first <= last,
                    F.sequence(first, last, F.expr("interval 1 month")))
    return F.transform(F.coalesce(months, F.array().cast("array<date>")), lambda d: F.last_day(d))


def month_end_of(value) -> dt.date:
    """Last day of the month of a date given as a value (not a column)."""
    d = as_date(value)
    return dt.date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])
