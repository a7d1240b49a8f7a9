"""Exact decimal arithmetic used by facts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute value a decimal(10,2) line total may hold.
LINE_TOTAL_LIMIT = "99999999.99"


def line_total(quantity: Column, price: Column) -> Column:
    """quantity * price, exact (decimal(21,2) for an int times decimal(10,2))."""
    return quantity * price


def overflows_decimal_10_2(value: Column) -> Column:
    return F.abs(value) > F.lit(LINE_TOTAL_LIMIT).cast("decimal(10,2)")


def rounded_mean(value: Column) -> Column:
    """Mean of a number with at most two decimals, rounded once, half away from zero, to two.

    ``avg`` rounds to a few more places first, which can push a mean over the half.
    """
    cents = (F.sum(value.cast("decimal(28,2)")) * 100).cast("decimal(38,0)")
    count = F.count(value).cast("decimal(20,0)")
    hundredths = F.call_function("div", cents * 2 + F.signum(cents).cast("decimal(1,0)") * count, count * 2)
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def percent_change(new: Column, old: Column, scale: int) -> Column:
    """(new - old) / old * 100 rounded half away from zero; NULL unless old > 0."""
    return F.when(old > 0, F.round(F.try_divide(new - old, old) * 100, scale))


def percent_label(new: Column, old: Column) -> Column:
    """Percent change as text with exactly two decimals and a '%' sign.

    NULL when ``old`` is 0 (a division by zero yields NULL rather than an
    error, so one bad row does not stop the report).  No thousands separator; a leading '-' when negative.
    """
    pct = F.round(F.try_divide(new - old, old) * 100, 2).cast("decimal(38,2)")
    return F.concat(pct.cast("string"), F.lit("%"))
