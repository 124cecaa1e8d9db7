"""Exact percentages and lenient number parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from questlog.sources.model import PCT


def stored_completion_pct(earned: Column, total: Column) -> Column:
    """Completion percent as stored by a sync: the double earned / total * 100
    rounded half to even at one decimal, 0 when total is 0."""
    value = earned.cast("double") / total.cast("double") * F.lit(100.0)
    # Spark rounds the printed decimals, so 0.15 counts as a tie although its
    # double lies just below. The remainder 20 * value - halves is exact.
    halves = F.round(value * 20)
    above = value * 4 - (halves - value * 16)
    near_tie = (halves % 2 == 1) & (value == halves / 20) & (above != 0)
    rounded = F.when(near_tie, (halves + F.signum(above)) / 20).otherwise(F.bround(value, 1))
    return F.when(total == 0, F.lit(0).cast(PCT)).otherwise(rounded.cast(PCT))


def exact_pct(num: Column, den: Column, scale: int = 1) -> Column:
    """num / den * 100, computed exactly in integers and rounded half away from
    zero at ``scale`` decimals; 0 when den is 0. Arguments are non-negative
    integer columns."""
    factor = 100 * 10 ** scale
    n = num.cast("long")
    d = den.cast("long")
    units = F.floor((n * F.lit(2 * factor) + d) / (d * F.lit(2)))
    dtype = f"decimal(18,{scale})"
    value = units.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-scale)).cast(dtype)
    return F.when(d == 0, F.lit(0).cast(dtype)).otherwise(value.cast(dtype)).cast(
        f"decimal(9,{scale})")


def exact_mean_1dp(sum_tenths: Column, count: Column) -> Column:
    """Mean of one-decimal values given the sum of their tenths, rounded half
    away from zero at one decimal; 0 when count is 0."""
    s = sum_tenths.cast("long")
    c = count.cast("long")
    units = F.floor((s * F.lit(2) + c) / (c * F.lit(2)))
    value = units.cast("decimal(18,0)") * F.lit(Decimal("0.1")).cast("decimal(2,1)")
    return F.when(c == 0, F.lit(0).cast(PCT)).otherwise(value.cast(PCT))


def tenths(pct: Column) -> Column:
    """A decimal(9,1) percent as a whole number of tenths."""
    return (pct * F.lit(10)).cast("long")


def round_half_up_int(value: Column) -> Column:
    """Round a non-negative decimal or double to a whole number, halves up."""
    return F.floor(value + F.lit(0.5)).cast("int")


def lenient_int(text: Column) -> Column:
    """Integer from text or number that may be written as '10.0'; NULL when
    not a number. Goes through double and truncates."""
    return text.cast("string").try_cast("double").try_cast("long").try_cast("int")


def lenient_double(text: Column) -> Column:
    return text.cast("string").try_cast("double")
