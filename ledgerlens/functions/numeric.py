"""Rounding and percentage helpers.

Two rounding rules coexist on purpose. Figures defined the SQL way round halves away from zero
and are computed in decimal arithmetic so that exact ties round as written. Figures defined the
NumPy way scale, round halves to even, and scale back, exactly as ``numpy.round`` does on
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """NumPy-style rounding of a double: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def percent_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half away from zero, in exact decimal arithmetic; NULL if whole is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.round(ratio, digits).cast("double")


def percent_half_even(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole as a double, rounded NumPy-style; NULL if whole is 0 or NULL."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return round_half_even(ratio, digits)


def finite_double(x: Column) -> Column:
    """Cast to double and treat NaN as missing, as pandas does."""
    d = x.cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def null_count(x: Column) -> Column:
    """Count of NULL values; 0 when there are rows and none is NULL."""
    return F.count_if(x.isNull())


def null_sum(x: Column) -> Column:
    """SQL ``SUM(CASE WHEN x IS NULL THEN 1 ELSE 0 END)``: NULL over no rows."""
    return F.sum(F.when(x.isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint")
