"""Rounding rules of the billing formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(x: Column) -> Column:
    """Cents: scale a double by 100, round half to even, unscale; -0.0 becomes 0.0."""
    return F.rint(x.cast("double") * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def whole_kwh(x: Column) -> Column:
    """An exact kWh sum rounded half to even to a whole kWh, as BIGINT."""
    return F.bround(x, 0).cast("bigint")


def trunc_long(x: Column) -> Column:
    """Truncate a double toward zero into a BIGINT (NULL, NaN and overflow give NULL)."""
    return F.when(~F.isnan(x), x.try_cast("bigint"))


def max0(x: Column) -> Column:
    """max(0, x), keeping NULL as NULL (greatest() alone would skip it)."""
    return F.when(x.isNotNull(), F.greatest(F.lit(0), x))


def finite(x: Column) -> Column:
    """True when x is neither NULL, NaN nor infinite."""
    d = x.cast("double")
    return F.coalesce(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), F.lit(False))


def no_nan(x: Column) -> Column:
    """NaN becomes NULL so that it propagates like a missing value."""
    d = x.cast("double")
    return F.when(~F.isnan(d), x)
