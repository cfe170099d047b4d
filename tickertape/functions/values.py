"""Lenient numeric conversions for landed price data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_double(col: Column) -> Column:
    """Value as a double; NULL, NaN or an unparsable value give NULL. Infinity passes."""
    as_double = col.try_cast("double")
    return F.nanvl(as_double, F.lit(None).cast("double"))


def safe_long(col: Column, default: int = 0) -> Column:
    """Value truncated toward zero as a bigint; NULL, NaN, infinity or failure give `default`."""
    d = safe_double(col)
    finite = d.isNotNull() & (F.abs(d) != F.lit(float("inf")))
    return F.coalesce(F.when(finite, d.try_cast("bigint")), F.lit(default).cast("bigint"))


def is_present(col: Column) -> Column:
    """True when a price is neither NULL nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def simple_return(later: Column, base: Column) -> Column:
    """(later - base) / base; NULL when either is missing or base is 0."""
    return F.try_divide(later - base, base)
