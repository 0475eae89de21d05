"""Zero-safe arithmetic helpers expressed as native Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sdiv(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0 or either side is null (ANSI-safe)."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def clip(x: Column, lo: float, hi: float) -> Column:
    """x limited to [lo, hi]; null stays null."""
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def finite_or_zero(x: Column) -> Column:
    """Null, NaN and infinite values become 0."""
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero to a number of decimal places."""
    return F.round(x, places)
