"""Numeric helpers: safe rounded ratios and id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``round(numerator / denominator * scale, 2)`` with ties to even.

    NULL when the denominator is 0 or either side is NULL, instead of the
    infinity or error a plain division would give.
    """
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    x = ratio * F.lit(float(scale)) if scale != 1.0 else ratio
    return F.rint(x * 100.0) / 100.0


def nan_to_null(c: Column) -> Column:
    """NaN compares greater than every number in Spark, so turn it into NULL first."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalize_id(c: Column) -> Column:
    """A float or numeric-text id truncated toward zero to BIGINT; NaN or junk -> NULL."""
    return nan_to_null(c.try_cast("double")).try_cast("long")
