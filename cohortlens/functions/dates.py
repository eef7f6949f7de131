"""Calendar helpers as Spark column expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_index(c: Column | str) -> Column:
    """year * 12 + month: consecutive integers for consecutive calendar months."""
    c = _col(c)
    return F.year(c) * 12 + F.month(c)


def month_gap(later: Column | str, earlier: Column | str) -> Column:
    """Calendar-month boundaries between two dates: 31 January to 1 March is 2."""
    return month_index(later) - month_index(earlier)


def shift_month_start(c: Column | str, months: int | Column) -> Column:
    """First day of the month ``months`` away (negative goes back)."""
    return F.add_months(month_start(c), months)


def last_day_of_month(c: Column | str) -> Column:
    return F.last_day(_col(c))


def month_spine(start: Column, end: Column) -> Column:
    """Explode one row per month start from ``start`` to ``end`` inclusive.

    ``sequence`` raises when start > end, so an empty range yields no rows.
    """
    return F.explode(
        F.when(
            start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
        ).otherwise(F.array().cast("array<date>"))
    )


def month_key(c: Column | str) -> Column:
    """``YYYYMM`` text key of a month."""
    return F.date_format(_col(c), "yyyyMM")


def format_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def tenure_periods(as_of: Column | str, first: Column | str, period_days: int = 30) -> Column:
    """Whole ``period_days`` periods from ``first`` to ``as_of`` (floor division)."""
    return F.floor(F.datediff(_col(as_of), _col(first)) / F.lit(period_days)).cast("long")


def lit_date(d: date | str) -> Column:
    return F.to_date(F.lit(str(d)))


def parse_dates(df, cols):
    """Convert several text or timestamp columns to DATE in one projection."""
    return df.withColumns({c: F.to_date(F.col(c)) for c in cols})
