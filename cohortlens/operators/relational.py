"""Generic DataFrame building blocks shared by the metric plans.

All of these compose built-in DataFrame operations; none collects data to the
driver and none runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.percentiles import exact_median

# --- projections -----------------------------------------------------------------


def move_columns(df: DataFrame, cols_to_move: Sequence[str], ref_col: str, place: str = "After") -> DataFrame:
    """Move ``cols_to_move`` just before or after ``ref_col``; the rest keep their order."""
    if place not in ("Before", "After"):
        raise ValueError("place must be 'Before' or 'After'")
    rest = [c for c in df.columns if c not in cols_to_move]
    i = rest.index(ref_col) + (1 if place == "After" else 0)
    return df.select(*(rest[:i] + list(cols_to_move) + rest[i:]))


def suffix_duplicate_columns(df: DataFrame) -> DataFrame:
    """Rename repeated column names to ``x``, ``x_1``, ``x_2`` (positional, so it works after joins)."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        k = seen.get(c, 0)
        names.append(c if k == 0 else f"{c}_{k}")
        seen[c] = k + 1
    return df.toDF(*names)


# --- joins ----------------------------------------------------------------------


def small_dimension(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a dimension only after checking its size.

    Counts the rows (one cheap job over a small table); above ``max_rows`` the
    frame is returned unhinted so Spark plans a shuffle join instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# --- aggregation helpers -----------------------------------------------------------


def sum_or_zero(c: Column) -> Column:
    """Sum that is 0 instead of NULL when nothing (or only NULL) is summed."""
    return F.coalesce(F.sum(c), F.lit(0))


def national_rollup(df: DataFrame, keys: Sequence[str], region_col: str, measures: Sequence[str],
                    national_id: int = 0) -> DataFrame:
    """Add one row per ``keys`` with ``region_col = national_id`` summing every measure.

    A national sum of only NULLs is 0. The national id is reserved: a regional
    row that carries it (a junk id in the source) is counted in the national
    sum but not repeated as a row of its own, so (keys, region) stays a key.
    """
    nat = df.groupBy(*keys).agg(*[sum_or_zero(F.col(m)).cast("long").alias(m) for m in measures])
    nat = nat.withColumn(region_col, F.lit(national_id).cast("int"))
    cols = list(keys) + [region_col] + list(measures)
    regional = df.where(~F.col(region_col).eqNullSafe(national_id))
    return regional.select(*cols).unionByName(nat.select(*cols))


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows sharing a key are exact copies.

    Written as a grouped ``any_value`` (partial aggregation collapses copies
    before the shuffle); columns keep their order.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in rest]).select(*df.columns)


def next_load_date(df: DataFrame, column: str, unit: str = "day") -> DataFrame:
    """One row: the column's maximum plus one day, or the first day of the next month."""
    mx = F.max(F.to_date(F.col(column)))
    nxt = F.date_add(mx, 1) if unit == "day" else F.add_months(F.trunc(mx, "month"), 1)
    return df.agg(nxt.alias("next_load_date"))


# --- windows -----------------------------------------------------------------------


def lag_metrics(df: DataFrame, partition_cols: Sequence[str], order_col: str, cols: Sequence[str],
                suffix: str = "_lag", calendar: bool = False) -> DataFrame:
    """Add ``<c>_lag`` per partition ordered by ``order_col`` (a month).

    By default the lag is the previous existing row, so a region that skipped a
    month compares with its last reported month. With ``calendar=True`` it is the
    value of exactly the previous calendar month, NULL when that month has no row.
    """
    if not calendar:
        w = Window.partitionBy(*partition_cols).orderBy(order_col)
        return df.withColumns({f"{c}{suffix}": F.lag(c).over(w) for c in cols})
    idx = F.year(order_col) * 12 + F.month(order_col)
    w = Window.partitionBy(*partition_cols).orderBy(idx).rangeBetween(-1, -1)
    return df.withColumns({f"{c}{suffix}": F.max(c).over(w) for c in cols})


def group_impute(df: DataFrame, group_cols: Sequence[str], fills: dict[str, str],
                 keep: Callable[[DataFrame], DataFrame] = lambda table: table,
                 large_group: int = 100_000) -> DataFrame:
    """Fill NULLs from their group; ``fills`` maps each column to "mean", "median" or "mode".

    The mode takes the smallest value on a tie, and a group without a value stays
    NULL. All columns share one count of their values by group, which is combined
    before the shuffle, and rows of groups with more than ``large_group`` rows stay where
    they are and get their fills by broadcast. So no group is ever held whole in one task.
    Filled columns keep their type. ``keep`` may store the tables that several steps
    read: the rows, their value counts, means and modes, and the fills.
    """
    if unknown := set(fills.values()) - {"mean", "median", "mode"}:
        raise ValueError(f"unsupported imputation: {', '.join(sorted(unknown))}")
    df = keep(df)
    g, keys = list(group_cols), [*group_cols, "__column"]

    def of(method: str) -> Column:
        return F.col("__column").isin(*[i for i, m in enumerate(fills.values()) if m == method])

    # A column at a time, so that a task counts one value of each of its rows and not all of them at once.
    stacked = reduce(DataFrame.unionAll, [
        df.select(*g, F.lit(i).alias("__column"), F.col(c).cast("double").alias("__value")) for i, c in enumerate(fills)])
    counts = keep(stacked.where(F.col("__value").isNotNull()).groupBy(*keys, "__value").agg(F.count("*").alias("__n")))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    medians = exact_median(counts.where(of("median")), keys, "__value", weight_col="__n", tasks=tasks)
    others = counts.where(~of("median")).groupBy(*keys).agg(
        F.when(of("mean"), F.sum(F.col("__value") * F.col("__n")) / F.sum("__n")).otherwise(
            F.max_by("__value", F.struct(F.col("__n"), -F.col("__value")))).alias("median"))
    others = keep(others)
    found = keep(medians.unionByName(others).groupBy(*g).agg(*[
        F.max(F.when(F.col("__column") == i, F.col("median"))).alias(f"__fill_{c}") for i, c in enumerate(fills)]))

    large = F.broadcast(df.groupBy(*g).count().where(F.col("count") > large_group).select(*g))
    joined = df.join(large, g, "left_anti").join(found, g, "left").unionByName(
        df.join(large, g, "left_semi").join(F.broadcast(found.join(large, g, "left_semi")), g, "left"))
    filled = {c: F.coalesce(c, F.col(f"__fill_{c}").cast(df.schema[c].dataType)) for c in fills}
    return joined.withColumns(filled).select(*df.columns)
