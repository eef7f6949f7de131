"""Exact, linearly interpolated percentiles per group without buffering a whole group in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer,
which is fine for ordinary groups but not for a group that holds a large share
of the data. This operator finds the exact order statistics in three bounded
steps instead:

1. ``(group, value) -> count`` - map-side combined; a group shrinks to its
   distinct values. Groups with few distinct values (``direct_limit``) are
   ranked right here.
2. Approximate bucket boundaries per group (``percentile_approx`` over the
   distinct values - a mergeable sketch) split each group's distinct values into
   ``buckets`` ranges; counts per (group, bucket) and a running sum over the
   ``buckets`` rows of a group locate the bucket holding each wanted rank.
3. Only the distinct values of those target buckets are ranked, in windows
   partitioned by (group, target) - each about ``1/buckets`` of the group's
   distinct values.

The result is exact: boundaries only decide how the work is split, never the
answer. Percentile ``p`` of ``N`` values is ``v[lo] + (pos - lo) * (v[hi] - v[lo])``
with ``pos = (N - 1) * p``, ``lo = floor(pos)``, ``hi = ceil(pos)`` (0-based ranks),
the same rule as Spark's ``percentile`` and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Percentiles are taken in steps of this part of the whole.
PARTS = 10_000


def _join_group(rows: DataFrame, values: DataFrame, keys: Sequence[str], step: str) -> DataFrame:
    """Add the columns of ``values``, one row per group, to the rows of each group.

    Spark can split a group that holds a large share of all rows only if both sides
    of the join are shuffled for it and nothing relies on their partitions. So the
    join compares structs of the keys and the name of the ``step``, on which
    neither an aggregate nor another join is partitioned.
    """
    def group(df: DataFrame) -> Column:
        return F.struct(F.lit(step).alias("step"), *[df[k] for k in keys])

    named = values.select(group(values).alias("_group"), *[c for c in values.columns if c not in keys])
    return rows.join(named, group(rows) == named["_group"]).drop("_group")


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str | Column, ps: Sequence[float],
                      weight_col: str | None = None, buckets: int = 64, accuracy: int = 10_000,
                      direct_limit: int = 10_000, tasks: int | None = None) -> DataFrame:
    """``group_cols + [n_values, cuts]``: exact percentiles ``ps`` of the non-NULL values per group.

    ``weight_col`` gives a row multiplicity (e.g. rows already counted per value).
    Groups with at most ``direct_limit`` distinct values are ranked in one window;
    larger groups take the bucketed path, with the same ranks and interpolation. Groups
    without a non-NULL value produce no row. ``tasks`` fixes the number of tasks that rank
    the ordinary groups, for tables with very many of them; else Spark may merge small ones.
    """
    g = list(group_cols)
    value = F.col(value_col) if isinstance(value_col, str) else value_col
    weight = F.col(weight_col) if weight_col else F.lit(1)
    counts = (
        df.select(*g, value.cast("double").alias("v"), weight.cast("long").alias("w"))
        .where(F.col("v").isNotNull())
        .groupBy(*g, "v").agg(F.sum("w").alias("n"))
    )
    sizes = counts.groupBy(*g).agg(F.sum("n").alias("n_values"), F.count(F.lit(1)).alias("distinct_values"))
    tagged = _join_group(counts, sizes, g, "sizes")

    # Ordinary groups: a window over at most ``direct_limit`` distinct values.
    # Wanted 0-based ranks: for each percentile, the floor and ceiling of its position,
    # from whole numbers, as 90 * 0.7 is less than 63.
    parts = [round(p * PARTS) for p in ps]
    targets = F.explode(F.array(*[
        F.struct(F.lit(i).alias("pi"), F.lit(side).alias("side"),
                 F.expr(f"((n_values - 1) * {part} + {0 if side == 'lo' else PARTS - 1}) div {PARTS}").alias("rank"))
        for i, part in enumerate(parts) for side in ("lo", "hi")
    ]))
    w_own = Window.partitionBy(*g).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordinary = tagged.where(F.col("distinct_values") <= direct_limit)
    small = (
        (ordinary.repartition(tasks, *g) if tasks else ordinary)
        .withColumn("run", F.sum("n").over(w_own))
        .select(*g, "n_values", "v", "n", "run", targets.alias("t"))
        .where((F.col("t.rank") >= F.col("run") - F.col("n")) & (F.col("t.rank") < F.col("run")))
        .select(*g, "n_values", F.col("t.pi").alias("pi"), F.col("t.side").alias("side"), "v")
    )

    # Large groups: locate the wanted ranks through approximate buckets first.
    big = tagged.where(F.col("distinct_values") > direct_limit).select(*g, "v", "n", "n_values")
    edges = [i / buckets for i in range(1, buckets)]
    if edges:
        bound_col = F.percentile_approx("v", edges, accuracy)
        bucket = F.size(F.filter(F.array_distinct("bounds"), lambda b: b < F.col("v")))
    else:
        bound_col, bucket = F.array().cast("array<double>"), F.lit(0)
    bounds = big.groupBy(*g).agg(bound_col.alias("bounds"))
    bucketed = _join_group(big, bounds, g, "bounds").withColumn("bucket", bucket)
    per_bucket = bucketed.groupBy(*g, "bucket").agg(F.sum("n").alias("bn"), F.first("n_values").alias("n_values"))
    w_cum = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("cum", F.sum("bn").over(w_cum)).withColumn("before", F.col("cum") - F.col("bn"))

    wanted = (
        per_bucket.select(*g, "bucket", "before", "cum", "n_values", targets.alias("t"))
        .where((F.col("t.rank") >= F.col("before")) & (F.col("t.rank") < F.col("cum")))
        .select(*g, "bucket", "n_values", F.col("t.pi").alias("pi"), F.col("t.side").alias("side"),
                (F.col("t.rank") - F.col("before")).alias("offset"))
    )
    cand = bucketed.select(*g, "bucket", "v", "n").join(wanted, [*g, "bucket"])
    w_val = Window.partitionBy(*g, "pi", "side").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hit = (
        cand.withColumn("run", F.sum("n").over(w_val))
        .where((F.col("offset") >= F.col("run") - F.col("n")) & (F.col("offset") < F.col("run")))
        .select(*g, "n_values", "pi", "side", "v")
    )
    per_p = small.unionByName(hit).groupBy(*g, "pi").agg(
        F.first("n_values").alias("n_values"),
        F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("hi_v"),
    )
    part = F.element_at(F.array(*[F.lit(x) for x in parts]), F.col("pi") + 1)
    fraction = ((F.col("n_values") - 1) * part % PARTS) / F.lit(float(PARTS))
    per_p = per_p.withColumn("x", F.col("lo_v") + fraction * (F.col("hi_v") - F.col("lo_v")))
    return per_p.groupBy(*g).agg(
        F.first("n_values").alias("n_values"),
        F.transform(F.array_sort(F.collect_list(F.struct("pi", "x"))), lambda s: s["x"]).alias("cuts"),
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str | None = None,
                 buckets: int = 64, direct_limit: int = 10_000, tasks: int | None = None) -> DataFrame:
    """``group_cols + [median]``: the exact interpolated median per group."""
    out = exact_percentiles(df, group_cols, value_col, [0.5], weight_col, buckets, direct_limit=direct_limit,
                            tasks=tasks)
    return out.select(*group_cols, F.col("cuts")[0].alias("median"))
