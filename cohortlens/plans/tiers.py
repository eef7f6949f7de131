"""Partner (driver) earnings tiers per month and region.

Cutoffs are exact percentiles of each (month, region) group, linearly
interpolated between closest ranks (position (n-1)*p), computed without
buffering a whole group in one task (``exact_percentiles``). The tier of a value is
found by strict comparisons against those cutoffs, so equal values always share
a tier (unlike ``ntile``, which splits ties). ``approx_tier_cutoffs`` swaps in
``percentile_approx`` for very large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import lit_date
from cohortlens.functions.labels import decile_number
from cohortlens.functions.numbers import nan_to_null, normalize_id
from cohortlens.operators.percentiles import exact_percentiles

PERCENTILES = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90)
GROUP = ["month_start", "geo_region_id"]


def clean_partner_months(partner_months: DataFrame) -> DataFrame:
    """Drop exact repeated rows, then turn NaN into NULL in every float column."""
    doubles = ["driver_id", "total_travel_fare", "total_commission", "incentives", "percent_rejection"]
    return partner_months.distinct().withColumns({c: nan_to_null(F.col(c)) for c in doubles})


def partner_month_earnings(clean: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    eligible = (
        F.when(F.col("month_start") < lit_date(config.rejection_rule_start), F.lit(1))
        .when(F.col("percent_rejection") <= config.max_rejection_pct, F.lit(1))
        .otherwise(F.lit(0))
    )
    net = F.col("total_travel_fare") - F.col("total_commission") + F.col("incentives")
    return clean.select(
        normalize_id(F.col("driver_id")).alias("driver_id"), "month_start", "geo_region_id",
        eligible.alias("eligible"), net.alias("net_partner_earning"), "total_travel_fare",
    )


def tier_measures(earnings: DataFrame) -> DataFrame:
    """Stack the two tiered measures into (month_start, geo_region_id, measure, value)."""
    return earnings.select(
        *GROUP,
        F.explode(F.array(
            F.struct(F.lit("net_earnings").alias("measure"), F.col("net_partner_earning").alias("value")),
            F.struct(F.lit("revenue").alias("measure"), F.col("total_travel_fare").alias("value")),
        )).alias("mv"),
    ).select(*GROUP, "mv.measure", "mv.value").where(F.col("value").isNotNull())


def partner_tier_cutoffs(earnings: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """p10..p90 (plus p25, p75) of net earnings and revenue per month and region."""
    ps = [p / 100.0 for p in PERCENTILES]
    stacked = tier_measures(earnings)
    if approximate:
        agg = stacked.groupBy(*GROUP, "measure").agg(
            F.count(F.lit(1)).alias("n_values"), F.percentile_approx("value", ps, accuracy).alias("cuts"))
    else:
        # Exact order statistics without holding a whole (month, region) group in one task.
        agg = exact_percentiles(stacked, [*GROUP, "measure"], "value", ps)
    return agg.select(
        *GROUP, "measure", "n_values",
        *[F.col("cuts")[i].cast("double").alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
    )


def _decile(value: Column, prefix: str) -> Column:
    expr = F.lit("B10")
    for i, p in enumerate((10, 20, 30, 40, 50, 60, 70, 80, 90)):
        expr = F.when(value > F.col(f"{prefix}p{p}"), F.lit(f"B{9 - i}")).otherwise(expr)
    return expr


def _quartile(value: Column, prefix: str) -> Column:
    return (
        F.when(value > F.col(f"{prefix}p75"), F.lit("Q4"))
        .when(value > F.col(f"{prefix}p50"), F.lit("Q3"))
        .when(value > F.col(f"{prefix}p25"), F.lit("Q2"))
        .otherwise(F.lit("Q1"))
    )


def partner_tiers(earnings: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Earnings and revenue deciles and the revenue quartile of every partner-month.

    The cutoff table has exactly one row per (month, region, measure), so its size
    is bounded by months x regions x 2 whatever the number of partners, and Spark
    broadcasts it while it is small.
    """
    def side(measure: str, prefix: str) -> DataFrame:
        return cutoffs.where(F.col("measure") == measure).select(
            *GROUP, *[F.col(f"p{p}").alias(f"{prefix}p{p}") for p in PERCENTILES])

    x = earnings.join(side("net_earnings", "e_"), GROUP, "left").join(side("revenue", "r_"), GROUP, "left")
    e_bucket = _decile(F.col("net_partner_earning"), "e_")
    r_bucket = _decile(F.col("total_travel_fare"), "r_")
    return x.select(
        "driver_id", "month_start", "geo_region_id", "eligible", "net_partner_earning",
        e_bucket.alias("earnings_bucket"), decile_number(e_bucket).alias("earnings_decile"),
        r_bucket.alias("revenue_bucket"), decile_number(r_bucket).alias("revenue_decile"),
        _quartile(F.col("total_travel_fare"), "r_").alias("revenue_quartile"),
    )


def eligible_partner_deciles(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy("month_start", "geo_region_id", "earnings_decile", "eligible").agg(
        F.count(F.lit(1)).alias("partners"), F.sum("net_partner_earning").alias("total_net")
    )


def partner_tier_migration(tiers: DataFrame) -> DataFrame:
    """How many partners of an earnings decile are in which decile of the same region a month later.

    Each partner-month is sent both to its own month and to the next one, so one
    grouping per partner, region and month pairs the deciles without a self-join.
    Decile 0 stands for the partner as such and gives the size of the decile left.
    """
    decile = F.col("earnings_decile")
    none = F.lit(None).cast("int")
    placed = tiers.where(F.col("driver_id").isNotNull()).select("driver_id", "geo_region_id", F.inline(F.array(
        F.struct(F.col("month_start"), none.alias("from_decile"), decile.alias("to_decile")),
        F.struct(F.add_months("month_start", 1).alias("month_start"), decile.alias("from_decile"), none.alias("to_decile")),
    )))
    pairs = placed.groupBy("driver_id", *GROUP).agg(
        F.collect_set("from_decile").alias("left"), F.collect_set("to_decile").alias("reached"),
    ).select(*GROUP, F.explode("left").alias("from_decile"), "reached").select(
        *GROUP, "from_decile", F.explode(F.concat(F.array(F.lit(0)), F.col("reached"))).alias("to_decile"))
    w = Window.partitionBy(*GROUP, "from_decile")
    return pairs.groupBy(*GROUP, "from_decile", "to_decile").agg(F.count(F.lit(1)).alias("partners")).withColumn(
        "from_partners", F.max(F.when(F.col("to_decile") == 0, F.col("partners"))).over(w)
    ).where(F.col("to_decile") > 0).withColumn("share", F.col("partners") / F.col("from_partners"))
