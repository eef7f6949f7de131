"""Summaries of a month that can be merged, so that any longer period is answered without its source rows.

Distinct customers are kept as HyperLogLog sketches, partner earnings as KLL
quantile sketches. A sketch has a fixed size, whatever it summarises, and is
built before the shuffle: a region with most of all rows sends one per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start
from cohortlens.plans.tiers import GROUP, PERCENTILES, tier_measures

#: 2^14 registers: a standard error of 0.8 %, at most 16 KB a sketch.
CUSTOMER_SKETCH_SIZE = 14
#: A rank error below 0.5 % of the values at nearly all cutoffs, for about 8 KB a sketch.
EARNINGS_SKETCH_SIZE = 800
QUARTER_MONTHS = 3


def monthly_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(month, geo_region_id, customers): a sketch of the customers with an order in each month and region.

    Orders of customers without a region form the NULL region. Repeated orders change nothing.
    """
    regions = customers.select(F.col("id").alias("customer_id"), "geo_region_id")
    return (
        orders.select("customer_id", month_start("order_date").alias("month"))
        .join(regions, "customer_id", "left")
        .groupBy("month", "geo_region_id")
        .agg(F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_SIZE).alias("customers"))
    )


def period_active_customers(summaries: DataFrame) -> DataFrame:
    """Distinct active customers of every region in every period of months, from ``monthly_customers`` alone.

    A period begins and ends with a month in which any region has orders; regions
    without an order in the period have no row. For each first month, a running
    union adds one month after the other; an estimate holds until the region's next
    active month.
    """
    # One date for each month of history.
    months = F.lit([r[0] for r in summaries.select("month").distinct().orderBy("month").collect()]).cast("array<date>")
    begun = summaries.withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    period = Window.partitionBy("geo_region_id", "from_month").orderBy("month")
    grown = begun.select(
        "from_month", "month", "geo_region_id", F.lead("month").over(period).alias("next_month"),
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(
            period.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("active_customers"))
    held = F.filter(months, lambda m: (m >= F.col("month")) & (F.col("next_month").isNull() | (m < F.col("next_month"))))
    return grown.select("from_month", F.explode(held).alias("to_month"), "geo_region_id", "active_customers")


def monthly_earnings(earnings: DataFrame) -> DataFrame:
    """(month_start, geo_region_id, measure, n_values, sketch) of partners' net earnings and revenue."""
    return tier_measures(earnings).groupBy(*GROUP, "measure").agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("value", EARNINGS_SKETCH_SIZE).alias("sketch"))


def trailing_tier_cutoffs(summaries: DataFrame, months: int = QUARTER_MONTHS) -> DataFrame:
    """Percentile cutoffs over the partner-months of the last ``months`` months, from ``monthly_earnings`` alone.

    One row per month, region and measure with a value in that span; ``month_start``
    is its last month, which has values in some region. A cutoff's rank is within 1 % of the values of the exact one.
    """
    last = summaries.select(F.max("month_start")).scalar()
    ends = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month_start", i))
    spread = summaries.withColumn("month_start", F.explode(ends)).where(F.col("month_start") <= last)
    merged = spread.groupBy(*GROUP, "measure").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", EARNINGS_SKETCH_SIZE).alias("sketch"))

    def cutoff(percent: int) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(f"p{percent}")

    return merged.select(*GROUP, "measure", "n_values", *[cutoff(p) for p in PERCENTILES])
