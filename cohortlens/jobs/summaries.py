"""Jobs that store a small summary of every month and answer longer periods from these alone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.jobs.lifecycle import customer_month_activity_job
from cohortlens.plans import sketches
from cohortlens.plans.tiers import clean_partner_months, partner_month_earnings
from cohortlens.session import job_output
from cohortlens.sources.tables import ORDER_KEYS, parameterized_query, read_table

#: Orders of one customer segment in one month, by region.
SEGMENT_MONTH = """
SELECT geo_region_id, :segment AS segment, month, count(*) AS customers, sum(orders) AS orders,
       count_if(orders >= :heavy) AS heavy_customers, sum(orders) / count(*) AS orders_per_customer
FROM customer_month_activity
WHERE month = :month AND segment = :segment
GROUP BY geo_region_id, month
"""


def _stored(df: DataFrame, path: str, month: str) -> DataFrame:
    """Write one partition for each month; months that are computed again are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(month).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_monthly_customers(spark: SparkSession, data_dir: str, path: str | None = None,
                            from_month: date | None = None) -> DataFrame:
    """Summarise the customers of each month and region, from ``from_month`` on if only later months are new."""
    orders = read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)
    if from_month:
        orders = orders.where(F.col("order_date") >= F.lit(from_month).cast("date"))
    summaries = sketches.monthly_customers(orders, read_table(spark, data_dir, "customers", True))
    return _stored(summaries, path or job_output(spark, data_dir, "monthly_customers"), "month")


def approx_active_customers_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Approximate distinct active customers per month and region."""
    return store_monthly_customers(spark, data_dir, path).select(
        "month", "geo_region_id", F.hll_sketch_estimate("customers").alias("active_customers"))


def period_active_customers_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Approximate distinct active customers per region over every period of months."""
    return sketches.period_active_customers(store_monthly_customers(spark, data_dir, path))


def trailing_tier_cutoffs_job(spark: SparkSession, data_dir: str, path: str | None = None,
                              config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate earnings and revenue cutoffs over the last three months, per month and region."""
    earnings = partner_month_earnings(clean_partner_months(read_table(spark, data_dir, "partner_months", True)), config)
    summaries = sketches.monthly_earnings(earnings)
    return sketches.trailing_tier_cutoffs(
        _stored(summaries, path or job_output(spark, data_dir, "monthly_earnings"), "month_start"))


def segment_month_summary_job(spark: SparkSession, data_dir: str, month: date | None = None,
                              segment: str = "business", config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers and orders of a segment in a month, per region; by default the latest month with an order.

    The statement is stored text; month and segment are bound to it as parameters.
    """
    orders = read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)
    month = month or orders.agg(F.max(F.trunc("order_date", "month"))).first()[0]
    views = {"customer_month_activity": customer_month_activity_job(spark, data_dir, config)}
    return parameterized_query(spark, SEGMENT_MONTH, views, month=month, segment=segment, heavy=config.heavy_min_orders)
