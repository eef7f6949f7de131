"""Lead jobs: eligible-lead counts by region name, channel and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.operators.activity import distinct_orders
from cohortlens.plans import leads as lead_plans
from cohortlens.sources.tables import ORDER_KEYS, read_table

LEAD_TABLES = ("leads", "lead_details", "lead_phones", "lead_attributions")


def lead_facts(spark: SparkSession, data_dir: str, with_regions: bool = False,
               config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    t = {n: read_table(spark, data_dir, n, validate=True) for n in LEAD_TABLES}
    regions = read_table(spark, data_dir, "geo_regions", True) if with_regions else None
    return lead_plans.eligible_lead_facts(t["leads"], t["lead_details"], t["lead_phones"],
                                          t["lead_attributions"], regions, config)


def lead_attribution_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly eligible spot leads per CRM region name and channel, with the region id resolved."""
    return lead_plans.lead_attribution(lead_facts(spark, data_dir, config=config),
                                       read_table(spark, data_dir, "geo_regions", True))


def leads_by_segment_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lead counts for business, personal and all leads."""
    return lead_plans.leads_by_segment(lead_facts(spark, data_dir, config=config),
                                       read_table(spark, data_dir, "geo_regions", True))


def lead_totals_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """New leads per month and region id with unknown regions pooled and a national row."""
    return lead_plans.lead_totals(lead_attribution_job(spark, data_dir, config), config)


def lead_subtotals_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """New leads per month, region and channel, with subtotals for every region, channel and month."""
    return lead_plans.lead_subtotals(lead_facts(spark, data_dir, with_regions=True, config=config), config)


def lead_conversion_by_cohort_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of a month's leads whose linked customer places a first order within 30, 60 and 90 days."""
    names = ("leads", "lead_details", "lead_phones", "customer_phones", "first_orders", "geo_regions")
    return lead_plans.lead_conversion_by_cohort(*[read_table(spark, data_dir, n, validate=True) for n in names], config)


def channel_customer_value_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """New customers, their first orders and fares by the marketing channel that brought them."""
    names = ("leads", "lead_details", "lead_phones", "lead_attributions", "customer_phones", "first_orders")
    orders = read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)
    return lead_plans.channel_customer_value(
        *[read_table(spark, data_dir, n, validate=True) for n in names],
        distinct_orders(orders.select("order_id", "customer_id", "order_date", "travel_fare")), config)
