"""Lifecycle jobs: read the source tables of a data folder and return the metric table.

Each function takes ``(spark, data_dir)`` plus optional parameters, reads the
tables it needs with their declared schemas (rejecting rows that break the NOT
NULL rules) and returns a lazy DataFrame. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.operators.activity import customer_month_activity, latest_order_month
from cohortlens.plans import customers as customers_plans
from cohortlens.plans.lifecycle import (
    acquisition_metrics,
    reactivation_metrics,
    retention_metrics,
    segment_reconciliation,
)
from cohortlens.plans.survival import dormancy_survival
from cohortlens.sources.tables import ORDER_KEYS, read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)


def customer_month_activity_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer and active month with order count, region and segment."""
    return customer_month_activity(_orders(spark, data_dir), read_table(spark, data_dir, "customers", True), config)


def acquisition_metrics_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly new customers per region and the follow-up of the two previous cohorts."""
    return acquisition_metrics(_orders(spark, data_dir), read_table(spark, data_dir, "first_orders", True), config=config)


def acquisition_by_segment_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Acquisition metrics for business, personal and all customers."""
    return acquisition_metrics(
        _orders(spark, data_dir),
        read_table(spark, data_dir, "first_orders", True),
        read_table(spark, data_dir, "customers", True),
        config=config,
    )


def retention_metrics_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly retained customers per region."""
    return retention_metrics(_orders(spark, data_dir), read_table(spark, data_dir, "customers", True), config=config)


def retention_by_segment_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Retention metrics for business, personal, others and all customers."""
    return retention_metrics(_orders(spark, data_dir), read_table(spark, data_dir, "customers", True),
                             by_segment=True, config=config)


def reactivation_metrics_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly dormant base and reactivated customers per region."""
    return reactivation_metrics(_orders(spark, data_dir), read_table(spark, data_dir, "customers", True), config=config)


def reactivation_by_segment_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reactivation metrics for business, personal, others and all customers."""
    return reactivation_metrics(_orders(spark, data_dir), read_table(spark, data_dir, "customers", True),
                                by_segment=True, config=config)


def reactivation_flags_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per customer and active month: gap since the previous active month and the reactivation flag."""
    return customers_plans.reactivation_flags(_orders(spark, data_dir), config)


def customer_lifecycle_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New / retained / reactivated / unmatched status of every active customer-month."""
    return customers_plans.customer_lifecycle_status(_orders(spark, data_dir), read_table(spark, data_dir, "first_orders", True))


def active_customer_decomposition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and orders per month and region split by lifecycle status."""
    status = customers_plans.customer_lifecycle_status(
        _orders(spark, data_dir), read_table(spark, data_dir, "first_orders", True)
    )
    return customers_plans.active_customer_decomposition(status, read_table(spark, data_dir, "customers", True))


def cohort_retention_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and active members by cohort month, region and age."""
    return customers_plans.cohort_retention_curve(_orders(spark, data_dir), read_table(spark, data_dir, "first_orders", True))


def cohort_ltv_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare value of each acquisition cohort by age in months, with a running total per member."""
    orders = read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)
    return customers_plans.cohort_ltv_curve(orders, read_table(spark, data_dir, "first_orders", True))


def dormant_customer_roster_job(spark: SparkSession, data_dir: str, month=None,
                                config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers dormant at the start of ``month`` (default: the latest order month)."""
    orders = _orders(spark, data_dir)
    m = month if month is not None else latest_order_month(orders)
    return customers_plans.dormant_customer_roster(orders, read_table(spark, data_dir, "customers", True), m, config)


def customer_segments_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer dimension with segment label, region validity and region name."""
    return customers_plans.customer_segments(
        read_table(spark, data_dir, "customers", True), read_table(spark, data_dir, "geo_regions", True), config
    )


def dormancy_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many months new and returning customers keep ordering before they go dormant, per region."""
    orders, customers = _orders(spark, data_dir), read_table(spark, data_dir, "customers", True)
    first = customers_plans.refreshed_first_orders(orders, read_table(spark, data_dir, "first_orders", True), customers)
    return dormancy_survival(orders, first)


def late_order_restatement_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-region cells whose order counts grew after publication."""
    return customers_plans.late_order_restatement(_orders(spark, data_dir), read_table(spark, data_dir, "customers", True), config)


def reporting_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting month and read windows for every order date taken as a run date."""
    return customers_plans.reporting_calendar(_orders(spark, data_dir).select(F.col("order_date").alias("run_date")))


def next_load_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the order and lead loads resume."""
    return customers_plans.next_load_dates(_orders(spark, data_dir), read_table(spark, data_dir, "leads", True))


def segment_reconciliation_job(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cells where segment-level retention or reactivation counts do not add up to all customers."""
    orders, customers = _orders(spark, data_dir), read_table(spark, data_dir, "customers", True)
    return segment_reconciliation(
        retention_metrics(orders, customers, by_segment=True, config=config),
        reactivation_metrics(orders, customers, by_segment=True, config=config),
    )
