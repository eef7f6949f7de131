"""Customer feature jobs for a snapshot month.

``month`` defaults to the month after the latest order, so the snapshot covers
the whole order history. Pass a date to take an earlier snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.jobs.shared import shared_table
from cohortlens.plans import features as fp
from cohortlens.plans.feature_series import orders_by_month, snapshot_series
from cohortlens.plans.propensity import TRAINING_MONTHS, model_inputs, order_propensity
from cohortlens.session import job_output
from cohortlens.sources.tables import read_table


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "spot_orders", validate=True)


def default_snapshot_month(orders: DataFrame) -> date:
    """The month after the latest order (one aggregate value read on the driver)."""
    hi = orders.agg(F.max("order_date")).first()[0]
    return _add_months(date(hi.year, hi.month, 1), 1)


def _snapshot(spark, data_dir, month):
    orders = _orders(spark, data_dir)
    m = month if month is not None else default_snapshot_month(orders)
    return orders, fp.snapshot_orders(orders, m), m


def customer_ltv_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Lifetime fare value per customer at the snapshot month."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.customer_ltv(snap, m)


def cluster_profile_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Distinct and most frequent business type, pickup and drop cluster per customer."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.cluster_profile(snap, m)


def vehicle_profile_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Distinct and most used vehicle type per customer."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.vehicle_profile(snap, m)


def ordering_cadence_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Median stored day gap between a customer's orders."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.ordering_cadence(snap, m)


def amount_outstanding_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Ledger balance of each ordering customer before the snapshot month."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.amount_outstanding(snap, read_table(spark, data_dir, "ledger_entries", True), m)


def receivables_aging_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """How old the money is that customers owe at the snapshot month."""
    month = month if month is not None else default_snapshot_month(_orders(spark, data_dir))
    return fp.receivables_aging(read_table(spark, data_dir, "ledger_entries", True), month)


def bad_rated_orders_job(spark: SparkSession, data_dir: str, month=None,
                         config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Poorly rated orders among each customer's last five."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.bad_rated_orders(snap, m, config)


def recent_discount_job(spark: SparkSession, data_dir: str, month=None,
                        config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean discount over each customer's last five orders."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.recent_discount(snap, m, config)


def subscription_status_job(spark: SparkSession, data_dir: str, month=None,
                            config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Memberships taken in the six months before the snapshot month."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.subscription_status(snap, read_table(spark, data_dir, "subscriptions", True), m, config)


def wallet_share_job(spark: SparkSession, data_dir: str, month=None,
                     config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each customer's orders paid from the wallet."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.wallet_share(snap, m, config)


def activity_index_job(spark: SparkSession, data_dir: str, month=None,
                       config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active months per 30-day period of tenure."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.activity_index(snap, read_table(spark, data_dir, "first_orders", True), m, config)


def order_density_job(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Orders per active month."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.order_density(snap, m)


def quality_months_job(spark: SparkSession, data_dir: str, month=None,
                       config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of active months with three or more orders."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.quality_months(snap, m, config)


def order_score_job(spark: SparkSession, data_dir: str, month=None,
                    config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recency-weighted order counts of the last three active months."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.order_score(snap, m, config)


def last_month_sessions_job(spark: SparkSession, data_dir: str, month=None,
                            config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """App sessions in the month before the snapshot month."""
    _, snap, m = _snapshot(spark, data_dir, month)
    return fp.last_month_sessions(snap, read_table(spark, data_dir, "app_sessions", True), m, config)


def impute_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with missing attributes filled from the same customer's other orders."""
    return fp.impute_orders(_orders(spark, data_dir), keep=lambda table: table.persist(StorageLevel.MEMORY_AND_DISK))


def _lookups(spark, data_dir):
    return (
        read_table(spark, data_dir, "first_orders", True),
        read_table(spark, data_dir, "ledger_entries", True),
        read_table(spark, data_dir, "subscriptions", True),
        read_table(spark, data_dir, "app_sessions", True),
    )


def customer_features_job(spark: SparkSession, data_dir: str, month=None, output_path: str | None = None,
                          config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """The wide feature snapshot, written for scoring and returned as read back."""
    orders = _orders(spark, data_dir)
    m = month if month is not None else default_snapshot_month(orders)
    fo, ledger, subs, sessions = _lookups(spark, data_dir)
    snap = shared_table(fp.snapshot_orders(orders.select(*fp.SNAPSHOT_COLUMNS), m))
    feats = fp.customer_features(snap, fo, ledger, subs, sessions, m, config)
    path = output_path or job_output(spark, data_dir, "customer_features")
    feats.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month_start_date").parquet(path)
    written = spark.read.parquet(path)
    return written.where(F.col("month_start_date") == F.lit(str(m)).cast("date"))


def feature_snapshot_series_job(spark: SparkSession, data_dir: str, first_month: date | None = None,
                                last_month: date | None = None, output_path: str | None = None,
                                config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Backfill one feature snapshot per month of a range, each written as its own partition.

    The default range runs from the month after the first order to the month after
    the latest. All snapshots come from one pass over the orders and equal those of
    ``customer_features_job``; a rerun replaces the months of its range.
    """
    orders = orders_by_month(_orders(spark, data_dir).select(*fp.SNAPSHOT_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    last_month = last_month or default_snapshot_month(orders)
    if first_month is None:
        first = orders.agg(F.min("order_date")).first()[0]
        first_month = _add_months(first, 1) if first else last_month
    path = output_path or job_output(spark, data_dir, "feature_snapshots")
    before = orders.where(F.col("order_date") < F.lit(last_month).cast("date"))
    snapshots = snapshot_series(before, *_lookups(spark, data_dir), first_month, last_month, config)
    snapshots.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start_date").parquet(path)
    orders.unpersist()
    lo, hi = (F.lit(m).cast("date") for m in (first_month, last_month))
    return spark.read.parquet(path).where(F.col("month_start_date").between(lo, hi))


def order_propensity_job(spark: SparkSession, data_dir: str, month: date | None = None,
                         output_path: str | None = None, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write and return each customer's chance of an order in ``month``, by default the month after the latest order.

    The model learns from the ``TRAINING_MONTHS`` before it. Only rows dated before
    ``month`` are read.
    """
    orders = _orders(spark, data_dir)
    month = month or default_snapshot_month(orders)
    past = orders_by_month(orders.select(*fp.SNAPSHOT_COLUMNS).where(
        F.col("order_date") < F.lit(month).cast("date"))).persist(StorageLevel.MEMORY_AND_DISK)
    first_orders, *lookups = _lookups(spark, data_dir)
    # A recorded first order in or after the month isn't known yet.
    first_orders = first_orders.where(F.col("first_order_date") < F.lit(month).cast("date"))
    snapshots = snapshot_series(past, first_orders, *lookups, _add_months(month, -TRAINING_MONTHS), month, config)
    # Training reads its rows several times.
    inputs = model_inputs(snapshots, past.groupBy("customer_id", "month").agg(F.count("*").alias("orders"))).persist(
        StorageLevel.MEMORY_AND_DISK)
    scores = order_propensity(inputs, F.lit(month).cast("date"))
    path = output_path or job_output(spark, data_dir, "order_propensity")
    scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start_date").parquet(path)
    inputs.unpersist()
    past.unpersist()
    return spark.read.parquet(path).where(F.col("month_start_date") == F.lit(month).cast("date")).select(*scores.columns)


def _add_months(d: date, n: int) -> date:
    y, mo = divmod(d.year * 12 + d.month - 1 + n, 12)
    return date(y, mo + 1, 1)
