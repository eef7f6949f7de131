"""Keeping customer-month activity current from the order stream.

Orders are read as a file stream in load order. Repeated rows are removed by their
``order_id``, however late a copy arrives. A streaming aggregation per (customer, order month) then
keeps the order count and first/last order date; a late order simply updates the
state of its own (older) month. Changed customer-months are upserted through the
idempotent log in :mod:`cohortlens.streaming.upsert_log`, and the checkpoint lets
a stopped query resume from its last committed offsets without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import month_start
from cohortlens.operators.activity import attach_customer
from cohortlens.streaming.sources import table_stream
from cohortlens.streaming.upsert_log import batch_writer, latest_values

ACTIVITY_KEYS = ["customer_id", "month"]
ACTIVITY_VALUES = ["orders", "first_order_date", "last_order_date"]


def order_stream(spark: SparkSession, orders_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, "spot_orders", orders_path, max_files_per_trigger)


def activity_updates(orders: DataFrame) -> DataFrame:
    """Streaming (customer, month) aggregate over de-duplicated orders.

    There is no watermark: an order counts whenever it arrives. The state holds an
    entry for each order id and customer-month, so run long streams with Spark's
    RocksDB state store, which keeps it on disk.
    """
    return (
        orders.dropDuplicates(["order_id"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def run_activity_stream(spark: SparkSession, orders_path: str, log_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the activity stream; with ``available_now`` it drains the input and stops."""
    query = (
        activity_updates(order_stream(spark, orders_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(log_path))
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def current_activity(spark: SparkSession, log_path: str, customers: DataFrame,
                     config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """The activity table as of the last committed batch, with region and segment attached."""
    act = latest_values(spark, log_path, ACTIVITY_KEYS, ACTIVITY_VALUES,
                        "customer_id BIGINT, month DATE, orders BIGINT, first_order_date DATE, last_order_date DATE")
    return attach_customer(act, customers, config).select(
        "customer_id", "month", F.col("orders").cast("long").alias("orders"), "first_order_date",
        "last_order_date", "geo_region_id", "segment",
    )
