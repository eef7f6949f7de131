"""Customer-month activity: the one table every lifecycle metric is computed from.

Plan shape (per the physical plan):

1. ``(customer_id, month, order_id)`` aggregate - removes repeated order rows.
   Partial aggregation runs map-side, so copies collapse before the shuffle.
2. ``(customer_id, month)`` aggregate - order count and first/last order date.
   Again map-side combined, so even an account holding a third of all orders
   sends at most one row per month per map task into the exchange.
3. One window per customer ordered by month supplies the previous three and the
   next two active months. A customer has at most one row per calendar month, so
   a window partition is bounded by the length of history, never by order volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.functions.dates import month_index, month_start
from cohortlens.functions.labels import segment_label
from cohortlens.operators.relational import one_row_per_key


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (rows sharing an order_id are exact copies)."""
    return one_row_per_key(orders, ["order_id"])


def order_months(orders: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, month, order_id, order_date)`` with copies collapsed."""
    return (
        orders.select("customer_id", "order_id", "order_date", month_start("order_date").alias("month"))
        .groupBy("customer_id", "month", "order_id")
        .agg(F.min("order_date").alias("order_date"))
    )


def monthly_activity(orders: DataFrame) -> DataFrame:
    """``(customer_id, month, orders, first_order_date, last_order_date)``; orders counts distinct order_id."""
    return (
        order_months(orders)
        .groupBy("customer_id", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_dimension(customers: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(customer_id, geo_region_id, segment)`` from the customer master."""
    return customers.select(
        F.col("id").alias("customer_id"),
        F.col("geo_region_id"),
        segment_label(F.col("frequency"), config).alias("segment"),
    )


def attach_customer(activity: DataFrame, customers: DataFrame, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left-join region and segment; a customer missing from the master gets NULL region, 'others'."""
    dim = customer_dimension(customers, config)
    return (
        activity.join(dim, "customer_id", "left")
        .withColumn("segment", F.coalesce(F.col("segment"), F.lit("others")))
    )


def customer_month_activity(orders: DataFrame, customers: DataFrame,
                            config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer and active month with order count, region and segment."""
    return attach_customer(monthly_activity(orders), customers, config).select(
        "customer_id", "month", "orders", "first_order_date", "last_order_date", "geo_region_id", "segment"
    )


def with_neighbours(activity: DataFrame) -> DataFrame:
    """Add ``mi`` (month index) and the neighbouring active months of the same customer.

    ``prev1_mi``..``prev3_mi`` are the indexes of the previous three active months,
    ``next1_mi``/``next2_mi`` of the next two (``next1_orders``/``next2_orders``
    their order counts), ``prev_month`` the previous active
    month as a date. All come from one window specification, so Spark computes
    them in a single Window operator.
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    mi = month_index("month")
    return activity.withColumn("mi", mi).withColumns(
        {
            "prev_month": F.lag("month", 1).over(w),
            "prev1_mi": F.lag("mi", 1).over(w),
            "prev2_mi": F.lag("mi", 2).over(w),
            "prev3_mi": F.lag("mi", 3).over(w),
            "next1_mi": F.lead("mi", 1).over(w),
            "next2_mi": F.lead("mi", 2).over(w),
            "next1_orders": F.lead("orders", 1).over(w),
            "next2_orders": F.lead("orders", 2).over(w),
        }
    )


def latest_order_month(orders: DataFrame):
    """Scalar subquery column: the first day of the latest order month.

    Reads only ``order_date``; Spark evaluates it once as an uncorrelated subquery.
    """
    return orders.select(F.max(month_start("order_date"))).scalar()
