"""Which customer accounts belong to the same user, by the phone numbers they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.components import merged_nodes


def customer_identity(phones: DataFrame, first_orders: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per account with its user: accounts connected by shared numbers, directly or through others.

    ``user_id`` is the user's lowest account. ``new_user`` marks the account with the
    user's earliest first order, the only one that acquisition should count. A number
    that very many accounts give costs one link for each of them, not one for each pair.
    """
    dates = first_orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.min("first_order_date").alias("first_order_date"))
    numbers = phones.where("customer_id IS NOT NULL AND number <> ''").select("customer_id", "number").distinct()
    lowest = numbers.groupBy("number").agg(F.min("customer_id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    groups = merged_nodes(numbers.join(lowest, "number").select("customer_id", "lowest"), keep)

    accounts = phones.where("customer_id IS NOT NULL").select("customer_id").union(dates.select("customer_id")).distinct()
    named = accounts.join(dates, "customer_id", "left").join(
        groups.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).withColumn("group", F.coalesce("group", "customer_id"))
    first = F.when(F.col("first_order_date").isNotNull(), F.struct("first_order_date", "customer_id"))
    users = named.groupBy("group").agg(
        F.min("customer_id").alias("user_id"), F.count("*").alias("accounts"), F.min(first).alias("first"))
    return named.join(users, "group").select(
        "customer_id", "user_id", "accounts", F.col("first.first_order_date").alias("user_first_order_date"),
        F.coalesce(F.col("first.customer_id") == F.col("customer_id"), F.lit(False)).alias("new_user"))
