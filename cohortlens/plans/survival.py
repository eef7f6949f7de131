"""How long customers keep ordering: a survival curve over spells of active months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start


def order_spells(orders: DataFrame) -> DataFrame:
    """(customer_id, begun, length, running): unbroken runs of calendar months with an order.

    ``begun`` is the first month. A spell is running if it reaches the latest month
    with any order. Spells of the earliest month are left out, as they may have begun before it.
    """
    months = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    edges = orders.select(F.min(month_start("order_date")).alias("first"), F.max(month_start("order_date")).alias("last"))
    first, last = (edges.select(name).scalar() for name in ("first", "last"))
    number = F.year("month") * 12 + F.month("month")
    each = Window.partitionBy("customer_id").orderBy("month")
    return (
        months.withColumn("island", number - F.row_number().over(each))  # constant within a spell
        .groupBy("customer_id", "island")
        .agg(F.min("month").alias("begun"), F.count("*").cast("int").alias("length"), F.max("month").alias("ended"))
        .where(F.col("begun") > first)
        .select("customer_id", "begun", "length", (F.col("ended") == last).alias("running"))
    )


def dormancy_survival(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Per region, kind of start and age in months: spells at risk, those that ended, and the share that lasts longer.

    This is the Kaplan-Meier estimate. Customers who still order count as at risk in
    every month they have passed, and in none for which the next isn't known yet.
    ``first_orders`` tells the region and whether a spell is a customer's first;
    regions that are NULL are left out.
    """
    spells = order_spells(orders).join(first_orders.select("customer_id", "geo_region_id", "first_order_date"), "customer_id")
    is_new = F.coalesce(month_start("first_order_date") == F.col("begun"), F.lit(False))
    counts = spells.where(F.col("geo_region_id").isNotNull()).groupBy(
        "geo_region_id", F.when(is_new, "new").otherwise("returned").alias("start"), "length", "running",
    ).agg(F.count("*").alias("spells"))
    # So many rows at most as there are regions and pairs of months; no longer any customers.
    at_risk = counts.withColumn("passed", F.col("length") - F.col("running").cast("int")).where(F.col("passed") > 0)
    ages = at_risk.select("*", F.explode(F.sequence(F.lit(1), F.col("passed"))).alias("age")).groupBy(
        "geo_region_id", "start", "age").agg(
        F.sum("spells").alias("at_risk"),
        F.coalesce(F.sum(F.when((F.col("age") == F.col("length")) & ~F.col("running"), F.col("spells"))),
                   F.lit(0)).alias("went_dormant"))
    so_far = Window.partitionBy("geo_region_id", "start").orderBy("age")
    return ages.withColumn("survival", F.product(1 - F.col("went_dormant") / F.col("at_risk")).over(so_far))
