"""Each region's orders in the coming month, from its recent level and the trend of all regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months that the level of a region and the common trend are taken from.
TREND_MONTHS = 6
FIRST_FORECAST_AFTER_MONTHS = 12


def region_demand(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """(geo_region_id, month, orders) from the orders by customer and month; customers without a region are left out."""
    regions = customers.where("geo_region_id IS NOT NULL").groupBy(F.col("id").alias("customer_id")).agg(
        F.min("geo_region_id").alias("geo_region_id"))
    return activity.join(regions, "customer_id").groupBy("geo_region_id", "month").agg(F.sum("orders").alias("orders"))


def demand_forecast(demand: DataFrame) -> DataFrame:
    """Forecast and actual orders per month and region, up to the month after the latest order.

    A region's mean over the last months is carried along a straight line through
    the totals of those months: single regions are too noisy for a trend of their
    own. Windows end before the month they forecast, so past rows show what the
    method would have said then.
    """
    first, last = (demand.select(end("month")).scalar() for end in (F.min, F.max))
    months = demand.groupBy("geo_region_id").agg(F.min("month").alias("opened")).select("geo_region_id", "opened", F.explode(
        F.sequence("opened", F.add_months(last, 1).cast("date"), F.expr("interval 1 month"))).alias("month"))
    filled = months.join(demand, ["geo_region_id", "month"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))

    recent = Window.orderBy("month").rowsBetween(-TREND_MONTHS, -1)  # one row per calendar month
    at = F.months_between("month", F.lit("2000-01-01"))
    totals = filled.groupBy("month").agg(F.sum("orders").cast("double").alias("total")).withColumn("at", at)
    level = F.avg("total").over(recent)
    expected = level + F.coalesce(F.regr_slope("total", "at").over(recent), F.lit(0.0)) * (F.col("at") - F.avg("at").over(recent))
    growth = totals.select("month", (F.greatest(expected, F.lit(0.0)) / F.nullif(level, F.lit(0.0))).alias("growth"))

    own = Window.partitionBy("geo_region_id").orderBy("month").rowsBetween(-TREND_MONTHS, -1)
    return filled.withColumn("level", F.avg("orders").over(own)).join(growth, "month").where(
        (F.col("month") > F.col("opened")) & (F.col("month") >= F.add_months(first, FIRST_FORECAST_AFTER_MONTHS))
    ).select(
        "month", "geo_region_id", F.coalesce(F.col("level") * F.col("growth"), F.lit(0.0)).alias("forecast_orders"),
        F.when(F.col("month") <= last, F.col("orders")).cast("long").alias("actual_orders"))
