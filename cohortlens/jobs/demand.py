"""Jobs on users and demand: accounts of the same person, and the orders to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.shared import shared_table
from cohortlens.operators.activity import monthly_activity
from cohortlens.plans import forecast, identity
from cohortlens.sources.tables import ORDER_KEYS, read_table


def customer_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user behind every customer account, so that a second account isn't taken for a new customer."""
    return identity.customer_identity(read_table(spark, data_dir, "customer_phones", True),
                                      read_table(spark, data_dir, "first_orders", True), keep=shared_table)


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to expect per region in the coming month, and what was expected of earlier months."""
    orders = read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS)
    demand = forecast.region_demand(monthly_activity(orders), read_table(spark, data_dir, "customers", True))
    return forecast.demand_forecast(shared_table(demand))
