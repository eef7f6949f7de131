"""Ingest jobs: raw tables into clean, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.jobs.leads import lead_facts
from cohortlens.plans import ingest
from cohortlens.plans.customers import refreshed_first_orders
from cohortlens.session import job_output
from cohortlens.sources.tables import ORDER_KEYS, read_table


def order_ingest_job(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Load raw orders into a clean table partitioned by month; bad rows go to quarantine."""
    clean = clean_path or job_output(spark, data_dir, "orders_clean")
    bad = quarantine_path or job_output(spark, data_dir, "orders_quarantine")
    ingest.ingest_orders(read_table(spark, data_dir, "spot_orders"), clean, bad)
    df = spark.read.parquet(clean)
    cols = [c for c in read_table(spark, data_dir, "spot_orders").columns]
    return df.select(*cols)


def lead_ingest_job(spark: SparkSession, data_dir: str, path: str | None = None,
                    config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flatten the CRM lead tables into the eligible-lead fact table, partitioned by month."""
    out = path or job_output(spark, data_dir, "lead_facts")
    ingest.ingest_leads(lead_facts(spark, data_dir, with_regions=True, config=config), out)
    return spark.read.parquet(out)


def first_orders_refresh_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the first-order table with missing customers added and late dates corrected; return it.

    The default output is a new table: the stored one is only read.
    """
    out = path or job_output(spark, data_dir, "refreshed/first_orders.parquet")
    refreshed_first_orders(
        read_table(spark, data_dir, "spot_orders", validate=True, required=ORDER_KEYS),
        read_table(spark, data_dir, "first_orders", validate=True),
        read_table(spark, data_dir, "customers", validate=True),
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
