"""Streaming jobs: drain the source as a stream into an upsert log, then read the current table.

The jobs use ``trigger(availableNow=True)``: they process everything that has
arrived since the last committed offset and stop, which is how a scheduled
incremental job runs. The upsert log and the stream checkpoint live side by
side under one folder, so the batch ids in the log always belong to the
checkpoint that produced them. Run continuously instead by starting the query from
:mod:`cohortlens.streaming` with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.session import job_output
from cohortlens.sources.schemas import schema_of
from cohortlens.sources.tables import read_table, table_path
from cohortlens.streaming.activity_stream import current_activity, run_activity_stream
from cohortlens.streaming.alert_stream import current_alerts, run_alert_stream
from cohortlens.streaming.lead_stream import current_lead_counts, run_lead_stream


def streaming_customer_activity_job(spark: SparkSession, data_dir: str, orders_path: str | None = None,
                                    log_path: str | None = None, checkpoint_path: str | None = None,
                                    max_files_per_trigger: int | None = None,
                                    config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer-month activity kept current from the order stream."""
    src = orders_path or table_path(data_dir, "spot_orders")
    base = job_output(spark, src, "activity_stream")
    log, ckpt = log_path or f"{base}/log", checkpoint_path or f"{base}/_checkpoint"
    run_activity_stream(spark, src, log, ckpt, max_files_per_trigger).awaitTermination()
    return current_activity(spark, log, read_table(spark, data_dir, "customers", True), config)


def streaming_lead_counts_job(spark: SparkSession, data_dir: str, leads_path: str | None = None,
                              log_path: str | None = None, checkpoint_path: str | None = None,
                              max_files_per_trigger: int | None = None,
                              config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly eligible-lead counts per region name and channel kept current from the lead stream."""
    src = leads_path or table_path(data_dir, "leads")
    base = job_output(spark, src, "lead_count_stream")
    log, ckpt = log_path or f"{base}/log", checkpoint_path or f"{base}/_checkpoint"
    t = {n: read_table(spark, data_dir, n, True) for n in ("lead_details", "lead_phones", "lead_attributions")}
    run_lead_stream(spark, src, t["lead_details"], t["lead_phones"], t["lead_attributions"], log, ckpt,
                    max_files_per_trigger, config).awaitTermination()
    return current_lead_counts(spark, log, read_table(spark, data_dir, "geo_regions", True))


def live_dormancy_alerts_job(spark: SparkSession, data_dir: str, orders_path: str | None = None,
                             log_path: str | None = None, checkpoint_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for customers who go dormant or return, kept current from the order stream."""
    src = orders_path or table_path(data_dir, "spot_orders")
    base = job_output(spark, src, "dormancy_alert_stream")
    log, ckpt = log_path or f"{base}/log", checkpoint_path or f"{base}/_checkpoint"
    run_alert_stream(spark, src, log, ckpt, max_files_per_trigger).awaitTermination()
    latest = spark.read.schema(schema_of("spot_orders")).parquet(src).select(F.max(F.trunc("order_date", "month"))).first()[0]
    return current_alerts(spark, log, latest)
