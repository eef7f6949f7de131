"""Keeping monthly eligible-lead counts current as CRM leads arrive.

The lead table is the stream; details, phones and attributions are joined as
static tables (phones and attributions pre-counted per detail and per lead and
channel, as in the batch plan). A streaming aggregation per (month, region name,
channel) keeps the joined-row count, and changed cells are upserted through the
idempotent batch log; the checkpoint makes a restart resume from the last
committed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.plans.leads import eligible_lead_facts, resolve_region_names
from cohortlens.streaming.sources import table_stream
from cohortlens.streaming.upsert_log import batch_writer, latest_values

LEAD_KEYS = ["month", "region_name", "attribution"]


def lead_stream(spark: SparkSession, leads_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, "leads", leads_path, max_files_per_trigger)


def lead_count_updates(leads: DataFrame, details: DataFrame, phones: DataFrame, attributions: DataFrame,
                       config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    facts = eligible_lead_facts(leads, details, phones, attributions, None, config)
    return facts.groupBy(*LEAD_KEYS).agg(F.sum("joined_rows").alias("leads"))


def run_lead_stream(spark: SparkSession, leads_path: str, details: DataFrame, phones: DataFrame,
                    attributions: DataFrame, log_path: str, checkpoint_path: str,
                    max_files_per_trigger: int | None = None, config: LifecycleConfig = DEFAULT_CONFIG):
    updates = lead_count_updates(lead_stream(spark, leads_path, max_files_per_trigger), details, phones,
                                 attributions, config)
    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(batch_writer(log_path))
        .trigger(availableNow=True)
        .start()
    )


def current_lead_counts(spark: SparkSession, log_path: str, regions: DataFrame) -> DataFrame:
    counts = latest_values(spark, log_path, LEAD_KEYS, ["leads"],
                           "month DATE, region_name STRING, attribution STRING, leads BIGINT")
    return resolve_region_names(counts, regions).select(
        "month", "region_name", "geo_region_id", "attribution", F.col("leads").cast("long").alias("leads")
    )
