"""Jobs over published history: the report built from it, and its restatement after late orders."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.jobs.publishing import latest_month, long_families, segmented_families
from cohortlens.jobs.report import REPORT_SEGMENTS
from cohortlens.jobs.shared import family_tables
from cohortlens.plans import history as hp
from cohortlens.plans.publishing import FAMILY_MEASURES, family_long, published_rows
from cohortlens.session import job_output
from cohortlens.sources.tables import ORDER_KEYS, read_table


def history_report_job(spark: SparkSession, data_dir: str, history_path: str | None = None,
                       config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish every month of the metric families, then build the report from that history alone."""
    path = history_path or job_output(spark, data_dir, "report_history")
    long = long_families(segmented_families(spark, data_dir, config))
    hp.publish_history(reduce(DataFrame.unionByName, long.values()), list(long), path)
    return hp.history_report(published_rows(spark, path), REPORT_SEGMENTS, config)


def _history_at(spark, data_dir, orders, loaded_before, published_at, config) -> DataFrame:
    """Metrics of the published months, from the orders loaded before a time."""
    known = orders if loaded_before is None else orders.where(
        F.col("loaded_at") < F.lit(str(loaded_before)).cast("timestamp_ntz"))
    fam = family_tables(spark, data_dir, by_segment=True, config=config, orders=known)
    rows = reduce(DataFrame.unionByName, [family_long(getattr(fam, f), f) for f in FAMILY_MEASURES])
    return rows.where(hp.month_over(published_at))


def history_restatement_job(spark: SparkSession, data_dir: str, published_at: datetime | None = None,
                            restated_at: datetime | None = None, history_path: str | None = None,
                            config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring published history up to date with late orders; return every value that changed.

    ``published_at`` defaults to the publishing day in the latest order month; with
    no ``restated_at`` every loaded order counts. ``history_path`` names history that
    ``history_report_job`` published; without it, the history as of ``published_at``
    is published first. Months not over at ``published_at`` stay as they are.
    """
    orders = read_table(spark, data_dir, "spot_orders", validate=True, required=(*ORDER_KEYS, "loaded_at"))
    if published_at is None:
        month = latest_month(orders)
        published_at = datetime(month.year, month.month, config.publish_day_of_next_month)
    families = list(FAMILY_MEASURES)
    path = history_path
    if path is None:
        path = job_output(spark, data_dir, "restated_history")
        hp.publish_history(_history_at(spark, data_dir, orders, published_at, published_at, config), families, path)
    old = published_rows(spark, path).where(F.col("family").isin(families))
    over = hp.month_over(published_at)
    # The new history is complete on disk before the old one is replaced.
    new = _written(_history_at(spark, data_dir, orders, restated_at, published_at, config).unionByName(
        old.where(~over)), job_output(spark, data_dir, "new_history"))
    changes = _written(hp.changed_values(old.where(over), new.where(over)),
                       job_output(spark, data_dir, "history_changes"))
    hp.publish_history(new, families, path)
    return changes


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
