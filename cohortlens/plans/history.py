"""Reading published metric history: the demand report built from it, and what a restatement changes.

History holds one row per segment, family, month, region and measure, so it is
small next to the orders it came from. Everything here works on that table
alone and never goes back to the orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.plans import leads as lead_plans
from cohortlens.plans import report as rp
from cohortlens.plans.publishing import FAMILY_MEASURES, LONG_COLUMNS, SEGMENTS, publish_partitions

HISTORY_PARTITIONS = ["segment", "family"]


def publish_history(rows: DataFrame, families: list[str], path: str) -> None:
    """Replace the whole history of ``families``, all months, by ``rows`` (long form).

    Each segment and family gets one row without a measure, so that a partition
    whose rows have all gone is replaced too; ``published_rows`` leaves it out.
    """
    blank = rows.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, SEGMENTS))).alias("segment"), F.array(*map(F.lit, families)).alias("family"),
    ).withColumn("family", F.explode("family"))
    publish_partitions(rows.unionByName(blank, allowMissingColumns=True), path, HISTORY_PARTITIONS)


def family_from_history(history: DataFrame, family: str) -> DataFrame:
    """One metric family in wide form: segment, month, region and a column per measure."""
    measures = FAMILY_MEASURES[family]
    return history.where(F.col("family") == family).groupBy("segment", "month", "geo_region_id").pivot(
        "measure", list(measures)).agg(F.max("value"))


def history_report(history: DataFrame, segments: tuple[str, ...],
                   config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every reported metric per segment, family, month and region, from published history.

    Identical history rows count once. A region is reported when it has
    reactivation history in the segment; the national row always is. Late-launch
    regions keep only months from their launch on in which they acquired customers.
    """
    keys = ("segment",)
    rows = history.where(F.col("segment").isin(*segments)).distinct()
    acquisition, retention, reactivation = (family_from_history(rows, f) for f in FAMILY_MEASURES)
    leads = lead_plans.lead_totals(
        rows.where(F.col("family") == "leads").withColumnRenamed("value", "leads"), config, keys)
    kpis = {
        "acquisition": rp.acquisition_kpis(rp.acquisition_funnel(acquisition, leads, keys, config), keys, True),
        "retention": rp.retention_kpis(retention, keys, True, config),
        "reactivation": rp.reactivation_kpis(reactivation, keys, True, config),
    }
    parts = [rp.metrics_long(df, family, keys, rp.layout_metrics(family)) for family, df in kpis.items()]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    reported = reactivation.select("segment", "geo_region_id").distinct().withColumn("reported", F.lit(True))
    acquired = acquisition.select("segment", "month", "geo_region_id").distinct().withColumn("acquired", F.lit(True))
    national = F.col("geo_region_id") == config.national_region_id
    return (
        rp.launch_trim(report, config)
        .join(reported, ["segment", "geo_region_id"], "left")
        .join(acquired, ["segment", "month", "geo_region_id"], "left")
        .where(national | F.col("reported"))
        .where(~rp.late_launch(config) | F.col("acquired"))
        .select("segment", "family", "month", "geo_region_id", "metric", "value")
    )


def month_over(at: datetime) -> Column:
    """Whether a row's month was over at a time."""
    return F.add_months("month", 1).cast("timestamp_ntz") <= F.lit(str(at)).cast("timestamp_ntz")


def changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Values that differ between two versions of the history, a missing row counting as NULL.

    Both versions are stacked and grouped by their key, which, unlike a join,
    also pairs rows whose region is NULL.
    """
    key = [c for c in LONG_COLUMNS if c != "value"]
    none = F.lit(None).cast("long")
    both = old.select(*key, F.col("value").alias("old_value"), none.alias("new_value")).unionByName(
        new.select(*key, none.alias("old_value"), F.col("value").alias("new_value")))
    return both.groupBy(*key).agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))
