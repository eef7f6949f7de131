"""Publishing metric months to history tables.

History tables are Parquet datasets partitioned by ``segment`` and ``month``
(and ``family`` for the combined backfill). Writes use dynamic partition
overwrite, so publishing a month again replaces exactly that month's partitions
and never duplicates rows; a run that stopped midway is completed by running it
again. All paths are arguments - the caller decides where history lives.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.lifecycle import ACQUISITION_COLUMNS, REACTIVATION_COLUMNS, RETENTION_COLUMNS

FAMILY_MEASURES = {
    "acquisition": ACQUISITION_COLUMNS,
    "retention": RETENTION_COLUMNS,
    "reactivation": REACTIVATION_COLUMNS,
}

SEGMENTS = ("all", "business", "personal", "others")
LONG_COLUMNS = ["segment", "family", "month", "geo_region_id", "measure", "value"]


def family_long(df: DataFrame, family: str) -> DataFrame:
    """Wide segmented metric table -> (segment, family, month, geo_region_id, measure, value)."""
    measures = FAMILY_MEASURES[family]
    return (
        df.select("segment", "month", "geo_region_id", *[F.col(m).cast("long") for m in measures])
        .unpivot(["segment", "month", "geo_region_id"], list(measures), "measure", "value")
        .withColumn("family", F.lit(family))
        .select(*LONG_COLUMNS)
    )


def leads_long(leads_by_segment: DataFrame) -> DataFrame:
    """Leads per segment, month, region id and channel; names resolving to no region pool under NULL."""
    return (
        leads_by_segment.groupBy("segment", "month", "geo_region_id", F.col("attribution").alias("measure"))
        .agg(F.sum("leads").cast("long").alias("value"))
        .withColumn("family", F.lit("leads"))
        .select(*LONG_COLUMNS)
    )


def metrics_long(acquisition: DataFrame, retention: DataFrame, reactivation: DataFrame,
                 leads_by_segment: DataFrame) -> DataFrame:
    return (
        family_long(acquisition, "acquisition")
        .unionByName(family_long(retention, "retention"))
        .unionByName(family_long(reactivation, "reactivation"))
        .unionByName(leads_long(leads_by_segment))
    )


def publish_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.repartition(*partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def with_empty_partitions(df: DataFrame, families: Sequence[str], months: Sequence[date]) -> DataFrame:
    """Add a row without measure for each segment, family and month that has no rows.

    Publishing then replaces every partition of these months, also those whose
    rows have all gone; ``published_rows`` leaves the added rows out.
    """
    spark = df.sparkSession
    every = spark.range(1).select(
        F.explode(F.array(*map(F.lit, SEGMENTS))).alias("segment"),
        F.array(*map(F.lit, families)).alias("family"),
        F.array(*[F.lit(m).cast("date") for m in months]).alias("month"),
    ).withColumn("family", F.explode("family")).withColumn("month", F.explode("month"))
    keys = ["segment", "family", "month"]
    missing = every.join(df.select(*keys).distinct(), keys, "left_anti")
    return df.unionByName(missing, allowMissingColumns=True)


def published_rows(spark: SparkSession, path: str) -> DataFrame:
    """Published metrics in long form."""
    return spark.read.parquet(path).where(F.col("measure").isNotNull()).select(*LONG_COLUMNS)


def publish_month(families: dict[str, DataFrame], history_root: str, month: date) -> None:
    """Write month ``month`` of each family to ``<history_root>/<family>`` partitioned by segment and month."""
    m = F.lit(month).cast("date")
    for family, df in families.items():
        rows = with_empty_partitions(df.where(F.col("month") == m), [family], [month])
        publish_partitions(rows, f"{history_root}/{family}", ["segment", "month"])


def history_dedup_read(spark: SparkSession, path: str, segment: str | None = None,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Read a history table, collapsing identical rows left by reruns; partition pruning on segment."""
    df = spark.read.parquet(path)
    if segment is not None:
        df = df.where(F.col("segment") == segment).drop("segment")
    if columns:
        df = df.select(*columns)
    return df.distinct()


def stamped_append(df: DataFrame, path: str, stamp: datetime) -> DataFrame:
    """Append ``df`` with one ``created_at`` value for the whole load; earlier loads are kept."""
    out = df.withColumn("created_at", F.lit(stamp).cast("timestamp"))
    out.write.mode("append").parquet(path)
    return out


def append_table(df: DataFrame, path: str) -> None:
    """Plain append, no stamp: for sinks whose rows already carry their own keys."""
    df.write.mode("append").parquet(path)


def stamped_append_tables(tables: dict[str, DataFrame], root: str, stamp: datetime) -> None:
    """Append several tables (name -> frame) under ``root``, all with the same load stamp."""
    for name, df in tables.items():
        stamped_append(df, f"{root}/{name}", stamp)


def export_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header, ISO dates and NULL as an empty field.

    Meant for a report-sized frame (one month of metrics): it is moved to a
    single task so that one file comes out.
    """
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def overwrite_stamped(df: DataFrame, path: str, stamp: datetime | None = None) -> None:
    """Replace a table, stamping every row with the load time."""
    stamp_col = F.lit(stamp).cast("timestamp") if stamp else F.current_timestamp()
    df.withColumn("created_at", stamp_col).write.mode("overwrite").parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict[str, str] | None = None) -> None:
    """Append (or overwrite) a table over JDBC in batched multi-row inserts."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()
