"""Publishing jobs: the monthly run, backfills, CSV export and stamped appends.

Every job computes from the full order history (no lower bound on the months it
reads), so the rows of a month never depend on which run produced them.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG, LifecycleConfig
from cohortlens.jobs.leads import lead_facts
from cohortlens.plans import leads as lead_plans
from cohortlens.plans import publishing as pub
from cohortlens.plans.lifecycle import acquisition_metrics, retention_metrics
from cohortlens.jobs.shared import family_tables
from cohortlens.session import job_output
from cohortlens.sources.tables import ORDER_KEYS, read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name, validate=True, required=ORDER_KEYS if name == "spot_orders" else None)


def _add_months(d: date, n: int) -> date:
    y, mo = divmod(d.year * 12 + d.month - 1 + n, 12)
    return date(y, mo + 1, 1)


def latest_month(orders: DataFrame) -> date:
    """First day of the latest order month (one aggregate value read on the driver)."""
    hi = orders.agg(F.max("order_date")).first()[0]
    return date(hi.year, hi.month, 1)


def segmented_families(spark: SparkSession, data_dir: str, config: LifecycleConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The four metric families split by segment, over the whole history."""
    fam = family_tables(spark, data_dir, by_segment=True, config=config)
    regions = _t(spark, data_dir, "geo_regions")
    return {
        "acquisition": fam.acquisition,
        "retention": fam.retention,
        "reactivation": fam.reactivation,
        "leads": lead_plans.leads_by_segment(lead_facts(spark, data_dir, config=config), regions),
    }


def long_families(families: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four families in the long form that history stores."""
    return {
        "acquisition": pub.family_long(families["acquisition"], "acquisition"),
        "retention": pub.family_long(families["retention"], "retention"),
        "reactivation": pub.family_long(families["reactivation"], "reactivation"),
        "leads": pub.leads_long(families["leads"]),
    }


def monthly_metric_run_job(spark: SparkSession, data_dir: str, run_date: date | None = None,
                           history_root: str | None = None, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Compute the closed month before ``run_date`` for every family and segment and publish it.

    Each family goes to ``<history_root>/<family>`` partitioned by segment and
    month; a rerun replaces that month's partitions. Returns the published rows
    as read back from history, in long form. The default run date is the day
    after the latest order, i.e. the month of the latest order is published.
    """
    orders = _t(spark, data_dir, "spot_orders")
    month = _add_months(run_date.replace(day=1), -1) if run_date else latest_month(orders)
    root = history_root or job_output(spark, data_dir, "history")
    long = long_families(segmented_families(spark, data_dir, config))
    pub.publish_month(long, root, month)
    m = F.lit(month).cast("date")
    frames = [pub.published_rows(spark, f"{root}/{fam}").where(F.col("month") == m) for fam in long]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*pub.LONG_COLUMNS)


def metric_backfill_job(spark: SparkSession, data_dir: str, first_month: date | None = None,
                        last_month: date | None = None, output_path: str | None = None,
                        months_per_commit: int = 12, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recompute and publish every month of ``[first_month, last_month]`` (default: all order months).

    Months are committed in chunks of ``months_per_commit``, each chunk one
    partitioned overwrite of ``segment/family/month`` partitions followed by an
    entry in the table ``_runs``. A run that was stopped is resumed by the next
    one for the same range, without redoing finished months. After a complete run,
    the next one publishes every month anew, from the orders as they are then.
    """
    orders = _t(spark, data_dir, "spot_orders")
    if first_month is None or last_month is None:
        b = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).first()
        first_month = first_month or date(b.lo.year, b.lo.month, 1)
        last_month = last_month or date(b.hi.year, b.hi.month, 1)
    path = output_path or job_output(spark, data_dir, "backfill")
    run, done = _open_run(spark, f"{path}/_runs", first_month, last_month)
    months = []
    m = first_month
    while m <= last_month:
        if m not in done:
            months.append(m)
        m = _add_months(m, 1)
    long = long_families(segmented_families(spark, data_dir, config)) if months else {}
    for i in range(0, len(months), months_per_commit):
        chunk = months[i:i + months_per_commit]
        wanted = F.col("month").isin(*[F.lit(c).cast("date") for c in chunk])
        part = reduce(DataFrame.unionByName, [df.where(wanted) for df in long.values()])
        pub.publish_partitions(pub.with_empty_partitions(part, list(long), chunk), path, ["segment", "family", "month"])
        spark.createDataFrame([(run, first_month, last_month, c) for c in chunk], RUN_COLUMNS).write.mode(
            "append").parquet(f"{path}/_runs")
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    return pub.published_rows(spark, path).where(F.col("month").between(lo, hi))


RUN_COLUMNS = "run long, first_month date, last_month date, month date"


def _open_run(spark: SparkSession, path: str, first_month: date, last_month: date) -> tuple[int, set[date]]:
    """The number of the run to go on with, and the months it has finished; a new run has none."""
    try:
        rows = spark.read.schema(RUN_COLUMNS).parquet(path).collect()
    except AnalysisException:  # nothing written yet
        return 1, set()
    latest = max(r.run for r in rows)
    own = {r.month for r in rows if (r.run, r.first_month, r.last_month) == (latest, first_month, last_month)}
    return (latest, own) if own and last_month not in own else (latest + 1, set())


def metrics_csv_export_job(spark: SparkSession, data_dir: str, month: date | None = None,
                           output_path: str | None = None, config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write one month of retention metrics as a single CSV file with a header; return its rows."""
    orders = _t(spark, data_dir, "spot_orders")
    month = month or latest_month(orders)
    rows = retention_metrics(orders, _t(spark, data_dir, "customers"), config=config).where(
        F.col("month") == F.lit(month).cast("date")
    )
    path = output_path or job_output(spark, data_dir, f"retention_csv/{month.isoformat()}")
    pub.export_csv(rows, path)
    return spark.read.schema(rows.schema).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def stamped_metric_append_job(spark: SparkSession, data_dir: str, month: date | None = None,
                              stamp: datetime | None = None, output_path: str | None = None,
                              config: LifecycleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append a month of acquisition metrics with one load stamp; return this load's rows."""
    orders = _t(spark, data_dir, "spot_orders")
    month = month or latest_month(orders)
    stamp = stamp or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = acquisition_metrics(orders, _t(spark, data_dir, "first_orders"), config=config).where(
        F.col("month") == F.lit(month).cast("date")
    ).select("month", "geo_region_id", "customers", "orders", "customers_m_1", "customers_m_2")
    path = output_path or job_output(spark, data_dir, "acquisition_history")
    pub.stamped_append(rows, path, stamp)
    return spark.read.parquet(path).where(
        (F.col("created_at") == F.lit(stamp).cast("timestamp")) & (F.col("month") == F.lit(month).cast("date")))
