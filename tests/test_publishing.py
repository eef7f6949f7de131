"""Publishing, ingest and export round trips in fresh folders."""

import csv
import glob
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from cohortlens.jobs import ingest, lifecycle, publishing
from cohortlens.plans import publishing as pub
from cohortlens.plans.publishing import history_dedup_read


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_monthly_run_rerun_replaces_and_matches_families(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "history")
    first = publishing.monthly_metric_run_job(spark, sf001, run_date=date(2022, 8, 3), history_root=root)
    first_rows = sorted(map(tuple, first.collect()), key=repr)
    again = publishing.monthly_metric_run_job(spark, sf001, run_date=date(2022, 8, 20), history_root=root)
    assert sorted(map(tuple, again.collect()), key=repr) == first_rows
    ret = lifecycle.retention_by_segment_job(spark, sf001).where(F.col("month") == F.lit("2022-07-01").cast("date"))
    published = again.where(F.col("family") == "retention")
    assert published.where("measure = 'customers_retained'").count() == ret.count()
    stored = spark.read.parquet(os.path.join(root, "retention"))
    assert stored.count() == published.count()


def test_backfill_equals_single_months_and_resumes(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "backfill")
    full = publishing.metric_backfill_job(spark, sf001, date(2022, 5, 1), date(2022, 7, 1), output_path=path,
                                          months_per_commit=2)
    single = publishing.monthly_metric_run_job(spark, sf001, run_date=date(2022, 7, 1),
                                               history_root=os.path.join(scratch_dir, "h"))
    _same(full.where(F.col("month") == F.lit("2022-06-01").cast("date")), single)
    # A run that stopped after two of the three months is completed without redoing them.
    runs = os.path.join(path, "_runs")
    stopped = spark.createDataFrame([(9, date(2022, 5, 1), date(2022, 7, 1), date(2022, m, 1)) for m in (5, 6)],
                                    publishing.RUN_COLUMNS)
    stopped.write.mode("append").parquet(runs)

    def files(month):
        return sorted(glob.glob(os.path.join(path, "segment=*", "family=*", f"month=2022-{month}-01", "*.parquet")))

    before = {m: files(m) for m in ("05", "06", "07")}
    again = publishing.metric_backfill_job(spark, sf001, date(2022, 5, 1), date(2022, 7, 1), output_path=path)
    assert [files(m) == before[m] for m in before] == [True, True, False]
    _same(single, again.where(F.col("month") == F.lit("2022-06-01").cast("date")))


def test_months_are_replaced_even_where_no_rows_are_left(spark, scratch_dir):
    path, may = os.path.join(scratch_dir, "h"), date(2022, 5, 1)
    row = "segment string, family string, month date, geo_region_id int, measure string, value long"

    def publish(rows):
        df = pub.with_empty_partitions(spark.createDataFrame(rows, row), ["leads"], [may])
        pub.publish_partitions(df, path, ["segment", "family", "month"])
        return sorted(tuple(r) for r in pub.published_rows(spark, path).collect())

    business, personal = ("business", "leads", may, 1, "paid", 3), ("personal", "leads", may, 1, "paid", 2)
    assert publish([business, personal]) == [business, personal]
    assert publish([personal]) == [personal]
    assert publish([]) == []


def test_stamped_append_keeps_earlier_loads(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "acq")
    a = publishing.stamped_metric_append_job(spark, sf001, date(2022, 7, 1), datetime(2022, 8, 5, 1), path)
    b = publishing.stamped_metric_append_job(spark, sf001, date(2022, 7, 1), datetime(2022, 9, 5, 1), path)
    assert a.select("created_at").distinct().count() == 1
    assert spark.read.parquet(path).count() == a.count() + b.count()
    june = publishing.stamped_metric_append_job(spark, sf001, date(2022, 6, 1), datetime(2022, 9, 5, 1), path)
    assert [r[0] for r in june.select("month").distinct().collect()] == [date(2022, 6, 1)]


def test_csv_export_has_header_and_empty_nulls(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "csv")
    rows = publishing.metrics_csv_export_job(spark, sf001, date(2022, 7, 1), out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == rows.columns
    assert len(lines) - 1 == rows.count()
    assert all(line[0].startswith("2022-07-01") for line in lines[1:])
    n_null = rows.where(F.col("orders_greater_than_2").isNull()).count()
    assert sum(1 for line in lines[1:] if line[rows.columns.index("orders_greater_than_2")] == "") == n_null


def test_history_read_collapses_identical_rows(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "hist")
    ret = lifecycle.retention_by_segment_job(spark, sf001)
    ret.write.parquet(path)
    ret.where("segment = 'all'").write.mode("append").parquet(path)
    got = history_dedup_read(spark, path, segment="all")
    _same(got, ret.where("segment = 'all'").drop("segment"))


def test_order_ingest_quarantines_bad_rows(spark, sf001, scratch_dir):
    clean = ingest.order_ingest_job(spark, sf001, os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "q"))
    n = clean.count()
    assert n == clean.select("order_id").distinct().count()
    bad = spark.read.parquet(os.path.join(scratch_dir, "q"))
    raw = spark.read.parquet(os.path.join(sf001, "spot_orders.parquet"))
    assert n + bad.select("order_id").distinct().count() >= raw.select("order_id").distinct().count()
    assert bad.where(F.col("failed_check").isNull()).count() == 0
    again = ingest.order_ingest_job(spark, sf001, os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "q"))
    assert again.count() == n
