"""Segment splits against the reference statements run on each segment's own customers, and
tolerance / round-trip checks for the queries that have no exact statement."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlens.jobs import features, ingest, leads, lifecycle, report, tiers
from cohortlens.plans.reference_sql import load
from oracle import _norm, rows_of

SEGMENT_FILTERS = {
    "business": "frequency = 4",
    "personal": "frequency = 5",
    "others": "frequency IS NULL OR frequency NOT IN (4, 5)",
}


def _duck_rows(data_dir, sql, segment_filter):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")

    def p(table):
        return os.path.join(data_dir, f"{table}.parquet")

    con.execute(f"CREATE VIEW customers AS SELECT * FROM read_parquet('{p('customers')}') WHERE {segment_filter}")
    con.execute(f"CREATE VIEW first_orders AS SELECT * FROM read_parquet('{p('first_orders')}') "
                f"WHERE customer_id IN (SELECT id FROM customers)")
    con.execute(f"CREATE VIEW spot_orders AS SELECT * FROM read_parquet('{p('spot_orders')}')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


@pytest.mark.parametrize("family,job,segments", [
    ("acquisition_metrics", lifecycle.acquisition_by_segment_job, ("business", "personal")),
    ("retention_metrics", lifecycle.retention_by_segment_job, ("business", "personal", "others")),
    ("reactivation_metrics", lifecycle.reactivation_by_segment_job, ("business", "personal", "others")),
])
def test_each_segment_equals_the_family_on_its_own_customers(spark, sf001, family, job, segments):
    df = job(spark, sf001)
    for seg in segments:
        got = rows_of(df.where(F.col("segment") == seg).drop("segment"))
        assert got == _duck_rows(sf001, load(family), SEGMENT_FILTERS[seg]), seg


@pytest.mark.parametrize("plain,split", [
    (lifecycle.acquisition_metrics_job, lifecycle.acquisition_by_segment_job),
    (lifecycle.retention_metrics_job, lifecycle.retention_by_segment_job),
    (lifecycle.reactivation_metrics_job, lifecycle.reactivation_by_segment_job),
])
def test_all_segment_equals_unsplit_family(spark, sf001, plain, split):
    assert rows_of(split(spark, sf001).where("segment = 'all'").drop("segment")) == rows_of(plain(spark, sf001))


def test_approx_cutoffs_within_rank_tolerance(spark, sf001):
    approx = tiers.approx_tier_cutoffs_job(spark, sf001)
    earnings = tiers.partner_month_earnings_job(spark, sf001)
    raw = tiers._earnings(spark, sf001, tiers.DEFAULT_CONFIG)
    values = raw.select("month_start", "geo_region_id", F.lit("net_earnings").alias("measure"),
                        F.col("net_partner_earning").alias("v")).unionByName(
        raw.select("month_start", "geo_region_id", F.lit("revenue").alias("measure"), F.col("total_travel_fare").alias("v"))
    ).where("v IS NOT NULL")
    assert earnings.count() == raw.count()
    for p in (10, 50, 90):
        j = values.join(approx.select("month_start", "geo_region_id", "measure", "n_values", F.col(f"p{p}").alias("c")),
                        ["month_start", "geo_region_id", "measure"])
        ranks = j.groupBy("month_start", "geo_region_id", "measure", "n_values").agg(
            F.count_if(F.col("v") < F.col("c")).alias("lo"), F.count_if(F.col("v") <= F.col("c")).alias("hi"))
        tol = F.greatest(F.lit(1.0), F.col("n_values") * 0.01)
        target = F.col("n_values") * (p / 100.0)
        bad = ranks.where((F.col("hi") < target - tol) | (F.col("lo") > target + tol))
        assert bad.count() == 0, p


def test_lead_ingest_round_trips_to_lead_counts(spark, sf001, scratch_dir):
    facts = ingest.lead_ingest_job(spark, sf001, os.path.join(scratch_dir, "facts"))
    counts = facts.groupBy("month", "region_name", "geo_region_id", "attribution").agg(
        F.sum("joined_rows").alias("leads")).select("month", "region_name", "geo_region_id", "attribution", "leads")
    assert rows_of(counts) == rows_of(leads.lead_attribution_job(spark, sf001))


def test_snapshot_series_equals_single_snapshots(spark, sf001, scratch_dir):
    from datetime import date
    series = features.feature_snapshot_series_job(spark, sf001, date(2022, 5, 1), date(2022, 6, 1),
                                                  os.path.join(scratch_dir, "series"))
    one = features.customer_features_job(spark, sf001, month=date(2022, 6, 1),
                                         output_path=os.path.join(scratch_dir, "one"))
    june = series.where(F.col("month_start_date") == F.lit("2022-06-01").cast("date"))
    assert rows_of(june, one.columns) == rows_of(one)
    assert series.select("month_start_date").distinct().count() == 2


def test_series_is_joined_before_its_rows_are_repeated_by_month(spark, sf001, capsys):
    from datetime import date
    from cohortlens.plans.feature_series import orders_by_month, snapshot_series
    from cohortlens.sources.tables import read_table
    orders, *lookups = (read_table(spark, sf001, name) for name in (
        "spot_orders", "first_orders", "ledger_entries", "subscriptions", "app_sessions"))
    snapshot_series(orders_by_month(orders), *lookups, date(2022, 1, 1), date(2022, 6, 1)).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not any("month_start_date" in line for line in joins)


def test_matrix_cells_equal_report_values(spark, sf001):
    rep = report.demand_report_job(spark, sf001)
    mat = report.metric_month_matrix_job(spark, sf001)
    cell = rep.where("segment = 'all' AND geo_region_id = 0 AND section_no = 4 AND metric_no = 1").orderBy("month").first()
    row = mat.where("segment = 'all' AND geo_region_id = 0 AND section_no = 4 AND metric_no = 1").first()
    assert row[str(cell.month)] == cell.value
