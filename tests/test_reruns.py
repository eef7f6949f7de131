"""A rerun replaces the whole earlier load, also the months or regions that are gone from its input."""

from datetime import date

from pyspark.sql import functions as F

from cohortlens.plans.ingest import ingest_leads, ingest_orders
from cohortlens.plans.report import write_report_folders
from cohortlens.sources.tables import read_table


def test_orders_of_a_month_that_is_gone_leave_the_clean_table(spark, sf001, scratch_dir):
    raw = read_table(spark, sf001, "spot_orders").where(F.col("order_date") < date(2020, 4, 1))
    clean, bad = f"{scratch_dir}/clean", f"{scratch_dir}/bad"
    months = lambda: {r[0] for r in spark.read.parquet(clean).select("month_start_date").distinct().collect()}
    ingest_orders(raw, clean, bad)
    assert months() == {date(2020, 1, 1), date(2020, 2, 1), date(2020, 3, 1)}
    ingest_orders(raw.where(F.col("order_date") >= date(2020, 3, 1)), clean, bad)
    assert months() == {date(2020, 3, 1)}


def test_leads_of_a_month_that_is_gone_leave_the_fact_table(spark, scratch_dir):
    facts = spark.sql("select id lead_id, date'2022-01-01' + make_interval(0, cast(id % 3 as int)) month from range(9)")
    facts = facts.withColumn("month", F.col("month").cast("date"))
    ingest_leads(facts, f"{scratch_dir}/leads")
    ingest_leads(facts.where("lead_id % 3 = 1"), f"{scratch_dir}/leads")
    assert {r.lead_id for r in spark.read.parquet(f"{scratch_dir}/leads").collect()} == {1, 4, 7}


def test_regions_that_are_gone_leave_no_report_folder(spark, scratch_dir):
    report = spark.sql("select 'all' segment, id geo_region_id, 1 section_no, 1 metric_no, 1 month from range(4)")
    write_report_folders(report, f"{scratch_dir}/report")
    write_report_folders(report.where("geo_region_id = 2"), f"{scratch_dir}/report")
    assert [r.geo_region_id for r in spark.read.parquet(f"{scratch_dir}/report").collect()] == [2]
