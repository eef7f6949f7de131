"""Laws that hold across queries at sf0.01: segment sums, light + heavy, bands, report shape, plan shape."""

from pyspark.sql import functions as F

from cohortlens.jobs import leads, lifecycle, report, summaries
from cohortlens.plans.report import REPORT_LAYOUT


def test_light_plus_heavy_and_bands(spark, sf001):
    acq = lifecycle.acquisition_metrics_job(spark, sf001)
    assert acq.where("customer_less_2 + customer_greater_3 != customers").count() == 0
    assert acq.where("orders_less_2 + orders_greater_3 != orders").count() == 0
    react = lifecycle.reactivation_metrics_job(spark, sf001)
    bands = "reactivated_g30_l60 + reactivated_g60_l90 + reactivated_g90_l120 + reactivated_g120"
    assert react.where(f"{bands} != reactivated_customers").count() == 0
    assert react.where("acc_g30_l60 + acc_g60_l90 + acc_g90_l120 + acc_g120 != acc_customers").count() == 0
    assert react.where("reactivated_customers > acc_customers").count() == 0
    ret = lifecycle.retention_metrics_job(spark, sf001)
    assert ret.where("m1_retention_history > m1_customers_retained OR m1_customers_retained > customers_retained").count() == 0


def test_segments_sum_to_all_where_all_rows_exist(spark, sf001):
    for job, col, segs in [
        (lifecycle.retention_by_segment_job, "customers_retained", ("business", "personal", "others")),
        (lifecycle.reactivation_by_segment_job, "reactivated_customers", ("business", "personal", "others")),
    ]:
        df = job(spark, sf001)
        piv = df.groupBy("month", "geo_region_id").pivot("segment", list(segs) + ["all"]).agg(F.first(col))
        complete = piv.where(" AND ".join(f"`{s}` IS NOT NULL" for s in list(segs) + ["all"]))
        assert complete.count() > 0
        assert complete.where("business + personal + others != `all`").count() == 0
    acq = lifecycle.acquisition_by_segment_job(spark, sf001)
    piv = acq.groupBy("month", "geo_region_id").pivot("segment", ["business", "personal", "all"]).agg(F.first("customers"))
    assert piv.where("coalesce(business, 0) + coalesce(personal, 0) > `all`").count() == 0
    lead = leads.leads_by_segment_job(spark, sf001)
    piv = lead.groupBy("month", "region_name", "attribution").pivot("segment", ["business", "personal", "all"]).agg(F.first("leads"))
    assert piv.where("coalesce(business, 0) + coalesce(personal, 0) > `all`").count() == 0


def test_statuses_partition_activity(spark, sf001):
    dec = lifecycle.active_customer_decomposition_job(spark, sf001)
    assert dec.where("new_customers + retained_customers + reactivated_customers + unmatched_customers "
                     "!= active_customers").count() == 0
    assert dec.where("new_orders + retained_orders + reactivated_orders + unmatched_orders != active_orders").count() == 0
    total = dec.agg(F.sum("active_orders")).first()[0]
    raw = spark.read.parquet(f"{sf001}/spot_orders.parquet").select("order_id").distinct().count()
    assert total == raw


def test_lead_totals_national_is_sum(spark, sf001):
    lt = leads.lead_totals_job(spark, sf001)
    nat = lt.where("geo_region_id = 0").select("month", F.col("leads").alias("nat"))
    reg = lt.where("geo_region_id != 0").groupBy("month").agg(F.sum("leads").alias("s"))
    assert nat.join(reg, "month").where("nat != s").count() == 0


def test_approx_active_customers_within_error(spark, sf001):
    approx = summaries.approx_active_customers_job(spark, sf001)
    act = lifecycle.customer_month_activity_job(spark, sf001)
    exact = act.groupBy("month", F.col("geo_region_id").alias("r")).agg(F.count(F.lit(1)).alias("exact"))
    cond = (approx.month == exact.month) & approx.geo_region_id.eqNullSafe(exact.r)
    j = approx.join(exact, cond, "full_outer")
    assert j.where("exact IS NULL OR active_customers IS NULL").count() == 0
    bad = j.where("(exact >= 100 AND abs(active_customers - exact) > 0.05 * exact) OR "
                  "(exact < 100 AND abs(active_customers - exact) > 5)")
    assert bad.count() == 0


def test_report_has_every_metric_of_a_complete_region_month(spark, sf001):
    rep = report.demand_report_job(spark, sf001).where("segment = 'all'")
    per = rep.groupBy("geo_region_id", "month").agg(F.countDistinct("section_no", "metric_no").alias("n"))
    expected = sum(len(ms) for _, _, ms in REPORT_LAYOUT)
    assert per.agg(F.max("n")).first()[0] == expected  # 65 metrics plus 2 grand totals
    assert rep.where("section_no = 12").count() > 0


def test_lifecycle_plans_have_no_python_and_no_nested_loops(spark, sf001):
    for job in (lifecycle.acquisition_metrics_job, lifecycle.retention_metrics_job,
                lifecycle.reactivation_metrics_job, report.demand_report_job):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_followup_month_orders_option(spark, sf001):
    from cohortlens.plans.lifecycle import reactivation_metrics
    from cohortlens.sources.tables import read_table
    orders, customers = read_table(spark, sf001, "spot_orders"), read_table(spark, sf001, "customers")
    base = reactivation_metrics(orders, customers)
    alt = reactivation_metrics(orders, customers, followup_orders="followup_month")
    same = ["month", "geo_region_id", "acc_customers", "reactivated_customers", "orders", "reactivated_customers_m1",
            "reactivated_customers_m2", "reactivated_g120_m1"]
    assert base.select(*same).exceptAll(alt.select(*same)).count() == 0
    # Independent expectation: reactivated in m, active in m+1; sum the orders of m+1.
    flags = lifecycle.reactivation_flags_job(spark, sf001)
    cust = customers.select(F.col("id").alias("customer_id"), "geo_region_id").where("geo_region_id BETWEEN 0 AND 30")
    nxt = flags.select("customer_id", F.add_months("month", -1).alias("month"), F.col("orders").alias("next_orders"))
    want = (flags.where("reactivated").join(nxt, ["customer_id", "month"]).join(cust, "customer_id")
            .groupBy(F.add_months("month", 1).alias("month"), "geo_region_id")
            .agg(F.sum("next_orders").alias("orders_m1")))
    got = alt.where("orders_m1 IS NOT NULL").select("month", "geo_region_id", "orders_m1")
    want = want.where("NOT (geo_region_id = 8 AND month < DATE'2020-09-01')")
    assert got.join(want, ["month", "geo_region_id"], "left_anti").count() == 0
    assert got.exceptAll(want.join(got.select("month", "geo_region_id"), ["month", "geo_region_id"], "left_semi")).count() == 0


def test_reconciliation_mismatches_come_from_missing_segment_rows(spark, sf001):
    rec = lifecycle.segment_reconciliation_job(spark, sf001)
    assert rec.count() > 0
    for family, job in (("retention", lifecycle.retention_by_segment_job),
                        ("reactivation", lifecycle.reactivation_by_segment_job)):
        present = (job(spark, sf001).where("segment != 'all'").groupBy("month", "geo_region_id")
                   .agg(F.countDistinct("segment").alias("n_segments")))
        mism = rec.where(F.col("family") == family).join(present, ["month", "geo_region_id"], "left")
        assert mism.where("n_segments = 3").count() == 0
