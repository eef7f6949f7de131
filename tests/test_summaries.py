"""Periods answered from monthly summaries, against the source rows."""

import os
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from cohortlens.jobs import leads, summaries
from cohortlens.jobs.lifecycle import customer_month_activity_job
from cohortlens.plans.sketches import period_active_customers
from cohortlens.plans.survival import dormancy_survival


def test_customers_of_every_period_within_5_percent(spark, sf001, scratch_dir):
    got = {r[:3]: r[3] for r in map(tuple, summaries.period_active_customers_job(spark, sf001, scratch_dir).collect())}
    want = {r[:3]: r[3] for r in duckdb.sql(f"""
        WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS m
                        FROM '{os.path.join(sf001, "spot_orders.parquet")}'),
        months AS (SELECT DISTINCT m FROM active)
        SELECT a.m, b.m, c.geo_region_id, count(DISTINCT customer_id)
        FROM months a JOIN months b ON a.m <= b.m JOIN active o ON o.m BETWEEN a.m AND b.m
        LEFT JOIN '{os.path.join(sf001, "customers.parquet")}' c ON c.id = o.customer_id GROUP BY 1, 2, 3""").fetchall()}
    assert got.keys() == want.keys() and len(want) > 10_000
    assert all(abs(got[k] - n) <= max(5, 0.05 * n if n >= 100 else 0) for k, n in want.items())


def test_a_month_without_orders_of_a_region_is_bridged(spark):
    rows = [(date(2022, 1, 1), 1, 7), (date(2022, 2, 1), 2, 8), (date(2022, 4, 1), 1, 7), (date(2022, 4, 1), 1, 9)]
    stored = spark.createDataFrame(rows, "month date, geo_region_id int, c long").groupBy("month", "geo_region_id").agg(
        F.hll_sketch_agg("c", 14).alias("customers"))
    got = {(r[0].month, r[1].month, r[2]): r[3] for r in period_active_customers(stored).collect()}
    assert got == {(1, 1, 1): 1, (1, 2, 1): 1, (1, 4, 1): 2, (2, 4, 1): 2, (4, 4, 1): 2,
                   (1, 2, 2): 1, (1, 4, 2): 1, (2, 2, 2): 1, (2, 4, 2): 1}


def test_quarter_cutoffs_are_within_one_percent_of_their_rank(spark, sf001, scratch_dir):
    got = summaries.trailing_tier_cutoffs_job(spark, sf001, scratch_dir).toPandas()
    clean = duckdb.sql(f"""
        SELECT month_start, geo_region_id, nullif(total_travel_fare, 'nan') AS revenue FROM (
        SELECT DISTINCT * FROM '{os.path.join(sf001, "partner_months.parquet")}')""").df().dropna()
    checked = 0
    for row in got[got["measure"] == "revenue"].itertuples():
        end = clean["month_start"].astype("datetime64[ns]")
        last = end.dtype.type(str(row.month_start))
        first = end.dtype.type(str(date(*divmod_month(row.month_start, -2))))
        values = clean["revenue"][(clean["geo_region_id"] == row.geo_region_id) & (end >= first) & (end <= last)]
        assert len(values) == row.n_values
        for p in (10, 50, 90):
            cut = getattr(row, f"p{p}")
            allowed = max(1, 0.01 * len(values))
            assert (values < cut).sum() - allowed <= p / 100 * len(values) <= (values <= cut).sum() + allowed
            checked += 1
    assert checked > 1000


def divmod_month(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return year, month + 1, 1


def test_lead_subtotals_contain_the_lead_totals(spark, sf001):
    totals = leads.lead_subtotals_job(spark, sf001).where("attribution = 'all'").drop("attribution")
    want = leads.lead_totals_job(spark, sf001)
    assert totals.exceptAll(want).count() == 0 and want.exceptAll(totals).count() == 0


@pytest.mark.parametrize("segment", ["personal", "others", "' OR segment <> '"])
def test_stored_statement_takes_values_as_they_are(spark, sf001, segment):
    month = date(2022, 3, 1)
    got = summaries.segment_month_summary_job(spark, sf001, month, segment).agg(F.sum("customers")).first()[0]
    active = customer_month_activity_job(spark, sf001).where((F.col("month") == month) & (F.col("segment") == segment))
    assert (got or 0) == active.count() and (got is None) == ("'" in segment)


def test_survival_of_a_small_history(spark):
    """Made-up customers: 1 orders in 2-4, 2 in 2-3, 3 from 3 to the end (5), 4 in 1-2 (may have begun before), 5 in 5."""
    months = {1: [2, 3, 4], 2: [2, 3], 3: [3, 4, 5], 4: [1, 2], 5: [5]}
    orders = spark.createDataFrame([(c, date(2022, m, 9)) for c, ms in months.items() for m in [*ms, ms[0]]],
                                   "customer_id long, order_date date")
    first = spark.createDataFrame([(c, 1, date(2022, ms[0], 9)) for c, ms in months.items()],
                                  "customer_id long, geo_region_id int, first_order_date date")
    got = {r.age: (r.start, r.at_risk, r.went_dormant, round(r.survival, 9)) for r in dormancy_survival(orders, first).collect()}
    assert got == {1: ("new", 3, 0, 1.0), 2: ("new", 3, 1, round(2 / 3, 9)), 3: ("new", 1, 1, 0.0)}
