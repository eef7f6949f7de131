"""Operators and column helpers on small rows built here, odd rows included."""

from datetime import date
from statistics import median

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_gap, month_spine
from cohortlens.functions.labels import attribution_channel, decile_number, dormancy_band, lead_segment, segment_label
from cohortlens.functions.numbers import normalize_id, rounded_ratio
from cohortlens.operators.relational import (
    group_impute,
    move_columns,
    national_rollup,
    suffix_duplicate_columns,
)
from cohortlens.plans.features import recent_orders
from cohortlens.plans.leads import days_to_first_order
from cohortlens.plans.tiers import partner_tier_migration


def test_recent_orders_match_brute_force_with_a_hot_customer(spark):
    # One customer with many orders and tied dates, a small one, and one with a single order.
    rows = [(1, i, date(2022, 1, 1 + (i % 7))) for i in range(500)]
    rows += [(2, 1000 + i, date(2022, 2, 1)) for i in range(3)]
    rows += [(3, 2000, date(2021, 5, 5))]
    df = spark.createDataFrame(rows, "customer_id long, order_id long, order_date date").withColumns(
        {"driver_rating": F.lit(4.0), "discount": F.lit(0.0)})
    got = sorted((r.customer_id, r.order_id, r.recency_rank) for r in recent_orders(df).collect())
    want = []
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]), reverse=True)[:5]
        want += [(g, r[1], i + 1) for i, r in enumerate(members)]
    assert got == sorted(want)


def test_month_gap_counts_calendar_boundaries(spark):
    df = spark.createDataFrame([(date(2022, 1, 31), date(2022, 3, 1)), (date(2021, 12, 1), date(2022, 1, 31))],
                               "a date, b date")
    assert [r[0] for r in df.select(month_gap(F.col("b"), F.col("a"))).collect()] == [2, 1]


def test_month_spine_is_empty_when_reversed(spark):
    df = spark.createDataFrame([(date(2022, 3, 1), date(2022, 1, 1)), (date(2022, 1, 1), date(2022, 3, 1))],
                               "s date, e date")
    assert df.select(month_spine(F.col("s"), F.col("e"))).count() == 3


def test_labels(spark):
    df = spark.createDataFrame([(4, 5, 2, "Business"), (5, 3, 3, "business "), (None, 7, 9, None),
                                (9, None, 5, "PERSONAL")], "f int, a int, g int, t string")
    out = df.select(segment_label(F.col("f")), attribution_channel(F.col("a")), dormancy_band(F.col("g")),
                    lead_segment(F.col("t"))).collect()
    assert [tuple(r) for r in out] == [
        ("business", "FOS", "g30_l60", "business"),
        ("personal", "attribution_paid", "g60_l90", None),
        ("others", "attribution_referrer", "g120", None),
        ("others", "attribution_organic", "g120", "personal"),
    ]


def test_rounded_ratio_nulls_and_ties(spark):
    df = spark.createDataFrame([(1, 0), (None, 3), (1, 3), (2, 3), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got[0] is None and got[1] is None
    assert got[2:] == [0.33, 0.67, 0.12]  # 0.125 rounds half to even


def test_normalize_id(spark):
    df = spark.createDataFrame([(12.7,), (-3.9,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(normalize_id(F.col("x"))).collect()] == [12, -3, None, None]


def test_decile_number(spark):
    df = spark.createDataFrame([("B1",), ("B10",), ("B11",), ("Q1",), (None,)], "b string")
    assert [r[0] for r in df.select(decile_number(F.col("b"))).collect()] == [1, 10, None, None, None]


def test_national_rollup_sums_nulls_to_zero(spark):
    df = spark.createDataFrame([(date(2022, 1, 1), 1, None, 5), (date(2022, 1, 1), 2, None, 7)],
                               "month date, geo_region_id int, a long, b long")
    nat = national_rollup(df, ["month"], "geo_region_id", ["a", "b"]).where("geo_region_id = 0").first()
    assert (nat.a, nat.b) == (0, 12)


def test_move_and_suffix_columns(spark):
    df = spark.createDataFrame([Row(a=1, b=2, c=3, d=4)])
    assert move_columns(df, ["d"], "a", "After").columns == ["a", "d", "b", "c"]
    assert move_columns(df, ["a"], "d", "Before").columns == ["b", "c", "a", "d"]
    dup = df.select("a", "b", F.col("a").alias("a"), F.col("a").alias("a"))
    assert suffix_duplicate_columns(dup).columns == ["a", "b", "a_1", "a_2"]


def test_group_impute_fills_from_the_group(spark):
    df = spark.createDataFrame([(1, 1.0, 4), (1, None, 4), (1, 3.0, None), (1, 3.5, 9), (2, None, None), (3, 5.0, 2), (3, None, 1)],
                               "k int, v double, i int")
    def filled(v, i):
        rows = group_impute(df, ["k"], {"v": v, "i": i})
        assert rows.dtypes == df.dtypes
        return sorted((tuple(r) for r in rows.collect()), key=str)
    assert filled("median", "mode") == [
        (1, 1.0, 4), (1, 3.0, 4), (1, 3.0, 4), (1, 3.5, 9), (2, None, None), (3, 5.0, 1), (3, 5.0, 2)]
    assert (1, 2.5, 4) in filled("mean", "mean") and (1, 3.0, 5) in filled("mean", "mean")
    with pytest.raises(ValueError, match="unsupported"):
        group_impute(df, ["k"], {"v": "max"})


def test_group_impute_keeps_the_rows_of_a_large_group_in_their_tasks(spark):
    rows = [(1, float(i % 7) if i % 5 else None, i) for i in range(400)] + [(2, None, 1), (2, 8.0, 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "k int, v double, i int").repartition(8, "i")
    got = group_impute(df, ["k"], {"v": "median"}, large_group=100)
    held = [sum(r.k == 1 for r in part) for part in got.rdd.glom().collect()]
    assert sum(held) == 400 and max(held) < 100
    middle = median(v for k, v, _ in rows if k == 1 and v is not None)
    want = [(k, v if v is not None else {1: middle, 2: 8.0}.get(k), i) for k, v, i in rows]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_calendar_lag_skips_missing_months(spark):
    from cohortlens.operators.relational import lag_metrics
    df = spark.createDataFrame([(date(2022, 1, 1), 1, 10), (date(2022, 2, 1), 1, 20), (date(2022, 5, 1), 1, 50)],
                               "month date, geo_region_id int, c long")
    rows = lag_metrics(df, ["geo_region_id"], "month", ["c"]).orderBy("month").collect()
    assert [r.c_lag for r in rows] == [None, 10, 20]
    rows = lag_metrics(df, ["geo_region_id"], "month", ["c"], calendar=True).orderBy("month").collect()
    assert [r.c_lag for r in rows] == [None, 10, None]


def test_date_helpers_and_small_operators(spark):
    from cohortlens.functions.dates import format_date, month_key, parse_dates, shift_month_start, tenure_periods
    from cohortlens.functions.labels import frequency_bucket
    from cohortlens.operators.relational import next_load_date
    df = spark.createDataFrame([("2022-01-31", 1), ("2021-12-15", 3), (None, 2)], "d string, n int")
    df = parse_dates(df, ["d"])
    out = df.select(month_key("d"), format_date(shift_month_start("d", -1)), frequency_bucket(F.col("n")),
                    tenure_periods(F.lit(date(2022, 3, 2)), F.col("d"))).collect()
    assert [tuple(r) for r in out] == [("202201", "2021-12-01", "light", 1), ("202112", "2021-11-01", "heavy", 2),
                                       (None, None, "light", None)]
    nxt = next_load_date(df, "d").first()[0]
    assert nxt == date(2022, 2, 1)
    assert next_load_date(df, "d", unit="month").first()[0] == date(2022, 2, 1)


def test_partner_moves_between_deciles(spark):
    jan, feb, apr = date(2022, 1, 1), date(2022, 2, 1), date(2022, 4, 1)
    rows = [(1, jan, 5, 3), (1, feb, 5, 2), (2, jan, 5, 3), (3, jan, 5, 3), (3, feb, 6, 3), (None, jan, 5, 3),
            (None, feb, 5, 2), (1, apr, 5, 1), (4, jan, 5, 7), (4, jan, 5, 8), (4, feb, 5, 8), (1, jan, 5, 3)]
    tiers = spark.createDataFrame(rows, "driver_id long, month_start date, geo_region_id int, earnings_decile int")
    got = {tuple(r) for r in partner_tier_migration(tiers).collect()}
    assert got == {(feb, 5, 3, 2, 1, 3, 1 / 3), (feb, 5, 7, 8, 1, 1, 1.0), (feb, 5, 8, 8, 1, 1, 1.0)}


def test_days_to_the_next_first_order_of_a_linked_customer(spark):
    day = date(2022, 1, 10)
    leads = spark.createDataFrame([(1, day, "a"), (1, day, "b"), (2, day, "b"), (3, day, "c"), (4, day, "d")],
                                  "lead_id long, lead_date date, link string")
    orders = spark.createDataFrame([("a", date(2022, 3, 1)), ("b", date(2022, 1, 9)), ("b", day), ("c", None)],
                                   "link string, first_order_date date")
    got = {tuple(r) for r in days_to_first_order(leads, orders).collect()}
    assert got == {(1, 0), (2, 0), (3, None)}
