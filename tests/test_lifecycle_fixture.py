"""Lifecycle families on a hand-built history (all ids, dates and regions are made up for the test)."""

import os
from datetime import date, datetime

import pandas as pd
import pytest

from cohortlens.jobs import lifecycle
from cohortlens.plans.reference_sql import load
from oracle import assert_matches


def _orders(rows):
    out = []
    for i, (oid, cid, d) in enumerate(rows):
        ts = datetime(d.year, d.month, d.day, 10, 0)
        out.append(dict(order_id=oid, customer_id=cid, order_ts=ts, order_date=d,
                        month_start_date=d.replace(day=1), travel_fare=10.0 + i, discount=None,
                        driver_rating=4.0, payment_type="wallet_transaction", vehicle_id=1,
                        business_types_id=1, pickup_cluster_id=1, drop_cluster_id=1,
                        days_gap_betw_orders=None, loaded_at=ts))
    return pd.DataFrame(out)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("history"))
    orders = [
        # c1: Jan 1, Feb 3, Mar 1, Jun 2 -> reactivated in June after a 3-month gap
        (1, 1, date(2020, 1, 5)), (2, 1, date(2020, 2, 1)), (3, 1, date(2020, 2, 2)), (4, 1, date(2020, 2, 3)),
        (5, 1, date(2020, 3, 9)), (6, 1, date(2020, 6, 1)), (7, 1, date(2020, 6, 30)),
        # c2: Jan 2, Feb, Mar, Apr -> a four-month streak
        (10, 2, date(2020, 1, 2)), (11, 2, date(2020, 1, 3)), (12, 2, date(2020, 2, 2)),
        (13, 2, date(2020, 3, 3)), (14, 2, date(2020, 4, 4)),
        # c3: one order loaded twice (a repeated row)
        (20, 3, date(2020, 1, 20)), (20, 3, date(2020, 1, 20)),
        # c4: no customer-master row and a NULL first-order region
        (30, 4, date(2020, 2, 10)), (31, 4, date(2020, 3, 10)),
        # c5: region 8, acquired before its launch month
        (40, 5, date(2020, 8, 10)), (41, 5, date(2020, 9, 10)),
        # c6: a junk region id
        (50, 6, date(2020, 1, 1)), (51, 6, date(2020, 4, 1)),
    ]
    _orders(orders).to_parquet(os.path.join(d, "spot_orders.parquet"), index=False)
    ts = datetime(2019, 1, 1)
    pd.DataFrame([
        dict(id=1, geo_region_id=1, frequency=4, created_at=ts, updated_at=ts),
        dict(id=2, geo_region_id=1, frequency=5, created_at=ts, updated_at=ts),
        dict(id=3, geo_region_id=2, frequency=None, created_at=ts, updated_at=ts),
        dict(id=5, geo_region_id=8, frequency=4, created_at=ts, updated_at=ts),
        dict(id=6, geo_region_id=-7, frequency=9, created_at=ts, updated_at=ts),
    ]).astype({"frequency": "Int32", "geo_region_id": "Int32"}).to_parquet(
        os.path.join(d, "customers.parquet"), index=False)
    pd.DataFrame([
        dict(customer_id=1, geo_region_id=1, first_order_date=date(2020, 1, 5)),
        dict(customer_id=2, geo_region_id=1, first_order_date=date(2020, 1, 2)),
        dict(customer_id=3, geo_region_id=2, first_order_date=date(2020, 1, 20)),
        dict(customer_id=4, geo_region_id=None, first_order_date=date(2020, 2, 10)),
        dict(customer_id=5, geo_region_id=8, first_order_date=date(2020, 8, 10)),
        dict(customer_id=6, geo_region_id=-7, first_order_date=date(2020, 1, 1)),
    ]).astype({"geo_region_id": "Int32"}).to_parquet(os.path.join(d, "first_orders.parquet"), index=False)
    return d


@pytest.mark.parametrize("name,job", [
    ("acquisition_metrics", lifecycle.acquisition_metrics_job),
    ("retention_metrics", lifecycle.retention_metrics_job),
    ("reactivation_metrics", lifecycle.reactivation_metrics_job),
    ("customer_month_activity", lifecycle.customer_month_activity_job),
    ("reactivation_flags", lifecycle.reactivation_flags_job),
    ("customer_lifecycle_status", lifecycle.customer_lifecycle_status_job),
])
def test_fixture_matches_reference_sql(spark, history, name, job):
    assert_matches(job(spark, history), history, load(name))


def test_acquisition_hand_values(spark, history):
    rows = {(r.month, r.geo_region_id): r for r in lifecycle.acquisition_metrics_job(spark, history).collect()}
    jan = rows[(date(2020, 1, 1), 1)]
    assert (jan.customers, jan.customer_less_2, jan.orders, jan.customers_m_1) == (2, 2, 3, None)
    assert (date(2020, 2, 1), 1) not in rows  # nobody new in region 1 in February
    assert (date(2020, 8, 1), 8) not in rows  # region 8 hidden before its launch
    assert (date(2020, 1, 1), -7) in rows     # junk first-order regions are kept
    assert all(r.customer_less_2 + r.customer_greater_3 == r.customers for r in rows.values())


def test_retention_hand_values(spark, history):
    rows = {(r.month, r.geo_region_id): r for r in lifecycle.retention_metrics_job(spark, history).collect()}
    apr = rows[(date(2020, 4, 1), 1)]
    assert apr.customers_who_ordered_in_previous_month == 2      # c1 and c2 in March
    assert apr.customers_retained == 1 and apr.total_orders == 1   # c2
    assert apr.orders_greater_than_2 is None                      # empty bucket stays NULL
    assert apr.m1_retention_history == 1                          # c2 ordered Jan..Apr


def test_reactivation_hand_values(spark, history):
    rows = {(r.month, r.geo_region_id): r for r in lifecycle.reactivation_metrics_job(spark, history).collect()}
    jun = rows[(date(2020, 6, 1), 1)]
    assert (jun.reactivated_customers, jun.reactivated_g60_l90, jun.orders) == (1, 1, 2)
    assert (jun.acc_customers, jun.acc_g30_l60, jun.acc_g60_l90) == (2, 1, 1)
    assert jun.reactivated_customers_m1 is None
    assert all(k[1] != -7 for k in rows)  # junk regions are out of reactivation
