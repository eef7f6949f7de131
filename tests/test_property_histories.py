"""Random order histories (generated here, not real data): the families equal their reference statements."""

import os
import tempfile
from datetime import date, datetime

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortlens.jobs import lifecycle
from cohortlens.plans.reference_sql import load
from oracle import assert_matches

MONTHS = [date(2020 + (m // 12), m % 12 + 1, 1) for m in range(6, 24)]  # 2020-07 .. 2021-12
REGIONS = [None, 0, 1, 2, 8, -3, 31]

customer = st.fixed_dictionaries({
    "region": st.sampled_from(REGIONS),
    "first_region": st.sampled_from(REGIONS),
    "frequency": st.sampled_from([None, 4, 5, 7]),
    "in_master": st.booleans(),
    "has_first": st.booleans(),
    "first_shift": st.integers(-2, 2),
    "months": st.lists(st.tuples(st.integers(0, len(MONTHS) - 1), st.integers(1, 4)), min_size=1, max_size=8),
})


def _write(folder, customers):
    orders, master, firsts = [], [], []
    oid = 1
    for cid, c in enumerate(customers, start=1):
        first_month = None
        for mi, n in c["months"]:
            m = MONTHS[mi]
            first_month = m if first_month is None or m < first_month else first_month
            for k in range(n):
                d = m.replace(day=1 + (k * 7) % 28)
                ts = datetime(d.year, d.month, d.day, 9)
                row = dict(order_id=oid, customer_id=cid, order_ts=ts, order_date=d, month_start_date=m,
                           travel_fare=10.0, discount=None, driver_rating=None, payment_type=None, vehicle_id=None,
                           business_types_id=None, pickup_cluster_id=None, drop_cluster_id=None,
                           days_gap_betw_orders=None, loaded_at=ts)
                orders.append(row)
                if k == 0:
                    orders.append(dict(row))  # a repeated copy of the row
                oid += 1
        if c["in_master"]:
            master.append(dict(id=cid, geo_region_id=c["region"], frequency=c["frequency"],
                               created_at=datetime(2019, 1, 1), updated_at=datetime(2019, 1, 1)))
        if c["has_first"]:
            y, mo = divmod(first_month.year * 12 + first_month.month - 1 + c["first_shift"], 12)
            firsts.append(dict(customer_id=cid, geo_region_id=c["first_region"], first_order_date=date(y, mo + 1, 3)))
    master.append(dict(id=10_000, geo_region_id=1, frequency=4, created_at=datetime(2019, 1, 1),
                       updated_at=datetime(2019, 1, 1)))
    firsts.append(dict(customer_id=10_000, geo_region_id=1, first_order_date=date(2020, 1, 1)))
    pd.DataFrame(orders).to_parquet(os.path.join(folder, "spot_orders.parquet"), index=False)
    pd.DataFrame(master).astype({"geo_region_id": "Int32", "frequency": "Int32"}).to_parquet(
        os.path.join(folder, "customers.parquet"), index=False)
    pd.DataFrame(firsts).astype({"geo_region_id": "Int32"}).to_parquet(
        os.path.join(folder, "first_orders.parquet"), index=False)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer, min_size=3, max_size=25))
def test_random_histories_match_reference(spark, customers):
    folder = tempfile.mkdtemp(prefix="cohortlens-hist-")
    _write(folder, customers)
    for name, job in (("acquisition_metrics", lifecycle.acquisition_metrics_job),
                      ("retention_metrics", lifecycle.retention_metrics_job),
                      ("reactivation_metrics", lifecycle.reactivation_metrics_job),
                      ("customer_lifecycle_status", lifecycle.customer_lifecycle_status_job)):
        assert_matches(job(spark, folder), folder, load(name))
