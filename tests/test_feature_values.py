"""Customer features against values worked out by hand."""

from datetime import date, timedelta

import pytest

from cohortlens.plans import features as fp

MONTH = date(2022, 5, 1)
COLUMNS = (
    "order_id long, customer_id long, order_date date, travel_fare double, discount double, driver_rating double, "
    "payment_type string, days_gap_betw_orders int, business_types_id int, pickup_cluster_id int, "
    "drop_cluster_id int, vehicle_id int"
)


@pytest.fixture(scope="module")
def snap(spark):
    """One customer with 9, 2, 1 and 4 orders in January to April, a repeated row and an order after the snapshot."""
    rows = []
    for month, orders in enumerate((9, 2, 1, 4), start=1):
        for i in range(orders):
            april = month == 4
            rows.append((len(rows), 1, date(2022, month, 1) + timedelta(days=i), 10.0, 5.0 if april else 0.0,
                         2.0 if april else 5.0, "wallet_transaction" if april else "cash", month,
                         None, 7 if april else 8, i % 2, 3))
    rows.append(rows[0])
    rows.append((99, 1, MONTH, 1000.0, 0.0, 1.0, "cash", 0, 1, 1, 1, 1))
    return fp.snapshot_orders(spark.createDataFrame(rows, COLUMNS), MONTH).persist()


def test_order_features(snap):
    row = fp.order_aggregates(snap, MONTH).first()
    assert (row.ltv, row.wallet_orders_prop) == (160.0, 0.25)
    # The last five orders are the four of April and the one of March.
    row = fp.recent_aggregates(snap, MONTH).first()
    assert (row.bad_rated_orders, row.avg_discount_amount) == (4, 4.0)
    # Nine gaps of 1, two of 2, one of 3 and four of 4: the middle two are both 1.
    assert fp.ordering_cadence(snap, MONTH).first().avg_ordering_days == 1.0


def test_month_features(spark, snap):
    first = spark.createDataFrame([(1, date(2022, 1, 1))], "customer_id long, first_order_date date")
    row = fp.month_aggregates(snap, first, MONTH).first()
    assert row.order_score == 4 * 5 + 1 * 3 + 2 * 2
    assert (row.order_density, row.quality_months_prop) == (4.0, 0.5)
    assert row.activity_index == 1.0  # four active months in 120 days


def test_distinct_and_most_frequent_values(snap):
    row = fp.cluster_profile(snap, MONTH).first()
    assert (row.unique_business_count, row.freq_business_id) == (0, None)
    assert (row.unique_pickup_cluster_count, row.freq_pickup_cluster_id) == (2, 8)
    # Even orders of a month: 5 + 1 + 1 + 2 of 16.
    assert (row.unique_drop_cluster_count, row.freq_drop_cluster_id) == (2, 0)
