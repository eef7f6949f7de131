"""Users behind accounts, and forecasts that know nothing of the month they are for."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlens.jobs.demand import demand_forecast_job
from cohortlens.jobs.shared import shared_table
from cohortlens.operators.components import merged_nodes
from cohortlens.plans.forecast import demand_forecast
from cohortlens.plans.identity import customer_identity


def test_a_long_chain_and_a_hub_are_one_group_each(spark):
    chain = list(range(1, 400))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(1000, 1000 + i) for i in range(300)], (5000, 5000)]
    kept = []

    def keep(df):
        kept.append(df)
        return shared_table(df)

    groups = {}
    for node, group in merged_nodes(spark.createDataFrame(links, "x long, y long"), keep).collect():
        groups.setdefault(group, set()).add(node)
    assert sorted(groups.values(), key=min) == [set(range(1, 400)), set(range(1000, 1300))]
    assert len(kept) < 60


def test_accounts_of_a_user(spark):
    phones = spark.createDataFrame(  # made-up numbers
        [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (4, ""), (5, ""), (6, None), (7, None), (8, "A")],
        "customer_id long, number string")
    first = spark.createDataFrame([(3, date(2021, 1, 5)), (2, date(2021, 1, 5)), (9, date(2021, 2, 1)), (4, None)],
                                  "customer_id long, first_order_date date")
    got = {r[0]: tuple(r)[1:] for r in customer_identity(phones, first, shared_table).collect()}
    user = (1, 3, date(2021, 1, 5))
    assert got == {1: (*user, False), 2: (*user, True), 3: (*user, False), 9: (9, 1, date(2021, 2, 1), True),
                   **{i: (i, 1, None, False) for i in (4, 5, 6, 7, 8)}}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_previous_month(spark, data_root, size):
    rows = demand_forecast_job(spark, f"{data_root}/{size}").collect()
    actual = {(r.geo_region_id, r.month): r.actual_orders for r in rows}
    pairs = [(r, actual.get((r.geo_region_id, before(r.month)))) for r in rows if r.actual_orders is not None]
    pairs = [(r, last) for r, last in pairs if last is not None]
    assert sum(abs(r.forecast_orders - r.actual_orders) for r, _ in pairs) < sum(
        abs(last - r.actual_orders) for r, last in pairs)


def before(month):
    return date(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1)


def test_forecast_reads_only_the_past(spark):
    pick = random.Random(2)
    rows = [(region, date(2020 + i // 12, i % 12 + 1, 1), pick.randrange(1, 90))
            for region in (1, 2, -3) for i in range(region * 3 if region > 0 else 17, 20)]
    demand = spark.createDataFrame(rows, "geo_region_id int, month date, orders long")
    full = demand_forecast(demand).collect()
    cut = demand_forecast(demand.where(F.col("month") < "2021-05-01")).collect()
    assert {(r[0], r[1]): r[2] for r in cut} == {(r[0], r[1]): r[2] for r in full if r[0] <= date(2021, 5, 1)}
    assert {r.month for r in full if r.actual_orders is None} == {date(2021, 9, 1)}
    assert all(r.forecast_orders >= 0 for r in full)
    assert demand_forecast(demand.limit(0)).count() == 0
