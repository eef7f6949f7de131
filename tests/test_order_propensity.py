"""Scores of the coming month: better than counting recent months, well calibrated, and blind to later rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortlens.jobs.features import order_propensity_job
from cohortlens.plans.propensity import LOGGED, PLAIN, model_inputs
from cohortlens.sources.tables import read_table

MONTH = date(2022, 12, 1)


@pytest.fixture(scope="module")
def scores(spark, sf001, tmp_path_factory):
    return order_propensity_job(spark, sf001, MONTH, str(tmp_path_factory.mktemp("scores") / "out")).toPandas()


def test_scores_rank_customers_better_than_their_recent_months(spark, sf001, scores):
    months = read_table(spark, sf001, "spot_orders").select("customer_id", F.trunc("order_date", "month").alias("m")).distinct()
    ordered = {r[0] for r in months.where(F.col("m") == MONTH).collect()}
    recent = dict(months.where((F.col("m") < MONTH) & (F.col("m") >= date(2022, 9, 1))).groupBy("customer_id").count().collect())
    positive = scores["customer_id"].isin(ordered)

    def chance_of_right_order(values):
        ranks = values.rank()
        n = positive.sum()
        return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(ranks) - n))

    assert scores["customer_id"].is_unique and scores["score"].between(0, 1).all()
    assert chance_of_right_order(scores["score"]) > chance_of_right_order(scores["customer_id"].map(recent).fillna(0))
    assert abs(scores["score"].mean() - positive.mean()) < 0.05


def test_later_and_repeated_orders_change_no_score(spark, sf001, scores, tmp_path):
    for table in ("first_orders", "ledger_entries", "subscriptions", "app_sessions"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf001}/{table}.parquet")
    orders = read_table(spark, sf001, "spot_orders").where(F.col("order_date") < MONTH)
    orders.unionByName(orders.where("order_id % 7 = 0")).write.parquet(str(tmp_path / "spot_orders.parquet"))
    again = order_propensity_job(spark, str(tmp_path), output_path=str(tmp_path / "out")).toPandas()
    both = scores.merge(again, "outer", "customer_id")
    assert len(both) == len(scores) and (both["score_x"] - both["score_y"]).abs().max() < 1e-4


def test_nothing_to_learn_from_scores_one_half(spark, sf001, tmp_path):
    got = order_propensity_job(spark, sf001, date(2020, 2, 1), str(tmp_path / "out")).select("score").distinct().collect()
    assert [r[0] for r in got] == [0.5]


def test_recent_months_count_back_from_each_snapshot(spark, capsys):
    features = ", ".join(f"1 AS {name}" for name in [*LOGGED, *PLAIN])
    snapshots = spark.sql(f"SELECT 1L AS customer_id, explode(array(DATE'2022-03-01', DATE'2022-05-01')) AS month_start_date, {features}")
    months = spark.sql("SELECT 1L AS customer_id, month, orders FROM VALUES (DATE'2022-01-01', 4L), (DATE'2022-03-01', 2L) AS t(month, orders)")
    inputs = model_inputs(snapshots, months)
    got = inputs.orderBy("month_start_date").select("before_1", "before_2", "before_4", "active", "idle", "ordered").collect()
    assert [tuple(r) for r in got] == [(None, 4, None, 1, 2, True), (None, 2, 4, 2, 2, False)]
    capsys.readouterr()
    inputs.explain()
    assert not any("Join" in line and "month_start_date" in line.split("],")[0] for line in capsys.readouterr().out.splitlines())
