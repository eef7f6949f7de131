"""Exact distributed percentiles against Spark's single-buffer percentile, on generated rows."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.percentiles import exact_median, exact_percentiles

PS = [0.1, 0.25, 0.5, 0.75, 0.9]


@pytest.mark.parametrize("buckets,direct_limit", [(1, 0), (4, 0), (64, 0), (64, 5), (64, 10_000)])
def test_matches_percentile_with_a_hot_group_ties_and_nulls(spark, buckets, direct_limit):
    rnd = random.Random(7)
    rows = [(0, float(rnd.randint(0, 300))) for _ in range(5000)]           # hot group with many ties
    rows += [(g, rnd.choice([None, rnd.random() * 100])) for g in range(1, 60) for _ in range(rnd.randint(1, 9))]
    rows += [(99, None)]                                                     # only NULLs: no row
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n_values, [round(x, 9) for x in r.cuts])
           for r in exact_percentiles(df, ["g"], "v", PS, buckets=buckets, direct_limit=direct_limit).collect()}
    want = {r.g: (r.n, [round(x, 9) for x in r.p])
            for r in df.where("v IS NOT NULL").groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", PS).alias("p")).collect()}
    assert got == want


def test_weighted_median(spark):
    df = spark.createDataFrame([(1, 1.0, 2), (1, 2.0, 1), (1, 10.0, 1), (2, 5.0, 3)], "g int, v double, w long")
    for limit in (0, 100):
        got = {r.g: r.median for r in exact_median(df, ["g"], "v", weight_col="w", direct_limit=limit).collect()}
        assert got == {1: 1.5, 2: 5.0}


def test_ranks_are_whole_numbers(spark):
    """Rank 63 of 91 values is exact, though 90 * 0.7 is less than 63 in binary fractions."""
    df = spark.createDataFrame([(1, 0.59 + i) for i in range(91)], "g int, v double")
    for limit in (0, 10_000):
        assert exact_percentiles(df, ["g"], "v", [0.7], direct_limit=limit).first().cuts == [63.59]


def test_a_hot_group_is_split_over_tasks(spark):
    """Without broadcasts, no join leaves a group with most of the values to one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    rows = spark.range(0, 400_000, 1, 8).selectExpr("if(id % 10 < 9, 1, id % 500) g", "cast(id * 7919 % 399989 as double) v")
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = exact_percentiles(rows, ["g"], "v", [0.5])
        hot = next(r for r in found.collect() if r.g == 1)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    assert hot.cuts[0] == rows.where("g = 1").selectExpr("percentile(v, 0.5)").first()[0]
    assert "skew=true" in plan
