"""Reads and writes: declared schemas, quarantine split, JDBC round trip, bound SQL parameters."""

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from cohortlens.plans.publishing import append_table, overwrite_stamped, stamped_append_tables, write_jdbc
from cohortlens.sources.tables import conform, jdbc_scan, parameterized_query, read_table


def test_read_table_uses_declared_types(spark, sf001):
    df = read_table(spark, sf001, "spot_orders")
    assert dict(df.dtypes)["order_ts"] == "timestamp_ntz"
    assert dict(df.dtypes)["order_id"] == "bigint"


def test_conform_tags_failed_checks(spark):
    # Rows are made up for the test; the second and third break NOT NULL rules.
    df = spark.createDataFrame([(1, 10), (None, 11), (3, None)], "id long, customer_id long")
    df = df.withColumn("entry_date", F.lit(date(2022, 1, 1))).withColumn("entry_type", F.lit("invoice"))
    df = df.withColumnRenamed("id", "entry_id")
    good, bad = conform(df, "ledger_entries")
    assert good.count() == 1
    assert sorted(r.failed_check for r in bad.collect()) == ["customer_id is null", "entry_id is null"]


def test_jdbc_round_trip_in_memory_derby(spark):
    # Embedded in-memory Derby runs inside the JVM: no server, no port.
    url = "jdbc:derby:memory:cohortlens_test;create=true"
    df = spark.createDataFrame([(i, f"r{i}") for i in range(1, 101)], "id int, name string")
    write_jdbc(df, url, "regions_copy", mode="overwrite", batch_size=7,
               properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = jdbc_scan(spark, url, "regions_copy", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
                     partition_column="id", lower_bound=1, upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_parameterized_query_binds_values(spark, sf001):
    orders = read_table(spark, sf001, "spot_orders")
    sql = "SELECT count(DISTINCT order_id) AS n FROM o WHERE order_date >= :start AND order_date < :end"
    n = parameterized_query(spark, sql, {"o": orders}, start=date(2022, 1, 1), end=date(2022, 2, 1)).first().n
    want = orders.where("order_date >= '2022-01-01' AND order_date < '2022-02-01'").select("order_id").distinct().count()
    assert n == want


def test_append_and_stamped_sinks(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    p = os.path.join(scratch_dir, "t")
    append_table(df, p)
    append_table(df, p)
    assert spark.read.parquet(p).count() == 4
    stamp = datetime(2022, 8, 5, 6, 0)
    stamped_append_tables({"x": df, "y": df.limit(1)}, os.path.join(scratch_dir, "s"), stamp)
    for name, n in (("x", 2), ("y", 1)):
        got = spark.read.parquet(os.path.join(scratch_dir, "s", name))
        assert got.count() == n and got.select("created_at").distinct().count() == 1
    o = os.path.join(scratch_dir, "o")
    overwrite_stamped(df, o, stamp)
    overwrite_stamped(df, o, stamp)
    assert spark.read.parquet(o).count() == 2
