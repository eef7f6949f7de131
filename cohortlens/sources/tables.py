"""Reading the input tables.

``read_table`` reads one table of a data folder with its declared schema.
``conform`` splits a frame into rows that satisfy the table's NOT NULL rules and
rejected rows tagged with the failed check, so a job can keep going on the good
rows and write the rest to a quarantine table. ``jdbc_scan`` and
``parameterized_query`` cover the two database-facing reads: a partitioned JDBC
read, and stored SQL run with bound parameters over registered views.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import REQUIRED, schema_of


# The order columns every lifecycle metric reads; validating only these keeps the scan narrow.
ORDER_KEYS = ("order_id", "customer_id", "order_date")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = False,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    With ``validate=True`` rows that break a NOT NULL rule are dropped.
    ``required`` narrows the rule to the columns a job actually uses, so the
    check does not force the scan to read columns the job would prune.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    if validate:
        df, _ = conform(df, name, columns=required)
    return df


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str], validate: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n, validate) for n in names}


def failed_check(name: str, extra: dict[str, Column] | None = None,
                 columns: Iterable[str] | None = None) -> Column:
    """Name of the first check a row fails, or NULL when it passes all."""
    cols = [c for c in REQUIRED[name] if columns is None or c in set(columns)]
    checks: list[tuple[str, Column]] = [(f"{c} is null", F.col(c).isNull()) for c in cols]
    checks += list((extra or {}).items())
    expr = F.lit(None).cast("string")
    for label, bad in reversed(checks):
        expr = F.when(bad, F.lit(label)).otherwise(expr)
    return expr


def conform(df: DataFrame, name: str, extra: dict[str, Column] | None = None,
            columns: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (good rows, rejected rows with a ``failed_check`` column).

    ``extra`` adds named checks: label -> boolean column that is true for a bad row.
    Both outputs are lazy filters of the same scan, so no data is read twice
    unless both are written.
    """
    tagged = df.withColumn("failed_check", failed_check(name, extra, columns))
    good = tagged.where(F.col("failed_check").isNull()).drop("failed_check")
    bad = tagged.where(F.col("failed_check").isNotNull())
    return good, bad


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table or a ``(subquery) alias`` over JDBC.

    With a numeric ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one cursor through a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def parameterized_query(spark: SparkSession, sql_text: str, views: dict[str, DataFrame], **params) -> DataFrame:
    """Run stored SQL with named parameter markers (``:start_date``) over frames.

    Parameters are bound, never pasted into the text, so values cannot change the
    statement. The frames are registered as temporary views under the given names.
    """
    for view_name, frame in views.items():
        frame.createOrReplaceTempView(view_name)
    return spark.sql(sql_text, args=params)
