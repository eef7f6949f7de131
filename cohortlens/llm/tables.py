"""Shared steps of the corpus jobs: written intermediate tables and distributed numbering."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.relational import small_dimension
from cohortlens.session import checkpoint_root, output_root

ROW_ID = "row_id"
#: Runs of equal groups, of some 50 bytes each, that are sent to all executors.
BROADCAST_RUNS = 1_000_000


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the cluster's shared checkpoint folder (else beside the job outputs)."""
    root = checkpoint_root(spark) or f"{output_root(spark)}/scratch"
    return f"{root}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: later stages reread files that outlive any executor,
    and values such as row numbers stay as they were written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, group: Column | None = None) -> DataFrame:
    """``df`` written with a unique ``row_id``, so that repeated or null keys stay apart.

    With ``group``, each task numbers the rows of a group one after the other, for ``with_rank``.
    """
    rows = df if group is None else df.sortWithinPartitions(group)
    return written(rows.withColumn(ROW_ID, F.monotonically_increasing_id()), name)


def with_rank(rows: DataFrame, group: Column, rank: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps; ``rows`` come from ``numbered`` with the same group.

    The rows that one task wrote of a group are a run with successive ids, which
    starts where the runs before it end. So the rank is the id plus a number known
    for each run, and no row is moved or sorted for it while the runs are few
    enough to broadcast.
    """
    run = F.shiftright(F.col(ROW_ID), 33)
    # In a struct, null is a key like any other.
    rows = rows.withColumns({"_group": F.struct(group.alias("key")), "_run": run})
    runs = rows.groupBy("_group", "_run").agg(F.count("*").alias("_n"), F.min(ROW_ID).alias("_first"))
    before = Window.partitionBy("_group").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_group").alias("_g"), F.col("_run").alias("_r"),
                       (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (
        rows.join(small_dimension(runs, BROADCAST_RUNS), (F.col("_group") == F.col("_g")) & (F.col("_run") == F.col("_r")))
        .withColumn(rank, F.col(ROW_ID) + F.col("_shift"))
        .drop("_group", "_run", "_g", "_r", "_shift")
    )
