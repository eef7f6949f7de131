"""An idempotent upsert log for streaming aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the complete
current value of every key that changed. ``foreachBatch`` writes those rows into
``<path>/batch_id=<n>`` with a dynamic partition overwrite, so a batch that is
replayed after a failure (same batch id) replaces its own output instead of
adding to it. Readers take, per key, the row of the highest batch id - the
latest value - which is a grouped ``max_by`` and needs no ordering of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """``foreachBatch`` function appending one idempotent partition per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_values(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                  empty_schema: str | None = None) -> DataFrame:
    """Current table: per key, the values written by the latest batch.

    Before the first batch has committed there is no log yet; with
    ``empty_schema`` (DDL of keys and values) an empty table is returned then.
    """
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        if empty_schema is None:
            raise
        return spark.createDataFrame([], empty_schema)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
