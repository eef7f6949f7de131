"""File stream sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import schema_of


def table_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table folder (files are picked up in arrival order).

    A single local file is accepted too. The file source treats a plain path as
    its base folder, so a file is passed as a glob that matches only itself.
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
