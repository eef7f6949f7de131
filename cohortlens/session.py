"""Spark session defaults and shared storage locations.

``build_session`` applies the settings the metric jobs are tuned for (adaptive
execution with skew-join splitting and partition coalescing, UTC session time,
no web UI). ``output_root`` and ``checkpoint_root`` resolve where jobs write
tables and cut lineage: from the session's settings, so on a cluster they point
at the shared storage the cluster is configured with.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cohortlens.output.dir"

DEFAULT_CONFS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  confs: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONFS, **(confs or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``cohortlens.output.dir``, else the warehouse dir."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_output(spark: SparkSession, data_dir: str, name: str) -> str:
    """Default output folder of a job: under ``output_root``, keyed by the input folder.

    Keying by the input keeps outputs of different data folders apart, so a
    resumable job never mistakes another input's partitions for finished work.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/cohortlens/{key}/{name}"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` / ``setCheckpointDir``), if set."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return d.rstrip("/") if d else None
