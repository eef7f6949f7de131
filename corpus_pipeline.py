"""From raw documents to packed training sequences, each stage written before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.mixing import mixed_documents
from cohortlens.llm.near_text import distinct_documents
from cohortlens.llm.packing import packed_stage
from cohortlens.llm.quality import good_documents
from cohortlens.llm.tables import written

STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
