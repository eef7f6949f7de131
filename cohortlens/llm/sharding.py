"""Assign rows to shards by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import numbered, with_rank

SHARDS = 16


def _jump(key: Column, shards: int) -> Column:
    """struct(shard, next): the last shard below ``shards`` that the key jumps to, and its next jump."""

    def step(state: Column, shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 33) + 1) / F.lit(float(1 << 31))
        jumped = F.struct(shard.alias("shard"), F.floor((shard + 1) / draw).cast("long").alias("next"))
        return F.when(shard == state["next"], jumped).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), start, step)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, from 0.

    A key's jumps are the same for any number of shards, so a further shard takes
    its share of the keys from all others and moves nothing else. Keys are spread
    evenly; a null key counts as one key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    return _jump(key, shards)["shard"].cast("int")


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` (place in the shard, from 0).

    Equal keys share a shard. Repeated rows each get a slot; an empty table gives
    an empty result. Columns of these three names are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    jump = _jump(F.col(key), shards)
    placed = df.drop("slot").withColumn("_jump", jump).withColumns({
        "shard": F.col("_jump.shard").cast("int"),
        "grown_shard": F.when(F.col("_jump.next") == shards, shards).otherwise(F.col("_jump.shard")).cast("int"),
    }).drop("_jump")
    return with_rank(numbered(placed, "shards", F.col("shard")), F.col("shard"), "slot").drop("row_id")


def document_shards_job(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Spread the documents over shards by ``doc_id``, with the size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_rows(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
