"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import written


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link a node's larger (or its smaller) neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("at"), F.least("at", "low").alias("low") if large else F.col("low"))
    # Joined as structs, the links aren't tied to the partitions of the aggregate, so Spark can split a hot node.
    linked = both.join(lowest, F.struct("a") == F.struct(F.col("at").alias("a")))
    moved = linked.where(F.col("b") > F.col("a")) if large else linked
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        out = out.union(lowest.select(F.col("at").alias("a"), F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node with a link; ``edges`` holds two columns of longs.

    The component is its smallest node. Direction, repeats and links of a node to
    itself don't matter. The links end as one star around each smallest node; each
    round is written to the shared folder, so a lost executor costs one round.
    """
    a, b = edges.columns
    larger = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    larger = written(larger.distinct(), name)
    before = None
    while True:
        state = larger.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return larger.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                larger.select("b", "b").distinct())
        before = state
        larger = written(_star(_star(larger, large=True), large=False), name)
