"""Connected components by contraction: linked nodes are merged until no link is left."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_nodes(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, group) for every node with a link to another; nodes share a group if links connect them.

    ``links`` holds two columns of longs. In every round, each node moves to one of
    its neighbours or stays, whichever has the lowest hash. New hashes in every
    round make the links shrink by a constant share, so a chain takes rounds with
    the logarithm of its length. ``keep`` saves a table between rounds.
    """
    links = keep(links.toDF("a", "b").where("a <> b").distinct())
    groups = None
    turn = 0
    while not links.isEmpty():
        def order(node: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), node).alias("hash"), F.col(node).alias("to"))

        both = links.union(links.select("b", "a"))
        moves = keep(both.groupBy("a").agg(F.min(order("b")).alias("low")).select(
            F.col("a").alias("node"), F.least("low", order("a"))["to"].alias("to")))
        if groups is None:
            groups = moves.toDF("node", "group")
        else:
            groups = keep(groups.join(moves.toDF("group", "to"), "group", "left").select(
                "node", F.coalesce("to", "group").alias("group")))
        links = keep(
            links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
            .where("to_a <> to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct())
        turn += 1
    return links.toDF("node", "group") if groups is None else groups
