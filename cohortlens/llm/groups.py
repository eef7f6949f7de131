"""Compare rows within groups of any size: bounded blocks, whole groups, links without pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.tables import written

BLOCK_ROWS = 512
#: About as many members of a large group meet all others at once.
SPEAKERS = 16
PAIRS_AT_ONCE = 100_000


def in_blocks(rows: DataFrame, group: str, member: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal groups of two rows or more into parts in which every pair of members meets once.

    A group is split into blocks of about ``block_rows`` by a hash of ``member``,
    and there is a part for each two blocks. So no part holds more than about two
    blocks, though a group may be of any size. Adds ``part`` (long, the group and
    its two blocks) and ``side`` (the row's block in parts of two blocks, else -1:
    rows of one side don't meet there). Rows of groups of one are left out.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows)
    own = F.pmod(F.xxhash64(F.lit(7), member), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    placed = rows.join(sizes, group).withColumn("_own", own).withColumn("_other", other)
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return placed.withColumns({
        "part": F.when(blocks == 1, F.col(group)).otherwise(F.xxhash64(group, low, high)),
        "side": F.when(low == high, -1).otherwise(F.col("_own")).cast("int"),
    }).drop("_n", "_own", "_other")


def linked_groups(rows: DataFrame, group: str, member: str, compare: Callable[[DataFrame], DataFrame], name: str,
                  block_rows: int = BLOCK_ROWS, load: Column | None = None) -> DataFrame:
    """(node, component) over the links between members of the same group, without comparing all pairs.

    ``compare`` takes (member, part, side) and returns the links it finds within
    parts as two columns of longs. First each member meets its block of about
    ``block_rows`` and a few speakers of its group. In a group of near copies, this
    links nearly all. Two members that are linked by then needn't meet. So only
    members outside the largest component of their group are compared with the
    whole group, which finds every link that is left. A group of n members of
    which r are left costs about n + n * r / ``block_rows`` rows. ``load`` tells
    for how many rows of a block a large member counts, 1 by default.
    """
    rows = rows.select(group, member, (F.lit(1.0) if load is None else F.greatest(load, F.lit(1.0))).alias("_load"))
    sizes = written(rows.groupBy(group).agg(
        F.count("*").alias("_n"), F.ceil(F.sum("_load") / block_rows).alias("_blocks")).where("_n > 1"), f"{name}-sizes")
    own = F.pmod(F.xxhash64(F.lit(7), member), "_blocks")
    speaks = F.pmod(F.xxhash64(F.lit(8), member), "_n") < SPEAKERS
    every = F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    near = rows.join(sizes, group).withColumn("_block", F.explode(F.when(speaks, every).otherwise(F.array(own))))
    found = connected_components(compare(near.select(
        member, F.xxhash64(group, "_block").alias("part"), F.lit(-1).alias("side"))), name)

    large = rows.join(sizes.where("_blocks > 1"), group).join(
        found.toDF("_node", "_found"), F.col(member) == F.col("_node"), "left")
    large = written(large.select(group, member, "_load", "_blocks", F.coalesce("_found", member).alias("_component")),
                    f"{name}-large")
    joined = large.groupBy(group, "_component").agg(F.sum("_load").alias("_size"))
    unfinished = written(joined.groupBy(group).agg(
        F.max_by("_component", F.struct("_size", "_component")).alias("_largest"), F.count("*").alias("_parts"),
        F.ceil((F.sum("_size") - F.max("_size")) / block_rows).alias("_left_blocks")).where("_parts > 1"), f"{name}-left")
    if unfinished.isEmpty():
        return found
    members = large.join(unfinished, group)
    whole = members.select(group, member, own.alias("_block"), F.lit(0).alias("side"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("_left_blocks") - 1)).alias("_left_block"))
    left = members.where("_component <> _largest").select(
        group, member, F.explode(every).alias("_block"), F.lit(1).alias("side"),
        F.pmod(F.xxhash64(F.lit(9), member), "_left_blocks").alias("_left_block"))
    rest = whole.union(left.select(group, member, "_block", "side", "_left_block"))
    return connected_components(found.toDF("a", "b").union(
        compare(rest.select(member, F.xxhash64(group, "_block", "_left_block").alias("part"), "side"))), name)


def by_part(rows: DataFrame, key: str | Column = "part") -> DataFrame:
    """The rows of each part next to each other in one partition."""
    return rows.repartition(key).sortWithinPartitions(key)


def whole_parts(batches: Iterator[pd.DataFrame], key: str = "part") -> Iterator[pd.DataFrame]:
    """Rebatch sorted rows so that no part is cut between two batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch[key].iloc[-1]
        cut = int(np.searchsorted((batch[key] == last).to_numpy(), True))
        if cut or (held and held[-1][key].iloc[-1] != last):
            done = pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
            held = []
            yield done
        held.append(batch.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def pairs_in_parts(part: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs i < j of rows that meet in a part, some at a time. ``part`` is sorted."""
    ends = np.searchsorted(part, part, side="right")
    after = ends - np.arange(len(part)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    at = 0
    while at < len(part):
        to = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, side="right")) - 1)
        n = after[at:to]
        i = np.repeat(np.arange(at, to), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(total[at:to] - total[at], n)
        meet = (side[i] < 0) | (side[i] != side[j])
        yield i[meet], j[meet]
        at = to


def roots(n: int, i: np.ndarray, j: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches over the links i - j and those of ``known``."""
    root = np.arange(n) if known is None else known.copy()
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
    return root
