"""Mix sources to target weights with a Pfair timetable of row blocks (Baruah et al., 1996)."""

from __future__ import annotations

import heapq
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import numbered, with_rank
from cohortlens.operators.relational import small_dimension

#: Blocks of a timetable, about; longer mixes have longer blocks.
BLOCKS = 1 << 17
BROADCAST_SOURCES = 200_000
#: Smoothed shares are whole numbers of about this sum.
SHARES = 1 << 60


def timetable(weights: list[int], needed: list[int]) -> list[int]:
    """Which source takes each slot, until every source has had the blocks that it needs.

    With share w = weight / sum of weights, block k of a source is released at slot
    floor(k / w) and due by slot ceil((k + 1) / w). Of the released blocks, each
    slot takes the one due first. So after any number of slots, every source has
    less than one block more or less than its share of them.
    """
    whole, left = sum(weights), sum(n > 0 for n in needed)
    served = [0] * len(weights)
    waiting, ready, order = [(0, i) for i in range(len(weights))], [], []
    while left:
        while waiting and waiting[0][0] <= len(order):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(served[i] + 1) * whole // weights[i]), i))
        _, i = heapq.heappop(ready)
        order.append(i)
        served[i] += 1
        left -= served[i] == needed[i]
        heapq.heappush(waiting, (served[i] * whole // weights[i], i))
    return order


def source_shares(counts: DataFrame, weights: dict[str, int] | None, smoothing: float) -> DataFrame:
    """Add share, a source's part of the mix, to (source, n).

    A source that ``weights`` doesn't name is an error rather than a silent loss.
    """
    if not weights:
        size = F.pow(F.col("n").cast("double"), F.lit(smoothing))
        total = counts.select(F.sum(size)).scalar()
        return counts.withColumn("share", size / total)
    if min(weights.values()) < 1:
        raise ValueError("weights are whole numbers of at least 1")
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    missing = F.raise_error(F.concat(F.lit("no target weight for source "), F.coalesce("source", F.lit("null"))))
    found = F.when(F.col("source").isNotNull(), F.try_element_at(known, F.col("source")))
    weighted = counts.withColumn("share", F.coalesce(found, missing.cast("int")).cast("double"))
    return weighted.withColumn("share", F.col("share") / weighted.select(F.sum("share")).scalar())


def mix_sources(df: DataFrame, source: str = "source", weights: dict[str, int] | None = None,
                smoothing: float = 0.7, block_rows: int | None = None, length: str | None = None,
                blocks: int = BLOCKS) -> DataFrame:
    """Interleave the rows of all sources so that each source has its target share.

    That is its part of ``weights``, or else of all row counts to the power ``smoothing``.

    The mix is as long as it must be for every row to occur: sources that are scarce
    against their share come round again, and ``epoch`` counts their passes from 0.
    ``position`` is the place in the mix, without gaps. Rows are taken in blocks of
    ``block_rows``, by default one row while that gives no more than about ``blocks``
    blocks. Each source is less than one block away from its share after any block
    of the mix. With ``length``, a column of that name holds the number of places in the mix.

    The driver makes the timetable, from the counts of all sources whose part of the
    mix fills a block. Smaller sources can't be a block away from their share, however
    many they are: those of about equal size take turns as one, in blocks of their own.

    Null is a source of its own. Repeated rows are separate rows. An empty table
    gives an empty mix. Columns named ``position`` or ``epoch`` are replaced, all others kept.
    """
    kept = [c for c in df.columns if c not in ("position", "epoch")]
    rows = df.select(F.struct(*kept).alias("_kept"), F.struct(F.col(source).alias("source")).alias("_source"))
    turns = source_shares(df.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n")), weights, smoothing)
    total = turns.agg(F.max(F.col("n") / F.col("share"))).first()[0] or 0.0
    size = block_rows or max(1, -(-int(total) // blocks))
    # Small sources of about equal size also repeat about equally often.
    small = F.lit(not weights) & (F.col("share") * total < size)
    turns = turns.select(F.struct("source").alias("_of"), "n", "share", F.when(
        small, F.floor(F.log2(F.col("n").cast("double")))).alias("_pool"))
    rows = rows.join(small_dimension(turns.select("_of", "_pool"), BROADCAST_SOURCES), F.col("_source") == F.col("_of"))
    entry = F.struct("_pool", F.when(F.col("_pool").isNull(), F.col("_source")).alias("own"))

    own = turns.where("_pool is null").select("_of.source", "n", "share").orderBy(F.desc("share"), "source").collect()
    pools = turns.groupBy("_pool").agg(F.sum("n"), F.sum("share")).where("_pool is not null").orderBy("_pool").collect()
    # The pools are one source of the timetable: all that each holds of the mix, one pool after the other.
    held = [max(n, round(share * total)) for _, n, share in pools]
    shares = [x.share for x in own] + [sum(share for _, _, share in pools)] * bool(pools)
    order = timetable([max(1, round(share * SHARES)) for share in shares],
                      [-(-x.n // size) for x in own] + [-(-sum(held) // size)] * bool(pools))
    served = Counter(order)
    entries = df.sparkSession.createDataFrame(
        [((None, (x.source,)), i, x.n, 0, served[i] * size) for i, x in enumerate(own)]
        + [((pool, None), len(own), n, sum(held[:i]), sum(held[:i + 1])) for i, (pool, n, _) in enumerate(pools)],
        f"_e struct<_pool: long, own: struct<source: {df.schema[source].dataType.simpleString()}>>, "
        "_i int, _n long, _first long, _end long")

    slots = df.sparkSession.range(1 if order else 0).select(
        F.posexplode(F.split(F.lit(",".join(map(str, order))), ",")).alias("_slot", "_who"))
    slots = slots.withColumn("_turn", F.row_number().over(Window.partitionBy("_who").orderBy("_slot")) - 1)
    filled = F.when(F.col("_who") == len(own), F.greatest(F.lit(0), F.least(
        F.lit(size), sum(held) - F.col("_turn") * size))).otherwise(size)
    before = Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as blocks
    slots = slots.select(F.col("_who").cast("int").alias("_who"), "_turn",
                         F.coalesce(F.sum(filled).over(before), F.lit(0)).alias("_start"))

    ranked = with_rank(numbered(rows.withColumn("_entry", entry), "mix", F.col("_entry")), F.col("_entry"), "_rank")
    place = F.explode(F.sequence(F.col("_first") + F.col("_rank"), F.col("_end") - 1, F.col("_n")))
    placed = ranked.join(small_dimension(entries, BROADCAST_SOURCES),
                         F.col("_entry") == F.col("_e")).withColumn("_place", place)
    places = sum(size for i in order if i < len(own)) + sum(held)
    return placed.join(
        small_dimension(slots, 2 * BLOCKS), (F.col("_i") == F.col("_who")) & (F.floor(F.col("_place") / size) == F.col("_turn"))
    ).select(
        "_kept.*", (F.col("_start") + F.col("_place") % size).cast("long").alias("position"),
        F.floor((F.col("_place") - F.col("_first")) / F.col("_n")).cast("int").alias("epoch"),
        *([F.lit(places).cast("long").alias(length)] if length else []))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents, with large sources toned down by smoothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents in mixed order, repeated where their source needs it.

    Written as files, they stand in that order from the first row of the first file on.
    """
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = mix_sources(docs, length="_length")
    file = F.floor(F.col("position") * files / F.col("_length")).cast("int")
    return mixed.repartitionById(files, file).sortWithinPartitions("position").select(*docs.columns)
