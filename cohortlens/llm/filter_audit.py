"""What each filter removes, in every order in which a set of filters can run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.quality import words_of
from cohortlens.llm.tables import written

FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters A to D.

    A: under 50 words; B: under 65 distinct words per 100; C: over 5 capitals
    A-Z per 100 characters; D: a character of ``#$%&*|``. An empty text fails A alone.
    """
    words = words_of(text)
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_cells(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """Documents counted by part and by the set of filters that they fail.

    Returns part, failed (bit i for filter i), documents, good and toxic. Filter E,
    the fifth, fails a text that also stands under a smaller key anywhere in
    ``docs``; null keys come last, and one of several rows with the smallest key
    counts as the first. A null text is empty, a null part the empty string. A
    document is good or toxic if any of its labels says so.

    Equal texts fail the same other filters, so it is enough to count them by
    part and label and to find the first of them. Nothing is joined on the text,
    and a text with any number of copies is a few rows after the map-side sums.
    """
    marked = labels.groupBy(F.col(key).alias("_key")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    body = F.coalesce(F.col(text), F.lit(""))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(body))), F.lit(0))
    rows = docs.select(F.col(key).alias("_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       failed.alias("failed"), F.unhex(F.sha2(body, 256)).alias("digest"))
    kind = ["part", "failed", "good", "toxic"]
    equal = written(
        rows.join(marked, F.col("_id") == F.col("_key"), "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("digest", *kind)
        .agg(F.count("*").alias("n"), F.min(F.struct(F.col("_id").isNull().alias("none"), "_id")).alias("first")),
        "equal-texts")
    repeated = 1 << FILTERS.index("E")
    first = equal.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("row")).select("row.*")
    moved = first.select(*kind, F.explode(F.array(
        F.struct(F.lit(repeated).alias("bit"), F.lit(-1).cast("long").alias("n")),
        F.struct(F.lit(0).alias("bit"), F.lit(1).cast("long").alias("n")))).alias("to"))
    counted = equal.select(*kind, F.lit(repeated).alias("bit"), "n").unionByName(moved.select(*kind, "to.*"))
    return counted.groupBy("part", (F.col("failed") + F.col("bit")).alias("failed")).agg(
        F.sum("n").alias("documents"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("toxic"))


def _steps(cell: Column, orders: Column) -> Column:
    """What each step of each order does to the documents of a cell, as one array of structs of ``COUNTS``."""

    def step(order: Column, bit: Column, at: Column) -> Column:
        before = F.aggregate(F.slice(order, F.lit(1), at), F.lit(0), lambda bits, b: bits.bitwiseOR(b))
        fails = cell["failed"].bitwiseAND(bit) != 0
        gone = cell["failed"].bitwiseAND(before) != 0
        weights = {
            "kept": (~fails & ~gone, "documents"),
            "removed": (fails & ~gone, "documents"),
            "redundant": (fails & gone, "documents"),
            "unique_fails": (cell["failed"] == bit, "documents"),
            "good_lost": (fails & ~gone, "good"),
            "toxic_lost": (fails & ~gone, "toxic"),
        }
        return F.struct(*[F.when(counts, cell[n]).otherwise(0).alias(name) for name, (counts, n) in weights.items()])

    return F.flatten(F.transform(orders, lambda order: F.transform(order, lambda bit, at: step(order, bit, at))))


def audit_orders(cells: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Counts for every part, order of the filters and step, from ``failure_cells``.

    Returns part, filter_order, step (from 1), ``COUNTS`` and shapley, the documents
    that the step's filter removes, summed over all orders. A part has at most one
    cell for each set of filters; each folds over the array of all orders, and the
    results are summed element by element. No cells give no rows.
    """
    ways = list(permutations(range(len(filters))))
    orders = F.lit([[1 << i for i in way] for way in ways])
    names = F.lit(["".join(filters[i] for i in way) for way in ways])
    zeros = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(c) for c in COUNTS]), len(ways) * len(filters))

    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, _steps(cell, orders), lambda a, b: F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS]))

    merged = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    steps = merged.select("part", F.aggregate("cells", zeros, add).alias("steps"))
    rows = steps.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part", F.get(names, F.floor(F.col("at") / len(filters)).cast("int")).alias("filter_order"),
        (F.col("at") % len(filters) + 1).cast("int").alias("step"), "counts.*")
    name = F.substring("filter_order", F.col("step"), F.lit(1))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", name)))


def filter_interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters overlap, for every source and every order of the filters."""
    return audit_orders(failure_cells(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                      spark.read.parquet(f"{data_dir}/labels.parquet")))
