"""Near-duplicate documents by MinHash banding (Broder, 1997) and checks on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.groups import by_part, linked_groups, pairs_in_parts, roots, whole_parts
from cohortlens.llm.tables import numbered, written

SHINGLE_WORDS = 5
PERCENT = 85
#: The corpus to train on keeps one of all documents that are this much alike.
CORPUS_PERCENT = 80
#: Minima in a band.
ROWS = 7
#: Signatures estimate the similarity with a deviation of at most 0.023; pairs four and more of these below are no candidates.
MARGIN = 0.1
BROADCAST_ROWS = 200_000
#: Longer documents count for more than one when texts are compared.
USUAL_SHINGLES = 2000

_MIX = np.random.default_rng(20_240_101).integers(0, 1 << 63, ROWS + 2, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bands_for(percent: int) -> int:
    """So many bands that a pair of this similarity shares none at most once in a million times."""
    return math.ceil(math.log(1e-6) / math.log(1 - min(percent / 100, 0.99) ** ROWS))


@cache
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20_240_102)
    factors, shifts = random.integers(0, 1 << 32, (2, n), dtype=np.uint32)
    return factors | np.uint32(1), shifts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX[0]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words, ASCII letters in lower case.

    A text of fewer words has one shingle, and one without words none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * _STEP + hashes[k:k + len(runs)]
    return np.unique(_mixed(runs))


def minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least value of each of ``n`` universal hash functions over the set."""
    factors, shifts = _hash_functions(n)
    low = np.full(n, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(low, (short[at:at + 512] * factors[:, None] + shifts[:, None]).min(axis=1), out=low)
    return low


def _signatures(percent: int) -> Callable:
    n_bands = bands_for(percent)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sets = [shingle_set(t.as_py() or b"") for t in batch.column("text")]
            lows = np.stack([minima(s, n_bands * ROWS) for s in sets])
            band = np.arange(n_bands, dtype=np.uint64) * _MIX[1]
            bands = _mixed((lows.reshape(-1, n_bands, ROWS) * _MIX[2:]).sum(axis=2, dtype=np.uint64) + band)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([low.astype(np.uint8).tobytes() for low in lows], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * n_bands),
                                         pa.array(bands.view(np.int64).ravel())),
            ], names=["doc_id", "text_hash", "digest", "n_shingles", "signature", "bands"])

    return signatures


def _likely_links(percent: int) -> Callable:
    """Links between rows of a bucket whose signatures agree enough, as stars."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_parts(batches):
            sizes, ids = rows["n_shingles"].to_numpy(), rows["row_id"].to_numpy()
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
            root = np.arange(len(rows))
            for i, j in pairs_in_parts(rows["part"].to_numpy(), rows["side"].to_numpy()):
                small, large = np.minimum(sizes[i], sizes[j]), np.maximum(sizes[i], sizes[j])
                near = (root[i] != root[j]) & (100 * small >= percent * large)
                i, j = i[near], j[near]
                alike = (signatures[i] == signatures[j]).mean(axis=1) >= percent / 100 - MARGIN
                root = roots(len(rows), i[alike], j[alike], root)
            yield _stars(ids, root)

    return links


def _stars(ids: np.ndarray, root: np.ndarray) -> pd.DataFrame:
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each two sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[item] > 1
    owner, item = owner[shared], (np.cumsum(count > 1) - 1)[item[shared]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    both = np.zeros((n, n), np.float32)
    for at in range(0, int(item[-1]) + 1 if len(item) else 0, 4096):
        some = slice(*np.searchsorted(item, [at, at + 4096]))
        has = np.zeros((n, 4096), np.float32)
        has[owner[some], item[some] - at] = 1
        both += has @ has.T
    return both


def _confirmed_links(percent: int) -> Callable:
    """Links between documents of a likely group that hold on their full shingle sets, as stars."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_parts(batches):
            for _, part in rows.groupby("part", sort=False):
                sets = [shingle_set(t) for t in part["text"]]
                own = [xxhash.xxh3_128_digest(s.tobytes()) == d for s, d in zip(sets, part["digest"])]
                sets, ids = [s for s, ok in zip(sets, own) if ok], part["row_id"].to_numpy()[own]
                if len(sets) > 1:
                    both, sizes = _overlaps(sets), np.asarray([len(s) for s in sets], np.float32)
                    either = sizes[:, None] + sizes - both
                    yield _stars(ids, roots(len(sets), *np.nonzero(np.triu(100 * both >= percent * either, 1))))

    return links


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` % alike.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, text_hash, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (doc_id = component_id). Texts with equal sets count once in
    the search, whatever their number. Texts without words, null ones included,
    link with nothing. Repeated rows get equal results. A null doc_id is never the
    smallest unless its group has no other.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("binary").alias("text")
    signed = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text).mapInArrow(
        _signatures(percent), "doc_id long, text_hash long, digest binary, n_shingles long, signature binary, bands array<long>",
    ), "signatures")
    classes = numbered(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "classes")

    def likely_links(parts: DataFrame) -> DataFrame:
        candidates = parts.join(classes.select("row_id", "n_shingles", "signature"), "row_id")
        return by_part(candidates).mapInPandas(_likely_links(percent), "a long, b long")

    buckets = classes.select("row_id", F.explode("bands").alias("band"))
    likely = linked_groups(buckets, "band", "row_id", likely_links, "likely")

    members = written(likely.join(classes.select("row_id", "digest", "first_id", "n_shingles"), F.col("node") == F.col("row_id"))
                      .select("row_id", "component", "digest", "first_id", "n_shingles"), "members")
    few = members.count() <= BROADCAST_ROWS
    texts = docs.select("doc_id", text).join(
        F.broadcast(members) if few else members, F.col("doc_id").eqNullSafe(F.col("first_id")))

    def confirmed_links(parts: DataFrame) -> DataFrame:
        placed = texts.select("row_id", "digest", "text").join(parts, "row_id")
        return by_part(placed).mapInPandas(_confirmed_links(percent), "a long, b long")

    linked = linked_groups(members, "component", "row_id", confirmed_links, "linked",
                           load=F.col("n_shingles") / USUAL_SHINGLES)

    named = linked.join(classes.select("row_id", "first_id"), F.col("node") == F.col("row_id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labels = classes.select("digest", "row_id", "first_id").join(
        linked.join(smallest, "component").select(F.col("node").alias("row_id"), "smallest"), "row_id", "left")
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "digest")
        .join(labels.select("digest", F.coalesce("smallest", "first_id").alias("_component")), "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "text_hash", "n_shingles", "component_id", "kept")
    )


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).drop("text_hash")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group, repeated rows once."""
    kept = near_duplicates(docs, CORPUS_PERCENT).where("kept").select(
        F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    keyed = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-1)), "_hash": F.xxhash64("text")})
    once = keyed.join(kept, ["_id", "_hash"]).groupBy("_id", "_hash").agg(
        *[F.first(c).alias(c) for c in docs.columns])
    return once.select(*docs.columns)
