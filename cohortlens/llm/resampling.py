"""Draw the documents that look most like a target set, by importance weights over hashed n-grams."""

from __future__ import annotations

import math
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlens.llm.tables import numbered, with_rank, written

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: n-grams interned at once; longer batches and texts take several rounds.
BLOCK = 1 << 18

#: ASCII letters and digits, and all bytes of other characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Interned(NamedTuple):
    """The distinct n-grams of a block: their buckets and counts, and the place there of each occurrence."""

    bucket: np.ndarray
    count: np.ndarray
    occurrence: np.ndarray


def intern(grams: list[bytes], buckets: int) -> Interned:
    """Look up all n-grams at once in an open-addressed table.

    The table is at most half full. An n-gram starts at the slot that its xxhash64
    names and goes on to the next slot while it finds another n-gram there; both
    the hash and the bytes must be equal to share a slot.
    """
    n = len(grams)
    texts = np.empty(n, object)
    texts[:] = grams
    keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, n)
    mask = (1 << (2 * n).bit_length()) - 1
    owner = np.full(mask + 1, -1, np.int64)  # the occurrence that a slot holds
    slot = (keys & np.uint64(mask)).astype(np.int64)
    left = np.arange(n)
    while len(left):
        at = slot[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]  # of several that claim a slot, one gets it
        holder = owner[at]
        equal = keys[holder] == keys[left]
        equal[equal] = texts[holder[equal]] == texts[left[equal]]
        left = left[~equal]
        slot[left] = (slot[left] + 1) & mask
    used = np.flatnonzero(owner >= 0)
    place = np.empty(mask + 1, np.int64)
    place[used] = np.arange(len(used))
    occurrence = place[slot]
    bucket = np.fromiter((zlib.crc32(g) % buckets for g in texts[owner[used]]), np.int64, len(used))
    return Interned(bucket, np.bincount(occurrence, minlength=len(used)), occurrence)


def grams_of(text: str | None, longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` words, joined by a space; A-Z are lower-cased, null has none."""
    words = map(itemgetter(0), _WORD.finditer((text or "").encode().lower()))
    if longest == 1:
        return words
    return _runs(words, longest)


def _runs(words: Iterable[bytes], longest: int) -> Iterator[bytes]:
    last: deque[bytes] = deque(maxlen=longest)
    for word in words:
        last.append(word)
        run = list(last)
        for start in range(len(run)):
            yield b" ".join(run[start:])


def blocks(texts: Iterable[str | None], longest: int, buckets: int,
           size: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray, Interned]]:
    """(text numbers, first occurrence of each, interned n-grams) of up to ``size`` n-grams at a time.

    A text may go on in the next block; texts without n-grams are in none.
    """
    grams, of, first = [], [], []
    for i, text in enumerate(texts):
        rest = grams_of(text, longest)
        while True:
            begun = len(grams)
            grams.extend(islice(rest, size - begun))
            if len(grams) > begun:
                of.append(i)
                first.append(begun)
            if len(grams) < size:
                break
            yield np.asarray(of), np.asarray(first), intern(grams, buckets)
            grams, of, first = [], [], []
    if grams:
        yield np.asarray(of), np.asarray(first), intern(grams, buckets)


def bucket_counts(df: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n) over the n-grams of all texts; a task sends at most one row for each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in blocks((t.as_py() for t in batch.column(0)), longest, buckets):
                np.add.at(total, found.bucket, found.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(raw: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> np.ndarray:
    """1000 times the log of how much more often the target falls into each bucket, one added to each count."""
    s_all, t_all = sum(raw.values()), sum(target.values())
    return np.asarray([
        math.floor(1000 * math.log((target.get(b, 0) + 1) * (s_all + buckets) / ((raw.get(b, 0) + 1) * (t_all + buckets))))
        for b in range(buckets)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str, text: str = "text", longest: int = LONGEST) -> DataFrame:
    """``key``, n_features, n_words and weight, the floored mean gain of the n-grams of each text (0 without any)."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = np.zeros((2, batch.num_rows), np.int64)
            for of, first, found in blocks((t.as_py() for t in batch.column(1)), longest, len(gains)):
                gained = gains[found.bucket][found.occurrence]
                sums[of] += np.add.reduceat(gained, first)
                sizes[of] += np.diff(first, append=len(gained))
            words = sizes if longest == 1 else np.asarray(
                [sum(1 for _ in grams_of(t.as_py(), 1)) for t in batch.column(1)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(words), pa.array(sums // np.maximum(sizes, 1))],
                names=["key", "n_features", "n_words", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        score, f"key {kind}, n_features long, n_words long, weight long").withColumnRenamed("key", key)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", longest: int = LONGEST,
             buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = DRAWN_PERCENT,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, in proportion to their likeness to ``target``.

    Returns ``key``, n_features, weight, score and rank: 1 for the highest score,
    null for documents not drawn, ties to the smaller key. score is the weight plus
    Gumbel noise that ``seed`` and the key decide, so the highest scores are a draw
    without replacement by weight. Null keys share one noise and come last. Repeated
    rows are ranked one by one. An empty target weighs all documents by the corpus
    alone; an empty corpus gives no rows. Other columns are ignored.

    The texts are read twice: once to count ``buckets`` numbers, which are all that
    the driver gathers, and once to weigh each text.
    """
    raw, wanted = ({r.bucket: r.n for r in bucket_counts(x, text, longest, buckets).collect()} for x in (docs, target))
    weighed = weigh(docs, bucket_gains(raw, wanted, buckets), key, text, longest)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / F.lit(float(1 << 32)))))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "scored")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ordered = numbered(scored.orderBy(able.desc(), F.desc("score"), F.asc_nulls_last(key)), "ranked")
    return with_rank(ordered, F.lit(0), "place").select(
        key, "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def benchmark_like_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents whose words are distributed like those of the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"),
                    spark.read.parquet(f"{data_dir}/benchmark.parquet"))
