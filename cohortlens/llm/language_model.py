"""Score documents with a recurrent language model and word counts learned from the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.recurrent import CLASSES, CODES, END, RARE, WORDS, Model, lay_out, start_weights
from cohortlens.llm.tables import numbered, written

#: At most so many words, the most frequent ones, are looked up in each task; others are joined.
KNOWN_WORDS = 1 << 18
TOKENS_AT_ONCE = 2_000_000
MODELS_AT_ONCE = 32
FREQUENT = CLASSES * WORDS
#: The end of a document as a word; no word holds a space.
END_WORD = xxhash.xxh3_64_intdigest(b" end")


def token_words(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word, ASCII letters in lower case, and for the end."""
    words = text.lower().split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    found[-1] = END_WORD
    return found


def _some_documents(documents: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Documents in lists of about ``TOKENS_AT_ONCE`` tokens."""
    some, size = [], 0
    for document in documents:
        some.append(document)
        size += len(document)
        if size >= TOKENS_AT_ONCE:
            yield some
            some, size = [], 0
    if some:
        yield some


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (token_words(t.as_py() or b"") for batch in batches for t in batch.column(0))
    for some in _some_documents(texts):
        words, n = np.unique(np.concatenate(some), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


class Vocabulary(NamedTuple):
    """The most frequent words with their codes; rarer ones share a code and have a chance within it."""

    words: np.ndarray  # sorted hashes
    codes: np.ndarray
    counted: np.ndarray  # log10(count + 0.1)
    within: np.ndarray  # log10 of the chance within the code
    seen: np.ndarray
    code_counts: np.ndarray
    rest: float  # log10 of what the counts + 0.1 of all other words, and 0.1 for unseen ones, add up to
    tokens: int
    total: float  # log10 of the same sum over all words


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Pick the words of highest counts, ``KNOWN_WORDS`` at most, words of equal count together.

    Words counted once stay out: they show the model where unseen words turn up.
    """
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ladder = counts.groupBy("n").agg(F.count("*").alias("words"))
    ladder = ladder.withColumn("upto", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = ladder.where(F.col("upto") <= KNOWN_WORDS).agg(F.min("n")).first()[0]
    rows = counts.where(F.col("n") >= max(2, least or tokens + 1)).toPandas()
    words, n = rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    ends = counts.where(F.col("word") == int(np.uint64(END_WORD).astype(np.int64))).agg(F.sum("n")).first()[0] or 0
    order = np.lexsort((words, -n))
    order = order[words[order] != np.uint64(END_WORD)]
    words = np.concatenate([np.asarray([END_WORD], np.uint64), words[order]])
    n = np.concatenate([[ends], n[order]])

    rank = np.arange(len(words))
    step = np.log(np.maximum(rank, 1) / FREQUENT) / np.log(KNOWN_WORDS / FREQUENT) * (RARE - 1)
    codes = np.where(rank < FREQUENT, rank, FREQUENT + np.clip(step, 0, RARE - 2).astype(np.int64))
    mass = np.bincount(codes, n + 0.1, CODES)
    total = tokens + 0.1 * (distinct + 1)
    rest = max(total - mass.sum(), 0.1)
    within = np.where(rank < FREQUENT, 0, np.log10((n + 0.1) / mass[codes]))
    code_counts = np.bincount(codes, n, CODES)
    code_counts[-1] = tokens - n.sum()
    by_word = np.argsort(words)
    return Vocabulary(words[by_word], codes[by_word].astype(np.int16), np.log10(n + 0.1)[by_word], within[by_word],
                      (n > 0)[by_word], code_counts, float(np.log10(rest)), int(tokens), float(np.log10(total)))


ENCODED = ("doc_id long, held_out boolean, n_tokens long, n_known long, counted double, within double, "
           "codes binary, others array<long>")


def _encoder(vocabulary: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in _some_documents(token_words(t.as_py() or b"") for t in batch.column(2)):
                words = np.concatenate(some)
                starts = np.cumsum([0, *map(len, some)])
                place = np.minimum(np.searchsorted(vocabulary.words, words), len(vocabulary.words) - 1)
                known = vocabulary.words[place] == words
                codes = np.where(known, vocabulary.codes[place], np.int16(CODES - 1)).tobytes()

                def by_document(values: np.ndarray) -> pa.Array:
                    return pa.array(np.add.reduceat(np.where(known, values, 0), starts[:-1]))

                others = np.concatenate([[0], np.cumsum(~known)])[starts].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(some)), batch.column(1).slice(at, len(some)),
                    pa.array(np.diff(starts)), by_document(vocabulary.seen[place].astype(np.int64)),
                    by_document(vocabulary.counted[place]), by_document(vocabulary.within[place]),
                    pa.array([codes[2 * a:2 * b] for a, b in zip(starts[:-1], starts[1:])], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(others), pa.array(words[~known].view(np.int64))),
                ], names=[field.split()[0] for field in ENCODED.split(", ")])
                at += len(some)

    return encode


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (np.frombuffer(codes.as_py(), np.int16) for batch in batches for codes in batch.column("codes"))


def _learner(weights: np.ndarray):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokens = Model(weights), 0
        for some in _some_documents(_documents(batches)):
            model.learn(lay_out(some))
            tokens += sum(map(len, some))
        if tokens:
            yield _model_row(model.flat, tokens)

    return learn


def _model_row(flat: np.ndarray, tokens: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([flat.astype(np.float32).tobytes()], pa.binary()),
                                       pa.array([tokens], pa.int64())], names=["weights", "tokens"])


def _mean(rows: list[tuple[bytes, int]]) -> tuple[np.ndarray, int]:
    """The mean of some models' weights, by the tokens that each has learned from."""
    total = sum(n for _, n in rows)
    return sum(np.frombuffer(w, np.float32) * (n / total) for w, n in rows), total


def _merge_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [(w.as_py(), n.as_py()) for batch in batches for w, n in zip(*batch.columns)]
    if rows:
        yield _model_row(*_mean(rows))


def train(weights: np.ndarray, encoded: DataFrame) -> np.ndarray:
    """One pass over the documents: each task learns from its own, and the results are averaged."""
    models = written(encoded.select("codes").mapInArrow(_learner(weights), "weights binary, tokens long"), "models")
    while (n := models.count()) > MODELS_AT_ONCE:
        models = written(models.repartition(-(-n // MODELS_AT_ONCE)).mapInArrow(
            _merge_models, "weights binary, tokens long"), "models")
    rows = [(bytes(w), n) for w, n in models.collect()]
    return _mean(rows)[0] if rows else weights


def _scorer(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(weights)
        for batch in batches:
            scores = [model.score(lay_out(some)) for some in _some_documents(_documents([batch]))]
            if scores:
                rest = batch.drop_columns(["codes"])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(np.concatenate(scores))],
                                                 names=[*rest.schema.names, "model"])

    return score


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of the documents and score all of them.

    ``docs`` has doc_id and text; other columns are ignored. A document is held out
    if the CRC-32 of its doc_id as text is a multiple of ten. Returns doc_id,
    held_out, n_tokens (the words and the end), n_known (tokens seen in training),
    train_tokens, base_score (smoothed word counts) and score (the model), both as
    log10 of the chance of the whole text.

    Null texts count as empty; a row without doc_id is learned from. Repeated rows
    get equal scores. With no document to learn from, all words are unseen.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    counts = written(texts.where("not held_out").select("text").mapInArrow(_count_words, "word long, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = build_vocabulary(counts)
    encoded = numbered(texts.mapInArrow(_encoder(vocabulary), ENCODED), "encoded")

    # An eighth of the documents gives the models of the main pass a common start.
    learned, early = encoded.where("not held_out"), F.pmod(F.xxhash64("row_id"), F.lit(8)) == 0
    weights = train(start_weights(vocabulary.code_counts), learned.where(early))
    weights = train(weights, learned.where(~early))

    others = encoded.select("row_id", F.explode("others").alias("word")).join(counts, "word", "left").groupBy(
        F.col("row_id").alias("of")).agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("other_counted"),
        F.count("n").alias("other_known"), F.count("*").alias("n_others"))
    rows = encoded.drop("others")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "codes")
    scored = rows.mapInArrow(_scorer(weights), kinds + ", model double").join(
        others, F.col("row_id") == F.col("of"), "left").fillna(0, ["other_counted", "other_known", "n_others"])
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("other_known")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("other_counted") - F.col("n_tokens") * vocabulary.total).alias("base_score"),
        (F.col("model") + F.col("within") + F.col("other_counted") - F.col("n_others") * vocabulary.rest).alias("score"))


def document_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every document's text under the word counts and under the recurrent model."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
