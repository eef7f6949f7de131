"""Token ids of a corpus in ORC files, in the order of the document keys."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.tables import BROADCAST_RUNS, scratch_path
from cohortlens.operators.relational import small_dimension

END_OF_DOCUMENT = 0
RUNS_KEPT = 600_000
#: So many runs stay when the others are forgotten.
FIRST_RUNS = 400_000
BATCH_IDS = 4_000_000
STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1000

#: Unicode white space, at which byte-level vocabularies split texts.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIGNS = ".,!?;:#$%&*|"
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: A word, signs at its end, a line break before a word, or any run of white space with all characters after it.
#: No part can end earlier than it does, so none is tried again at a shorter length (``++``).
_RUN = re.compile(
    rf" ?[{_LETTERS}]++(?![^{_SIGNS} \n])|[{_SIGNS}]++(?![^ \n])|\n(?=[{_LETTERS}])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")


class RunIds(dict):
    """The ids of a run of text, as little-endian unsigned 32-bit integers.

    Byte-level vocabularies never join characters across the start of white space,
    nor letters and signs. So a text has the ids of its runs (see ``_RUN``), and each
    distinct run is encoded once. When ``RUNS_KEPT`` are held, the latest are forgotten:
    common words are met early, so those met first are worth most.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # in a text they are ordinary text
        self.model = self.tokenizer.model
        self.packed = [pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        letters = [" ", *filter(re.compile(f"[{_LETTERS}]").match, map(chr, range(256)))]
        signs = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.sign_of_space, self.signs_of_bytes = signs[" "], str.maketrans(signs)

    def encode(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, signs: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.model.tokenize(signs)])

    def __missing__(self, run: str) -> bytes:
        if len(self) >= RUNS_KEPT:
            for latest in list(islice(self, FIRST_RUNS, None)):
                del self[latest]
        if run.isascii() and run.removeprefix(" ").isalpha():  # a word of A-Z, whose letters stand for themselves
            ids = self.encode_word(run.replace(" ", self.sign_of_space))
        elif _WORD.fullmatch(run):
            ids = self.encode_word(run.translate(self.signs_of_bytes))
        else:
            ids = self.encode(run)
        self[run] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _RUN.findall(text)))


@cache
def run_ids(tokenizer_file: str) -> RunIds:
    """One cache for all tasks of a Python worker."""
    return RunIds(tokenizer_file)


def _records(keys: pa.Array, starts: list[int], ids: list[bytes]) -> pa.RecordBatch:
    lengths = np.asarray([len(x) // 4 for x in ids], np.int64)
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    values = np.frombuffer(b"".join(ids), "<i4")
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(starts, pa.int64()), pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), values)],
        names=["key", "start", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                      tokenizer_file: str | None = None, stripe_bytes: int = STRIPE_BYTES) -> None:
    """Encode whole texts, end each with id 0, and write them to ORC files in ascending order of ``key``.

    A row holds key, start (ids before it in its file), n_tokens and ids. A null or
    empty text is the end id alone; null keys come first, repeated keys stay apart,
    and an empty table gives a folder that ``read_token_files`` reads as no rows.
    Other columns are ignored. ``tokenizer_file`` defaults to ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names, and must be
    readable at the same path on every executor.

    ORC packs the ids as runs of integers. Each stripe can be read by its own task,
    and a look-up by key skips the files, stripes and blocks of rows whose ranges or
    Bloom filters rule the key out. Stripes are kept small, since readers unpack the
    rows of one at a time.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, at = run_ids(file), 0
        for batch in batches:
            first, starts, ids, held = 0, [], [], 0
            for i, value in enumerate(batch.column(1)):
                ids.append(tokens.of(value.as_py() or "") + end)
                starts.append(at)
                at += len(ids[-1]) // 4
                held += len(ids[-1]) // 4
                if held >= BATCH_IDS:
                    yield _records(batch.column(0)[first:i + 1], starts, ids)
                    first, starts, ids, held = i + 1, [], [], 0
            if ids:
                yield _records(batch.column(0)[first:], starts, ids)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn(
        "row", F.monotonically_increasing_id())  # lets a key with very many rows take several files
    ordered = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("key", "text")
    (
        ordered.mapInArrow(encode, f"key {kind}, start long, n_tokens long, ids array<int>")
        .withColumnRenamed("key", key)
        .write.option("orc.compress", "ZSTD")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.rows.between.memory.checks", 100)
        .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
        .option("orc.bloom.filter.columns", key)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str, wanted: Column | None = None) -> DataFrame:
    """The rows of ``write_token_files``, with ``start`` counted from the first file on.

    ``wanted`` is a condition on the key, which the files' indexes help to answer.
    """
    files = spark.read.orc(path)
    task = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")  # files are numbered in key order
    sizes = files.groupBy(task.alias("_of")).agg(F.sum("n_tokens").alias("_ids"))
    before = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    sizes = sizes.select("_of", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    rows = files if wanted is None else files.where(wanted)
    return (
        rows.withColumn("_task", task)
        .join(small_dimension(sizes, BROADCAST_RUNS), F.col("_task") == F.col("_of"))
        .withColumn("start", F.col("start") + F.col("_before"))
        .select(*files.columns)
    )


def with_checksum(rows: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace the array ``ids`` by ids_crc32, the unsigned crc32 of its little-endian unsigned 32-bit integers."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(crcs, pa.int64())],
                                             names=[*batch.schema.names[:-1], "ids_crc32"])

    kept = [c for c in rows.columns if c != ids]
    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, ids).mapInArrow(sums, f"{fields}, ids_crc32 long")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and list each document's place, length and checksum from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return with_checksum(read_token_files(spark, path))
