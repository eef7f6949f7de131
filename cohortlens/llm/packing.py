"""Pack tokenised documents into fixed windows, best fit first in order of falling length."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import written

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
RUNS_KEPT = 600_000
PIECES_PER_GROUP = 4000
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: A word of those letters, perhaps with capitals, and signs after it.
_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:#$%&*|]*)")
#: Characters at which Python splits words but the tokenizers' white space doesn't.
_NOT_SPACE = re.compile("[\x1c-\x1f]")


class TokenBytes(dict):
    """The ids of a run of text without white space, as unsigned 32-bit integers.

    Made for vocabularies like ``word_bpe_49k``, which lower-case the text and never
    join white space, letters and signs. So each distinct word is tokenised once,
    and the many forms of a word in capitals or before a comma share its ids. All
    runs are forgotten once ``RUNS_KEPT`` are held.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = str.maketrans({c: split(c)[0][0] for c in LETTERS})

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, run: str) -> bytes:
        if len(self) >= RUNS_KEPT:
            self.clear()
        word = _WORD.fullmatch(run)
        if not word:
            ids = self.encode(run)
        elif (letters := word[1].lower()) != run:
            ids = self[letters] + (self[word[2]] if word[2] else b"")
        else:
            if not run.isascii():
                run = run.translate(self.letters)
            found = self.model.tokenize(run)
            ids = pack(f"<{len(found)}I", *[t.id for t in found])
        self[run] = ids
        return ids

    def of(self, text: str) -> bytes:
        if _NOT_SPACE.search(text):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@cache
def token_bytes(tokenizer_file: str) -> TokenBytes:
    """One cache for all tasks of a Python worker."""
    return TokenBytes(tokenizer_file)


def token_pieces(df: DataFrame, key: str, text: str, tokenizer_file: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenise each text, end it with id 1 and cut it into full windows and a remainder.

    Returns ``key``, start, length, ids_crc32 and doc_tokens for each piece. A null
    or empty text is the end id alone. ``tokenizer_file`` must be readable at the
    same path on every executor.
    """
    end = pack("<I", END_OF_DOCUMENT)
    width = 4 * window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(tokenizer_file)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, value in enumerate(batch.column(1)):
                ids = memoryview(tokens.of(value.as_py() or "") + end)
                for at in range(0, len(ids), width):
                    piece = ids[at:at + width]
                    rows.append((i, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            of, *values = (np.asarray(x, dtype=np.int64) for x in zip(*rows)) if rows else [np.empty(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), *map(pa.array, values)],
                names=["key", "start", "length", "ids_crc32", "doc_tokens"])

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema).withColumnRenamed(
        "key", key)


class OpenWindows:
    """Open windows by the room left in them, under a tree that finds the tightest fit.

    Leaf r of the tree tells whether a window with room r is open, and each inner
    node whether any below it is.
    """

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.stacks[room].append(sequence)
        at = room + self.leaves
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the open window with least room of at least ``length``."""
        at = length + self.leaves
        while not self.any[at]:
            while at & 1:  # a right child: nothing further right below its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        room = at - self.leaves
        sequence = self.stacks[room].pop()
        while at and not (self.stacks[room] if at >= self.leaves else self.any[2 * at] or self.any[2 * at + 1]):
            self.any[at] = 0
            at >>= 1
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, longest first, ties in the order given."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room, sequence = opened.take(length) or (window, used)
        used = max(used, sequence + 1)
        sequences[i], offsets[i] = sequence, window - room
        if room > length:
            opened.put(room - length, sequence)
    return sequences, offsets


def pack_pieces(pieces: DataFrame, key: str, window: int = WINDOW_TOKENS,
                pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    Pieces are dealt at random into groups of about ``pieces_per_group``, and each
    group is packed by itself, so that no task holds more than a group. A window
    belongs to one group; its pieces lie end to end from offset 0. Repeated rows
    are packed as separate pieces. ``pieces`` is read twice: pass a written table.
    """
    groups = max(1, pieces.count() // pieces_per_group)
    dealt = F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).alias("_group")

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([key, "start", "ids_crc32", "length"], ignore_index=True)
        sequence, offset = best_fit_decreasing(group["length"].to_numpy(), window)
        group["sequence_id"] = group.pop("_group") * (1 << 32) + sequence
        group["offset"] = offset
        return group

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.select("*", dealt).groupBy("_group").applyInPandas(
        pack_group, f"{fields}, sequence_id long, offset long")


def pack_in_order(pieces: DataFrame, order: Sequence[str], window: int = WINDOW_TOKENS,
                  pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Like ``pack_pieces``, but sequences follow the columns ``order`` when sorted by their id.

    Each group of pieces that follow one another is packed by itself. So a piece
    moves by no more than a group, and a mix of sources stays a mix along the sequences.
    """

    def pack_run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = TaskContext.get().partitionId() << 32
        for frame in frames:
            for at in range(0, len(frame), pieces_per_group):
                group = frame[at:at + pieces_per_group]
                sequence, offset = best_fit_decreasing(group["length"].to_numpy(), window)
                yield group.assign(sequence_id=following + sequence, offset=offset)
                following += int(sequence.max()) + 1

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        pack_run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_file: str | None = None,
                   window: int = WINDOW_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece, with its place in its sequence.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. Every token lies in exactly one
    piece. An empty table gives no pieces. Other columns are ignored.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written(token_pieces(docs, key, text, file, window), "pieces")
    return pack_pieces(pieces, key, window)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_stage(spark: SparkSession, docs: DataFrame, data_dir: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Pipeline stage: the packed pieces of the documents, in sequences that follow the order of the rows.

    ``docs`` is read from Parquet files; their names and rows give the order.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    row = F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "doc_id")
    pieces = written(token_pieces(docs.select(row.alias("place"), "text"), "place", "text", file, window), "pieces")
    packed = pack_in_order(pieces.select("place.*", *pieces.columns[1:]), ["file", "row", "start"], window)
    return packed.drop("file", "row")
