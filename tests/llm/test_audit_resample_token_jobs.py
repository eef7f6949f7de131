"""The filter audit, the resampling and the token files against plain Python versions, odd rows included."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import token_files
from cohortlens.llm.filter_audit import audit_orders, failure_cells
from cohortlens.llm.resampling import bucket_gains, grams_of, intern, resample
from cohortlens.llm.token_files import RunIds, read_token_files, with_checksum, write_token_files

# Made-up texts: short and long, with capitals, signs, copies, nulls and a repeated row.
WORDS = ["River", "stone", "cloud", "LAMP", "field", "straße", "train", "42"]
PICK = random.Random(7)
TEXTS = [" ".join(PICK.choice(WORDS) + str(PICK.randrange(spread)) for _ in range(n))
         for n, spread in [(60, 400), (60, 2), (10, 9), (200, 5), (80, 900), (19, 99), (20, 99)]]
ROWS = [(i, text, "ab"[i % 2]) for i, text in enumerate(TEXTS * 3)] + [
    (50, TEXTS[0], None), (51, TEXTS[4] + " #1", ""), (52, None, "a"), (53, "", "b"), (54, " \n\t ", "a"),
    (55, " ".join(TEXTS[3:5] * 400), "c"), (56, "<|endoftext|> \x1c's　 x", "c")]


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_audit_counts_every_order(spark, documents):
    labels = [(0, 1, 0), (1, 0, 1), (2, 1, 1), (8, 1, None), (55, 1, 0), (99, 1, 1), (8, 0, 0)]
    marks = {d: (any(q == 1 for i, q, _ in labels if i == d), any(t == 1 for i, _, t in labels if i == d))
             for d, _, _ in labels}
    facts, seen = [], set()
    for doc, text, part in ROWS:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        facts.append((part or "", dict(zip("ABCDE", fails)), *marks.get(doc, (False, False))))
    want, shapley = collections.defaultdict(lambda: [0] * 6), collections.Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part, fails, good, toxic in facts:
            gone = False
            for step, name in enumerate(order, 1):
                removed = fails[name] and not gone
                gone = gone or fails[name]
                counts = [not gone, removed, fails[name] and not removed, fails[name] and sum(fails.values()) == 1,
                          removed and good, removed and toxic]
                want[part, order, step] = [a + b for a, b in zip(want[part, order, step], counts)]
                shapley[part, name] += removed
    got = audit_orders(failure_cells(documents(ROWS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == {
        k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_audit_of_repeated_and_missing_keys(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, "same", "a"), (7, "same", "a"), (7, "same", "a"), (3, "same", "b")]
    cells = {(r.part, r.failed): r.documents for r in failure_cells(documents(rows), none).where("documents > 0").collect()}
    assert cells == {("b", 1): 1, ("a", 17): 3}
    assert audit_orders(failure_cells(documents([]), none)).count() == 0


def test_equal_grams_share_a_slot_and_others_do_not(monkeypatch):
    pick = random.Random(3)
    grams = [str(pick.randrange(500)).encode() for _ in range(5000)]
    for hashes in (None, lambda gram: len(gram)):  # the second makes nearly all n-grams collide
        if hashes:
            monkeypatch.setattr("cohortlens.llm.resampling.xxh64_intdigest", hashes)
        found = intern(grams, 97)
        assert len(found.bucket) == len(set(grams)) and found.count.sum() == len(grams)
        assert [zlib.crc32(g) % 97 for g in grams] == found.bucket[found.occurrence].tolist()
        assert len(set(zip(grams, found.occurrence.tolist()))) == len(set(grams))
    assert list(grams_of("A b1-C", 2)) == [b"a", b"a b1", b"b1", b"b1 c", b"c"] and list(grams_of(None, 2)) == []


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_version(documents, monkeypatch, longest):
    monkeypatch.setattr("cohortlens.llm.resampling.BLOCK", 1 << 10)
    target = [(1, "river river1 stone 42", "x"), (2, None, "x")]

    def buckets(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for i in range(len(words)) for n in range(1, longest + 1) if i + n <= len(words)]
        return [zlib.crc32(r.encode()) % 10_000 for r in runs], len(words)

    raw, wanted = (collections.Counter(b for _, text, _ in rows for b in buckets(text)[0]) for rows in (ROWS, target))
    gains, want = bucket_gains(raw, wanted), {}
    assert gains[zlib.crc32(b"stone") % 10_000] == math.floor(1000 * math.log(
        2 * (raw.total() + 10_000) / ((raw[zlib.crc32(b"stone") % 10_000] + 1) * (wanted.total() + 10_000))))
    for doc, text, _ in ROWS:
        found, words = buckets(text)
        weight = int(sum(gains[b] for b in found)) // len(found) if found else 0
        draw = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))
        want[doc] = [words, len(found), weight, score, None]
    able = sorted((d for d in want if want[d][0] >= 20), key=lambda d: (-want[d][3], d))
    for rank, doc in enumerate(able[:40 * len(able) // 100], 1):
        want[doc][4] = rank
    got = resample(documents(ROWS), documents(target), longest=longest, percent=40)
    assert {r[0]: list(r[1:]) for r in got.collect()} == {d: v[1:] for d, v in want.items()}


def test_draw_of_odd_tables(documents):
    assert resample(documents([]), documents(ROWS)).count() == 0
    twice = resample(documents([(None, TEXTS[0], "a"), (1, TEXTS[0], "a"), (1, TEXTS[0], "a")]), documents([]), percent=100)
    assert sorted(r["rank"] for r in twice.collect()) == [1, 2, 3]


def test_runs_have_the_ids_of_whole_texts(byte_vocabulary):
    tokens, pick = RunIds(byte_vocabulary), random.Random(2)
    signs = [*"aAéßİ's,.!#<|>1² \t\n\x0b\x1c\x85\xa0 　​中🎉", "  ", "\n ", "<|endoftext|>", "'ll", " The ", " The", ".\n"]
    for _ in range(20_000):
        text = "".join(pick.choice(signs) for _ in range(pick.randrange(20)))
        assert tokens.of(text) == tokens.encode(text)


def test_full_store_of_runs_keeps_the_words_met_first(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "RUNS_KEPT", 5)
    monkeypatch.setattr(token_files, "FIRST_RUNS", 3)
    tokens = RunIds(byte_vocabulary)
    for text in ("the sea is", " blue  and été", " the\n\nsea  was\tgrün."):
        assert tokens.of(text) == tokens.encode(text)
        assert {"the", " sea", " is"} <= tokens.keys() and len(tokens) <= 5


def test_token_files_keep_ids_in_key_order(spark, documents, scratch_dir, byte_vocabulary):
    tokens, rows, at, want = RunIds(byte_vocabulary), [*ROWS, (None, "no key", "a"), (3, TEXTS[3], "b")], 0, []
    write_token_files(documents(rows[::-1]).repartition(3), f"{scratch_dir}/ids")
    for doc, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokens.encode(text or "") + b"\0\0\0\0"
        want.append((doc, at, len(ids) // 4, zlib.crc32(ids)))
        at += len(ids) // 4
    files = read_token_files(spark, f"{scratch_dir}/ids")
    assert sorted(map(tuple, with_checksum(files).collect()), key=lambda r: r[1]) == want
    one = read_token_files(spark, f"{scratch_dir}/ids", F.col("doc_id") == 55).first()
    assert np.asarray(one.ids, "<u4").tobytes() == tokens.encode(ROWS[-2][1]) + b"\0\0\0\0"
    write_token_files(documents([]), f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_look_up_of_an_absent_key_reads_no_rows(spark, documents, scratch_dir):
    write_token_files(documents([(2 * i, "x", "a") for i in range(5000)]), f"{scratch_dir}/ids")
    found = spark.read.orc(f"{scratch_dir}/ids").where("doc_id = 4001")  # within the range of the keys
    assert found.collect() == []
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 0
