"""The document operators against plain Python versions, on rows that include odd ones."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.groups import by_part, linked_groups, pairs_in_parts, roots, whole_parts
from cohortlens.llm.language_model import score_documents
from cohortlens.llm.mixing import mix_sources, mixed_documents
from cohortlens.llm.near_text import distinct_documents, near_duplicates
from cohortlens.llm.packing import TokenBytes, best_fit_decreasing, pack_documents, packed_stage
from cohortlens.llm.quality import Rule, good_documents, judge_documents, order_rules
from cohortlens.llm.recurrent import CLASSES, CODES, END, HIDDEN, WORDS, Model, lay_out, start_weights
from cohortlens.llm.sharding import jump_shard, shard_rows
from cohortlens.llm.tables import written


def prose(seed, n):
    """Made-up words."""
    pick = random.Random(seed)
    return [pick.choice(["river", "stone", "cloud", "lamp", "field", "train"]) + str(pick.randrange(300))
            for _ in range(n)]


BASE = prose(1, 120)
ODD = [(90, None, "a"), (91, "", None), (92, " \n\t ", "a"), (93, "one", "b"), (93, "one", "b"), (None, "two words", "b"),
       (94, "Über\x1cstraße <s> don't 🎉", None), (95, " ".join(prose(5, 30_000)), "c")]
ROWS = [(1, " ".join(BASE), "a"), (2, " ".join(BASE).upper(), "b"), (3, " ".join([*BASE[:-1], "other"]), "a"),
        (4, " ".join(prose(2, 120)), "a"), (5, " ".join(BASE[:60] + prose(3, 60)), "a"), *ODD]


def test_shards_are_gapless_and_grow_in_place(documents):
    rows = shard_rows(documents(ROWS), "doc_id", 4).collect()
    assert len(rows) == len(ROWS)
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in shard_rows(documents(ROWS), "doc_id", 5).collect()}
    assert grown == {r.doc_id: r.grown_shard for r in rows}
    assert shard_rows(documents([]), "doc_id", 4).count() == 0


def test_keys_jump_as_one_by_one_and_fill_shards_evenly(spark):
    keys = spark.range(4000)
    draws = keys.select("id", *[F.shiftrightunsigned(F.xxhash64("id", F.lit(s).cast("long")), 33) for s in range(16)])
    want = {}
    for key, *draw in draws.collect():
        shard, following = 0, 0
        while following < 16:
            shard = following
            following = int((shard + 1) / ((draw[shard] + 1) / 2 ** 31))
        want[key] = shard
    got = dict(keys.select("id", jump_shard(F.col("id"), 16)).collect())
    assert got == want
    sizes = collections.Counter(got.values())
    assert len(sizes) == 16 and all(abs(n - 250) < 75 for n in sizes.values())


@pytest.mark.parametrize("block_rows", [1, 3])
def test_mix_is_never_a_block_away_from_its_target(documents, block_rows):
    weights = {"a": 5, "b": 3, "c": 1, "d": 1}
    rows = [(i, "", "aaaaaaaaab" "cd"[i % 12]) for i in range(240)]
    mix = mix_sources(documents(rows), weights=weights, block_rows=block_rows).orderBy("position").collect()
    assert {r.doc_id for r in mix} == set(range(240))
    seen = collections.Counter()
    for at, row in enumerate(mix[::block_rows], 1):
        seen[row.source] += 1
        assert all(abs(seen[s] - at * w / 10) < 1 for s, w in weights.items())
    assert [r.position for r in mix if r.epoch == 0 and r.source == "a"] == sorted(
        r.position for r in mix if r.epoch == 0 and r.source == "a")


@pytest.mark.parametrize("blocks", [1 << 17, 900])
def test_all_sources_stay_within_a_block_of_their_share(spark, blocks):
    sizes = {"a": 30_000, "b": 20_000, "c": 700, "d": 1, "e": 1, **{f"small{i}": 1 + i % 3 for i in range(200)}}
    rows = spark.createDataFrame(list(sizes.items()), "source string, n int").selectExpr(
        "source", "explode(sequence(1, n)) id")
    total = sum(n ** 0.7 for n in sizes.values())
    mix = mix_sources(rows, blocks=blocks).toPandas().sort_values("position", ignore_index=True)
    assert (mix["position"] == range(len(mix))).all()
    assert (mix["epoch"] == 0).sum() == sum(sizes.values()) == len(mix[["source", "id"]].drop_duplicates())
    block = -(-int(max(n ** 0.3 for n in sizes.values()) * total) // blocks)
    assert (block == 1) == (blocks > 900)
    for source, n in sizes.items():
        away = (mix["source"] == source).cumsum() - (mix["position"] + 1) * n ** 0.7 / total
        # Within a block, its source runs ahead by up to another block.
        assert abs(away).max() < (1 if block == 1 else 2 * block)


def test_mix_takes_any_number_of_sources(spark):
    rows = spark.range(12_050).selectExpr("id", "cast(greatest(id, 50) as string) source")
    mix = mix_sources(rows).select("position", "epoch", "id").toPandas()
    assert sorted(mix["position"]) == list(range(len(mix)))
    assert sorted(mix["id"][mix["epoch"] == 0]) == list(range(12_050))


def test_mix_keeps_odd_rows(spark, documents):
    mix = mix_sources(documents(ROWS))
    assert collections.Counter(r.doc_id for r in mix.where("epoch = 0").collect()) == collections.Counter(
        r[0] for r in ROWS)
    assert mixed_documents(spark, documents(ROWS), "").columns == documents(ROWS).columns
    named = documents(ROWS).withColumn("row_id", F.lit(5)).withColumn("_row", F.lit(6))
    assert mix_sources(named).select("row_id", "_row").distinct().count() == 1
    assert mix_sources(documents([])).count() == 0
    with pytest.raises(Exception, match="no target weight"):
        mix_sources(documents(ROWS), weights={"a": 1}).count()


def measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    at = collections.defaultdict(list)
    for i in range(len(words) - 7):
        at[tuple(words[i:i + 8])].append(i)
    covered = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_verdicts(spark, documents):
    rows = [*ROWS, (10, "a b c d e f g h " * 3 + "tail", "a"), (11, "same line\nsame line\n \n| x |", "a"),
            (12, " | ".join(BASE), "a"), (13, " ".join(BASE[:9] + BASE), "a")]
    got = judge_documents(documents(rows)).collect()
    assert collections.Counter((r.doc_id, *r.measures) for r in got) == collections.Counter(
        (d, *measures(t)) for d, t, _ in rows)
    assert {r.doc_id for r in got if r.kept} == {1, 3, 4, 5, 13, 95}
    assert {r.doc_id for r in got if r.base_failed} == {90, 91, 92, 93, None, 94, 10, 11}
    assert good_documents(spark, documents(rows), "").columns == documents(rows).columns
    assert judge_documents(documents([])).count() == 0


def test_rules_that_reject_most_for_their_cost_come_first(spark):
    rows = spark.range(200)
    work = F.aggregate(F.sequence(F.lit(1), F.lit(3000) + F.col("id").cast("int")), F.lit(0), lambda s, x: (s + x) % 7)
    slow = Rule("slow", (work >= 0) & (F.col("id") % 2 == 0))
    fast, rare, never = Rule("fast", F.col("id") % 2 == 1), Rule("rare", F.col("id") == 7), Rule("never", F.col("id") < 0)
    got = [rule.name for rule in order_rules(rows, [never, slow, fast])]
    assert got == ["fast", "slow", "never"]
    slow_rare = Rule("slow and rare", (work >= 0) & (F.col("id") == 7))
    assert [rule.name for rule in order_rules(rows, [slow_rare, slow])] == ["slow", "slow and rare"]
    assert {rule.name for rule in order_rules(rows.limit(0), [rare, fast])} == {"rare", "fast"}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, documents):
    pick, rows = random.Random(4), list(ROWS)
    for i in range(100, 220):  # copies of one text with up to four changed words
        words = list(BASE)
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10_000)}"
        rows.append((i, " ".join(words), "a"))
    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    least = {}
    for r, row in zip(root, rows):
        least[r] = min((x for x in (least.get(r), row[0]) if x is not None), default=None)
    got = near_duplicates(documents(rows)).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == collections.Counter(
        (row[0], len(s), least[r]) for row, s, r in zip(rows, sets, root))
    once = [r.doc_id for r in distinct_documents(spark, documents(ROWS), "").collect()]
    assert sorted(once, key=str) == [1, 4, 5, 90, 91, 92, 93, 94, 95, None]
    assert near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("gap", [60, 3000])
def test_large_groups_find_all_links_without_all_pairs(spark, gap):
    """Members are numbers, and two of a group are alike if they differ by at most ``gap``."""
    pick = random.Random(gap)
    rows = [(group, group * 100_000 + pick.randrange(3000)) for group, n in [(1, 900), (2, 40), (3, 1)] for _ in range(n)]
    rows = sorted(set(rows)) + [(4, 400_000 + i) for i in range(3000)]
    met = []

    def alike(batches):
        for part in whole_parts(batches):
            ids, root = part["member"].to_numpy(), np.arange(len(part))
            for i, j in pairs_in_parts(part["part"].to_numpy(), part["side"].to_numpy()):
                near = abs(ids[i] - ids[j]) <= gap
                root = roots(len(ids), i[near], j[near], root)
            yield pd.DataFrame({"a": ids, "b": ids[root]})

    def compare(parts):
        met.append(parts.groupBy(F.floor(F.col("member") / 100_000)).count().collect())
        return by_part(parts).mapInPandas(alike, "a long, b long")

    found = linked_groups(spark.createDataFrame(rows, "place long, member long"), "place", "member", compare, "numbers", 50)
    got = {r.node: r.component for r in found.collect()}
    before = start = -100_000
    for _, member in rows:
        start = start if member - before <= gap else member
        assert got.get(member, member) == start
        before = member
    if gap == 3000:  # all of group 4 are alike, so its rows are sent little more than once
        assert sum(r["count"] for counts in met for r in counts if r[0] == 4) < 2 * 3000


def test_corpus_keeps_one_of_documents_80_percent_alike(spark, documents):
    rows = [(1, " ".join(BASE), "a"), (2, " ".join([*BASE[:-12], *prose(8, 12)]), "a"), (3, " ".join([*BASE[:-16], *prose(9, 16)]), "a")]
    alike = [len(a & b) / len(a | b) for a, b in [(shingles(rows[0][1]), shingles(r[1])) for r in rows[1:]]]
    assert 0.8 <= alike[0] < 0.85 and alike[1] < 0.8
    assert {r.doc_id for r in near_duplicates(documents(rows)).where("kept").collect()} == {1, 2, 3}
    assert {r.doc_id for r in distinct_documents(spark, documents(rows), "").collect()} == {1, 3}


def test_tokens_equal_the_tokenizer(tokenizer_file):
    tokens, pick = TokenBytes(tokenizer_file), random.Random(2)
    signs = [*"aAbBéÉßİΣςſ's,.!#<|>1² \t\n\x0b\x1c\x85\xa0　中🎉", "é", "<|endoftext|>", "'ll", " The "]
    for _ in range(3000):
        text = "".join(pick.choice(signs) for _ in range(pick.randrange(20)))
        assert tokens.of(text) == tokens.encode(text)


def test_packing_holds_every_token_once(documents, tokenizer_file):
    tokens = TokenBytes(tokenizer_file)
    got = pack_documents(documents(ROWS), window=64).collect()
    want = collections.Counter()
    for doc, text, _ in ROWS:
        ids = tokens.encode(text or "") + b"\1\0\0\0"
        want.update((doc, at // 4, zlib.crc32(ids[at:at + 256]), len(ids) // 4) for at in range(0, len(ids), 256))
    assert collections.Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in got) == want
    filled = collections.defaultdict(int)
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 64
    assert pack_documents(documents([])).count() == 0


def test_packed_sequences_keep_the_mix(spark, documents, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.packing.pack_in_order.__defaults__", (64, 100))
    rows = [(i, " ".join(prose(i, 5 + i % 40)), "aaab"[i % 4]) for i in range(2000)]
    docs = written(mixed_documents(spark, documents([*rows, (None, None, "a")]), ""), "mixed")
    mix = [r.doc_id for r in docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy(
        "file_name", "row_index").collect()]
    got = packed_stage(spark, docs, "", 64).orderBy("sequence_id", "offset").collect()
    starts = [r.doc_id for r in got if r.start == 0]
    assert collections.Counter(starts) == collections.Counter(mix)
    source, share = {r[0]: r[2] for r in rows}, 500 ** 0.7 / (500 ** 0.7 + 1501 ** 0.7)
    for at in range(0, len(starts) - 400, 400):  # a stretch of the sequences has the documents and shares of its stretch of the mix
        assert len(set(starts[at:at + 400]) - set(mix[max(0, at - 100):at + 500])) == 0
        assert abs(sum(source.get(d) == "b" for d in starts[at:at + 400]) / 400 - share) < 0.05
    filled = collections.Counter()
    for r in got:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64


def test_pipeline_keeps_one_of_each_text_and_drops_bad_ones(spark, documents, scratch_dir):
    import corpus_pipeline

    rows = [(i, " ".join(prose(i, 80)), "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, rows[i][1], "a") for i in range(5)] + [(200, "too short", "a"), (201, None, None)]
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(60))
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_best_fit_takes_the_tightest_window():
    import numpy as np

    pick = random.Random(3)
    for _ in range(50):
        lengths = np.asarray([pick.randint(1, 40) for _ in range(pick.randrange(1, 60))])
        rooms, want = [], {}
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [room for room in rooms if room >= lengths[i]]
            room = min(fits, default=40)
            if fits:
                rooms.remove(room)
            rooms.append(room - lengths[i])
            want[i] = 40 - room
        assert best_fit_decreasing(lengths, 40)[1].tolist() == [want[i] for i in range(len(lengths))]


def test_model_scores_equal_a_step_by_step_version():
    random = np.random.default_rng(3)
    model = Model(start_weights(np.ones(CODES)) + random.normal(0, 0.2, len(start_weights(np.ones(CODES)))))
    own, h = {name: x.astype(float) for name, x in model.own.items()}, HIDDEN
    documents = [np.append(random.integers(1, CODES, n), END) for n in (0, 1, 15, 16, 17, 90, 40)]

    def chance(logits):
        return np.exp(logits) / np.exp(logits).sum()

    want = []
    for codes in documents:
        state, before, score = np.zeros(h), END, 0.0
        for code in codes:
            into, inner = own["inputs"][before], own["state"].T @ state
            update, reset = 1 / (1 + np.exp(-(into[:2 * h] + inner[:2 * h]).reshape(2, h)))
            fresh = np.tanh(into[2 * h:] + reset * inner[2 * h:])
            state = update * state + (1 - update) * fresh
            classes = chance(own["to_class"].T @ state + own["class_bias"])
            if code < CLASSES * WORDS:
                group, word = divmod(code, WORDS)
                score += np.log10(classes[group] * chance(own["to_word"][group].T @ state + own["word_bias"][group])[word])
            else:
                score += np.log10(classes[CLASSES + code - CLASSES * WORDS])
            before = code
        want.append(score)
    assert model.score(lay_out(documents, lanes=3)) == pytest.approx(want, rel=1e-4)


def test_scores_count_exactly_and_beat_the_counts(documents):
    rows = [*ROWS, *[(i, " ".join((["red"] if i % 2 else ["blue"]) * 300), "a") for i in range(200, 800)]]
    counts, texts = collections.Counter(), []
    for doc, text, _ in rows:
        words = [*(text or "").encode().lower().split(), None]
        held = doc is not None and zlib.crc32(str(doc).encode()) % 10 == 0
        texts.append((doc, held, words))
        counts.update([] if held else words)
    total = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    want = sorted(((d, h, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10(counts[x] + 0.1) - total for x in w), 4))
                   for d, h, w in texts), key=str)
    got = score_documents(documents(rows)).collect()
    assert sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got), key=str) == want
    held = [r for r in got if r.held_out and (r.doc_id or 0) >= 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(documents([])).count() == 0
