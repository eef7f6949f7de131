"""Archives, main text, chat formatting and vectors on small rows, odd ones included."""

import base64
import hashlib
import math
import random
import time
from datetime import datetime, timezone

import numpy as np
import pandas as pd

from cohortlens.llm.chat import format_conversations, read_back
from cohortlens.llm.extract import Page, extract_main_text
from cohortlens.llm.near_vectors import _hashed, near_vectors
from cohortlens.llm.recurrent import CELLS, lay_out
from cohortlens.llm.tables import scratch_path
from cohortlens.llm.warc import capture_histories, merge_runs, write_archives


def test_loser_tree_merges_runs():
    pick = random.Random(1)
    for _ in range(200):
        runs = [sorted(pick.choices(range(9), k=pick.randrange(6))) for _ in range(pick.randrange(8))]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_archives_return_every_page(spark):
    pages = [(1, "http://b.example/x", "<p>é</p>"), (2, "http://a.example/", "<p>é</p>"), (3, None, None), (4, "bad url\n", ""),
             (5, "http://www.a.example/z", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "http://a.example/", "x" * 200_000)]
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path,
                   datetime(2024, 1, 2, tzinfo=timezone.utc))
    got = capture_histories(spark, path).collect()
    refers = {1: 2, 3: 4}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == {
        (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
         "revisit" if i in refers else "response", refers.get(i))
        for i, _, html in pages for data in [(html or "").encode()]}
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)


def test_archives_of_large_pages_stay_small(spark, monkeypatch):
    monkeypatch.setattr("cohortlens.llm.warc.BYTES_PER_FILE", 40_000)
    monkeypatch.setattr("cohortlens.llm.warc.RECORDS_PER_FILE", 20)
    path = scratch_path(spark, "archives")
    pages = spark.range(0, 60, 1, 1).selectExpr("id page_id", "'http://a.example/' || id url",
                                                "repeat(cast(id % 10 as string), if(id % 3 = 0, 9000, 10) + id) html")
    write_archives(pages, path, datetime(2024, 1, 2, tzinfo=timezone.utc))
    sizes = [r.length for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert max(sizes) < 50_000 and len(sizes) < 10
    assert capture_histories(spark, path).select("page_id").distinct().count() == 60


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    write_archives(empty, path, datetime(2024, 1, 2, tzinfo=timezone.utc))
    assert capture_histories(spark, path).count() == extract_main_text(empty).count() == 0


def test_deeply_nested_pages_take_linear_time():
    begun = time.process_time()
    assert Page("<div><span>" * 15_000 + "the end" + "</b>" * 15_000).main_text() == "the end"
    assert time.process_time() - begun < 10


def test_a_very_long_text_has_few_beside_it():
    lanes = lay_out([np.zeros(1_000_000, np.int16), *[np.zeros(50, np.int16)] * 300])
    assert lanes.codes.size <= CELLS and len(lanes.places) == 301


ARTICLE = "<h1>A title</h1><p>First   <b>bold</b> &amp; <a href=x>link</a><br>text.<p>Second one."


def test_main_text_of_marked_pages():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar"><header>Top</header>
    <nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies</div><form>Search</form><article>{ARTICLE}
    <script>var a = "</p>";</script><div class="ad">Buy</div></article><aside>Side</aside>
    <section id="comments"><article><p>{'A long reader comment. ' * 30}</p></article></section><footer>End</footer></body>"""
    assert Page(page).main_text() == "A title\nFirst bold & link text.\nSecond one."


def test_main_text_without_marks_goes_by_density():
    links = "".join(f"<li><a href=x>Another page {i}</a></li>" for i in range(20))
    body = "".join(f"<p>{'Plain words of the story. ' * 8}</p>" for _ in range(6))
    text = Page(f"<body><div><ul>{links}</ul></div><div><div>{body}</div></div>").main_text()
    assert text.count("\n") == 5 and "Another" not in text


def test_names_alone_do_not_drop_the_article():
    story = "".join(f"<p>{'Plain words of the story. ' * 8}</p>" for _ in range(6))
    side = '<div class="sidebar"><p>About this site and its writers.</p></div>'
    remarks = f"""<div id="comments">{f'<div class="comment"><p>{"A reader comment. " * 20}</p></div>' * 9}</div>"""
    for around in ('div class="content-sidebar-wrap"', 'div class="has-sidebar has-comments"', 'form action="x"'):
        page = f"<body><{around}><div><h1>Title</h1>{story}</div>{side}</{around.split()[0]}>{remarks}</body>"
        text = Page(page).main_text()
        assert text.count("Plain") == 48 and "About" not in text and "reader" not in text
    page = f"""<article><header class="entry-header"><h1 id="related-work">Title</h1></header>{story}
    <section id="discussion"><h2 id="discussion-1">Discussion</h2><p>It was a short discussion of the story.</p></section>
    <section id="related-work"><h2><span id="Related_work">Work</span></h2><p>Other stories are <a href=x>longer</a> than this.</p>
    </section><div class="related"><ul><li><a href=x>Another page</a><li><a href=x>One more page</a></ul></div>{remarks}</article>"""
    lines = Page(page).main_text().split("\n")
    assert lines[0] == "Title" and lines[7:] == [
        "Discussion", "It was a short discussion of the story.", "Work", "Other stories are longer than this."]


def test_main_text_of_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "just text"), (4, "<p>cut &am"), (5, "<p>cut</p><di"), (6, "<div>" * 5000 + "deep")]
    got = extract_main_text(spark.createDataFrame(pages, "text int, html string").withColumnRenamed("text", "page"))
    assert [r.text for r in got.orderBy("page").collect()] == ["", "", "just text", "cut &am", "cut", "deep"]


def test_conversations_come_back_from_their_format(spark):
    # Made-up turns that imitate the marks of the template and its escapes.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", r"<\/s> <\\/s> [\INST] \ <<s>"),
             (2, 0, "assistant", None), (2, 1, None, "x"), (2, 1, "tool\n<s>", "y"), (None, 0, "user", ""), (None, 0, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = format_conversations(df)
    assert all(s.text.count("</s>") == 0 for s in segments.collect() if s.text not in ("</s>",))
    got = {r.conv_id: r for r in read_back(segments).collect()}

    def digest(rows):
        return hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in rows).encode()).hexdigest()

    assert got[1].turns_sha256 == digest([("user", turns[1][3]), ("assistant", turns[0][3])])
    assert got[1].valid and not got[2].valid and not got[None].valid
    assert (got[1].loss_chars, got[1].loss_sha256) == (21, hashlib.sha256(turns[0][3].encode()).hexdigest())
    assert got[2].turns_sha256 == digest([("assistant", None), (None, "x"), ("tool\n<s>", "y")])
    assert got[None].n_turns == 2


def test_vectors_link_as_in_brute_force(spark):
    pick, rows = random.Random(5), []
    for i in range(150):
        center = [random.Random(i // 10).gauss(0, 1) for _ in range(20)]
        rows.append((i, [x + pick.gauss(0, 0.2) for x in center], i % 2))
    rows += [(200, None, 1), (201, [0.0] * 20, 1), (202, [math.nan] * 20, 1), (203, rows[0][1], None), (204, rows[0][1], 0),
             (204, rows[0][1], 0), (205, [1.0, None], 0)]
    kinds = "vec_id long, embedding array<double>, label int"

    def cosine(a, b):
        if a is None or b is None or None in a or None in b or len(a) != len(b):
            return -1
        size = math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))
        return sum(x * y for x, y in zip(a, b)) / size if size > 0 else -1

    root, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if la is not None and la == lb and cosine(a, b) >= 0.93:
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = near_vectors(spark.createDataFrame(rows, kinds)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(
        (row[0], n, rows[r][0]) for row, n, r in zip(rows, links, root))
    assert near_vectors(spark.createDataFrame([], kinds)).count() == 0


def test_buckets_do_not_depend_on_longer_vectors_beside():
    pick = random.Random(6)
    rows = pd.DataFrame({"row_id": range(9), "label": 1, "copies": 1, "embedding": [
        [pick.gauss(0, 1) for _ in range(200 if i == 8 else 20)] for i in range(9)]})
    alone, beside = (next(_hashed(iter([x])))["buckets"] for x in (rows[:8], rows))
    assert all((a == b).all() for a, b in zip(alone, beside[:8], strict=True))


def test_copies_of_a_vector_count_as_links(spark):
    rows = [(i, [0.0 if i % 2 else -0.0, 1.0], 1) for i in range(3000)] + [(-5, [0.1, 1.0], 1), (9000, [1.0, 0.0], 1)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got if r.vec_id != 9000} == {(3000, -5)} and len(got) == 3002
    assert [(r.n_links, r.kept) for r in got if r.vec_id == 9000] == [(0, True)]
