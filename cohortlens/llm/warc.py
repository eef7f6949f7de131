"""Write web pages to WARC archives and merge the archives' indexes into capture histories."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import scratch_path, written

LINE = "\r\n"
RECORDS_PER_FILE = 4000
#: Readers take an archive as a whole; Spark can't hold 2 GB in one value.
BYTES_PER_FILE = 1 << 30
CAPTURES_PER_RANGE = 50_000
BROADCAST_ROWS = 200_000
RECORD_ID = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, archive string, offset long")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in upper-case base32, from five hexadecimal digits to four letters at a time."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured_at: datetime, smallest_revisit: int = 0) -> None:
    """Write one record for each row of page_id, url and html to uncompressed WARC files in ``path``.

    Of records with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the largest page_id is the response, and the others are revisits of it
    without a payload. A null page is an empty payload. Rows that share the
    largest page_id are all responses, as are rows without page_id when their
    group has no other. ``path`` must not exist yet.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "digest": base32_sha1(F.col("payload")), "size": F.octet_length("payload")})
    latest = written(rows.where(F.col("size") >= smallest_revisit).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    if latest.count() <= BROADCAST_ROWS:
        latest = F.broadcast(latest)
    rows = rows.join(latest, "digest", "left")

    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("size"), F.lit(LINE * 2))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")

    def record_id(page: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(">"))

    refers = F.concat(F.lit(f"WARC-Profile: {PROFILE}{LINE}WARC-Refers-To: "), record_id("latest"), F.lit(LINE))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), record_id("page_id"),
        F.lit(f"{LINE}WARC-Date: {captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}{LINE}WARC-Target-URI: "),
        target, F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(LINE),
        F.when(revisit, refers).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length(body),
        F.lit(LINE * 2), body)
    # Two line ends close a record, so the text writer's line separator completes the format.
    records = rows.select("size", record.alias("value"))
    usual = BYTES_PER_FILE // RECORDS_PER_FILE
    largest = rows.agg(F.max("size")).first()[0] or 0

    def write(some: DataFrame, per_file: int, mode: str = "error") -> None:
        some.select("value").write.mode(mode).option("lineSep", LINE * 2).option(
            "maxRecordsPerFile", per_file).text(path)

    write(records.where(F.col("size") <= usual), RECORDS_PER_FILE)
    if largest > usual:
        write(records.where(F.col("size") > usual), max(1, BYTES_PER_FILE // largest), "append")


def url_key(url: str) -> str:
    """The host's parts in reverse, then the path: sorts the pages of a site together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", host)
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def read_records(data: bytes) -> Iterator[tuple[int, dict[bytes, bytes], memoryview]]:
    """(offset, header fields in lower case, block) of each record of an uncompressed archive."""
    at, view = 0, memoryview(data)
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(b": ", 1) for line in data[at:end].split(b"\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        size = int(fields[b"content-length"])
        yield at, fields, view[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _capture(archive: str, offset: int, fields: dict[bytes, bytes], block: memoryview) -> dict[str, Any]:
    def page(name: bytes) -> int | None:
        number = fields[name].decode()[len(RECORD_ID) + 1:-1]
        return None if number == "none" else int(number)

    kind = fields[b"warc-type"].decode()
    digest = fields[b"warc-payload-digest"].decode().removeprefix("sha1:")
    head, _, payload = bytes(block).partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged record in {archive} at {offset}")
    return {
        "url_key": url_key(fields[b"warc-target-uri"].decode()), "captured_at": fields[b"warc-date"].decode(),
        "page_id": page(b"warc-record-id"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
        "refers_to": page(b"warc-refers-to") if kind == "revisit" else None, "archive": archive, "offset": offset,
    }


def capture_order(capture: dict[str, Any]) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is not None, page, capture["archive"], capture["offset"]


def _index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive, sorted: one run per file."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            name, data = path.as_py().rpartition("/")[2], content.as_py()
            run = sorted((_capture(name, *record) for record in read_records(data)), key=capture_order)
            for place, capture in enumerate(run):
                capture["place"] = place
            if run:
                yield pa.RecordBatch.from_pylist(run, schema=_RUN)


_RUN = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                  ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                  ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("place", pa.int64())])


def merge_runs(runs: Iterable[Iterable[Any]], key: Callable[[Any], Any]) -> Iterator[Any]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there, so the next item takes one
    comparison for each level. Of equal items, the one from the earlier run is first.
    """
    sources = [iter(run) for run in runs]
    n = len(sources)

    def advance(i: int) -> tuple:
        item = next(sources[i], sources)  # ``sources`` itself marks the end of a run
        return (True, i, None, None) if item is sources else (False, key(item), i, item)

    heads = [advance(i) for i in range(n)]
    losers = [0] * n
    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        first = heads[a][:3] < heads[b][:3]
        winners[node], losers[node] = (a, b) if first else (b, a)
    best = winners[1] if n > 1 else 0
    while n and not heads[best][0]:
        yield heads[best][3]
        heads[best] = advance(best)
        node = (best + n) // 2
        while node:
            if heads[losers[node]][:3] < heads[best][:3]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into one range of keys."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    starts = [i for i, row in enumerate(rows) if not i or row["archive"] != rows[i - 1]["archive"]]
    runs = [rows[a:b] for a, b in zip(starts, [*starts[1:], len(rows)])]
    merged = list(merge_runs(runs, capture_order))
    if merged:
        yield pa.RecordBatch.from_pylist(merged, schema=_RUN.remove(_RUN.get_field_index("place")))


def capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives of a folder, ordered by URL key, time and page.

    Each archive gives a sorted run. Key ranges of about ``CAPTURES_PER_RANGE``
    captures are merged from their part of every run; the ranges follow each other
    in the partitions of the result. Many captures of one URL spread over ranges by
    time and page. A damaged payload is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = written(files.mapInArrow(_index_runs, CAPTURE + ", place long"), "index-runs")
    ranges = max(1, -(-runs.count() // CAPTURES_PER_RANGE))
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id").sortWithinPartitions(
        "archive", "place").mapInArrow(_merge_range, CAPTURE)


def page_archive_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive all pages, then list every capture from the archives' merged index."""
    path = path or scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path, datetime.now(timezone.utc))
    return capture_histories(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset")
