"""Archives of web pages: what is written comes back, by index, and other readers can open it."""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from graphmill.llm import warc

DATE = "2026-01-31T12:00:00Z"
PAGE = "<p>été</p>" * 20
# Made-up pages: equal payloads, short ones, line breaks that look like the end of a record, and odd rows.
PAGES = [
    (9, "http://a.example/9", PAGE), (3, "http://a.example/3", PAGE), (12, None, PAGE), (3, "http://a.example/3", PAGE),
    (1, "http://a.example/a b\r\nWARC-Type: x", "tiny"), (2, "http://a.example/2", "tiny"), (4, "http://a.example/4", None),
    (5, "", "\r\n\r\nWARC/1.1\r\n\r\n" * 30), (None, "http://a.example/none", PAGE), (6, "http://b.example/", "x" * 3_000_000),
]


def _archived(spark, folder, pages, **options):
    table = spark.createDataFrame(pages, "key long, url string, payload string").withColumn("n", F.lit(1)).repartition(3)
    return warc.write_archives(warc.mark_revisits(table), folder, DATE, **options)


def test_pages_come_back_whole(spark, tmp_path):
    index = _archived(spark, str(tmp_path), PAGES, archive_bytes=500)
    assert index.select("archive").distinct().count() > 3
    columns = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    got = warc.read_records(index, str(tmp_path)).select(*columns[:-1], F.col("payload").cast("string")).collect()
    expected = []
    for key, _, payload in PAGES:
        data = (payload or "").encode()
        later = payload == PAGE and key not in (3, None)
        kind = ("revisit", 3, None) if later else ("response", None, data.decode())
        expected.append((key, len(data), hashlib.sha256(data).hexdigest(), *kind))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_a_selection_reads_its_records_only(spark, tmp_path):
    index = _archived(spark, str(tmp_path), PAGES)
    some = warc.read_records(index.filter("url like '%b.example%' or key = 2"), str(tmp_path)).collect()
    assert {(r["key"], r["payload_bytes"]) for r in some} == {(6, 3_000_000), (2, 4)}
    assert warc.read_records(index.filter("key = -1"), str(tmp_path)).collect() == []


def test_neighbours_share_a_range():
    far = 10 + warc.GAP_BYTES
    places = [("a", 0, 10), ("a", 10, 5), ("a", 20 + far, 5), ("b", 0, 7), ("b", 7, warc.RANGE_BYTES)]
    assert [(r[0], r[1], r[2], len(r[3])) for r in warc.byte_ranges(iter(places))] == [
        ("a", 0, 15, 2), ("a", 20 + far, 25 + far, 1), ("b", 0, 7, 1), ("b", 7, 7 + warc.RANGE_BYTES, 1),
    ]


def test_archives_are_plain_gzip_members(spark, tmp_path):
    index = _archived(spark, str(tmp_path), PAGES)
    text = b"".join(gzip.open(os.path.join(tmp_path, "archives", r["archive"])).read() for r in index.select("archive").distinct().collect())
    assert text.count(b"WARC-Date: " + DATE.encode()) == len(PAGES)
    assert b"WARC-Target-URI: http://a.example/a%20b%0D%0AWARC-Type:%20x\r\n" in text


def test_no_pages(spark, tmp_path):
    assert warc.read_records(_archived(spark, str(tmp_path), []), str(tmp_path)).collect() == []
