"""Archives hold every page and their index is ordered."""

import base64
import hashlib
import heapq
import os
import random

import pytest

from valorem.llm.archive import (
    capture_history,
    merge_sorted,
    parse_record,
    record_bytes,
    write_archives,
)

SCHEMA = "page_id long, url string, html string, captured_at string"


def captures_of(pages, folder):
    return capture_history(write_archives(pages, folder), folder).collect()


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://www.site{i % 7}.example/p{i % 5}?q=é {i}", f"<p>{i % 20}</p>" * (i % 9),
             f"2024-01-{i % 28 + 1:02}T00:00:00Z") for i in range(300)]
    rows += [(300, None, None, None), (301, "http://[bad", "x", None), (302, "", "", None)]
    found = captures_of(spark.createDataFrame(rows, SCHEMA).repartition(4), f"file://{tmp_path}/warc")
    largest: dict[str, int] = {}
    for page_id, _, html, _ in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", -1))
    payloads = {page_id: html or "" for page_id, _, html, _ in rows}
    assert sorted(row.page_id for row in found) == sorted(payloads)
    for row in found:
        raw = payloads[row.page_id].encode()
        whole = largest[payloads[row.page_id]]
        assert row.payload_bytes == len(raw)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            ("response", None) if whole == row.page_id else ("revisit", whole))
    order = [(row.url_key, row.captured_at, row.page_id) for row in found]
    assert order == sorted(order)


def test_sample_pages_all_come_back(spark, sample_root, tmp_path):
    pages = spark.read.parquet(os.path.join(sample_root, "pages.parquet"))
    found = captures_of(pages, f"file://{tmp_path}/warc")
    assert sorted(row.page_id for row in found) == sorted(r.page_id for r in pages.select("page_id").collect())


def test_damaged_payload_is_noticed():
    payload = b"<p>made up, and damaged on purpose</p>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record = record_bytes(1, "http://a.example/", None, payload, digest, None)
    assert parse_record("a", 0, record)[6:8] == (len(payload), digest)
    for damaged in (record.replace(b"made", b"Made"), record[:-9]):
        with pytest.raises(ValueError, match="differs"):
            parse_record("a", 0, damaged)


def test_no_pages(spark, tmp_path):
    assert captures_of(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/warc") == []


def test_merge_equals_heap():
    rng = random.Random(3)
    for count in range(9):
        runs = [sorted((rng.randint(0, 20), i) for i in range(rng.randint(0, 12))) for _ in range(count)]
        assert list(merge_sorted(runs, lambda entry: entry)) == list(heapq.merge(*runs))
