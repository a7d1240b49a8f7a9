"""Web archives: round trips and revisits, on pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from starloom.llm import web_archives
from starloom.llm.web_archives import (archived_pages, deduplicate, page_records, read_archives, with_payload_facts,
                                       write_archives)
from starloom.session import scratch_dir

SCHEMA = "page_id long, url string, html string, payload string"
LONG = "é" * 60


def expected(pages):
    payloads = {p: (html or "").encode() for p, _, html, _ in pages}
    found = set()
    for p, payload in payloads.items():
        first = min(q for q, other in payloads.items() if other == payload)
        revisit = len(payload) >= 100 and first != p
        found.add((p, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                   first if revisit else None))
    return found


@pytest.mark.parametrize("groups", [200_000, 1])
def test_pages_come_back_with_equal_payloads_once(spark, monkeypatch, groups):
    monkeypatch.setattr(web_archives, "BROADCAST_GROUPS", groups)
    monkeypatch.setattr(web_archives, "HOT_ROWS", 10)
    # Payloads that hold the beginning and the end of a record, white space and odd addresses.
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n" * 5 + "\r\n\r\n"
    pages = [(9, "http://a b/\r\nx: y", LONG, "z"), (4, None, LONG, "z"), (5, "u", "short", "z"), (6, "u", "short", "z"),
             (1, "u", None, "z"), (2, "u", "", "z"), (7, "u", tricky, "z"), (8, "u", tricky, "z"), (3, "u", tricky + " ", "z"),
             (10, "u", "x" * 99, "z"), (11, "u", "x" * 99, "z"), (12, "u", "\r\n" * 50, "z"), (13, "u", "\r\n" * 50, "z")]
    pages += [(100 + i, "u", "copy " * 30, "z") for i in range(40)]
    folder = scratch_dir(spark, "pages-test")
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{folder}/pages.parquet")
    found = [tuple(r) for r in archived_pages(spark, folder).collect()]
    assert len(found) == len(pages) and set(found) == expected(pages)


def test_records_follow_the_format(spark):
    folder = scratch_dir(spark, "format-test")
    pages = spark.createDataFrame([(1, "http://a/é", LONG, "z"), (2, "http://b/", LONG, "z")], SCHEMA).coalesce(1)
    write_archives(deduplicate(page_records(pages), "page_id"), folder)
    files = [os.path.join(folder, name) for name in os.listdir(folder) if name.endswith(".gz")]
    data = b"".join(gzip.open(name).read() for name in files)
    kinds = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[size:size + 4] == b"\r\n\r\n"
        kinds.append((fields["WARC-Type"], fields["WARC-Record-ID"], fields.get("WARC-Refers-To"), fields["WARC-Target-URI"]))
        data = data[size + 4:]
    assert sorted(kinds) == [("response", "<urn:page:1>", None, "http://a/é"),
                             ("revisit", "<urn:page:2>", "<urn:page:1>", "http://b/")]


def test_archives_can_be_merged_again(spark):
    folders = [scratch_dir(spark, "merge-test") for _ in range(3)]
    for folder, ids in zip(folders, ([5, 6], [3, 4])):
        pages = spark.createDataFrame([(i, "u", LONG, "z") for i in ids], SCHEMA)
        write_archives(deduplicate(page_records(pages), "page_id"), folder)
    both = read_archives(spark, folders[0]).unionByName(read_archives(spark, folders[1]))
    write_archives(deduplicate(both), folders[2])
    found = with_payload_facts(read_archives(spark, folders[2])).collect()
    assert {r.record_id: (r.refers_to, r.payload_bytes) for r in found} == {
        "urn:page:3": (None, 120), **{f"urn:page:{i}": ("urn:page:3", 120) for i in (4, 5, 6)}}


def test_rows_without_values(spark):
    folder = scratch_dir(spark, "null-test")
    rows = [(None, None, LONG, "z"), (7, "u", LONG, "z"), (7, "u", LONG, "z"), (8, "u", LONG, "z")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/pages.parquet")
    found = sorted(((r.page_id or 0), r.record_type, r.refers_to) for r in archived_pages(spark, folder).collect())
    assert found == [(0, "revisit", 7), (7, "response", None), (7, "response", None), (8, "revisit", 7)]
    empty = scratch_dir(spark, "empty-test")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{empty}/pages.parquet")
    assert archived_pages(spark, empty).collect() == []
