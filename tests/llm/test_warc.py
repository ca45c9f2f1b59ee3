"""Web archives: written, indexed and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from trafficlab.llm import warc

PAGES = "page_id long, url string, html string"


def sha1(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def read_back(pages, path, **given):
    files = warc.write_archives(pages, path, **given)
    return files, warc.index_archives(files)


def test_pages_come_back_with_one_copy_of_each_content(spark, fresh_dir):
    pages = {1: ("http://a.test/x", "same é"), 2: ("http://b.test/ y\r\nWARC-Type: fake", "same é"), 3: (None, "same é"),
             4: ("http://c.test/", None), 5: ("http://d.test/", ""), 6: ("http://e.test/é", "\r\n\r\nWARC/1.1\r\n\r\n"),
             7: ("http://f.test/", "long " * 2_000_000), -8: ("", "\x00\U0001d4b3"), 9: ("http://g.test/", "ab"),
             10: ("http://g.test/", "ab")}
    rows = [(i, url, html) for i, (url, html) in pages.items()] + [(None, "http://no.test/", "same é")]
    table = spark.createDataFrame(rows, PAGES).selectExpr("*", "'clash' AS sha1", "0 AS kept").repartition(3)
    files, index = read_back(table, f"{fresh_dir}/all", min_revisit_bytes=0)
    got = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_records(index).collect()}
    assert set(got) == set(pages)
    same = {html or "": max(i for i, (_, other) in pages.items() if (other or "") == (html or ""))
            for _, html in pages.values()}
    for i, (url, html) in pages.items():
        html = html or ""
        first = same[html] == i
        assert (got[i].payload_digest, got[i].payload_bytes) == (sha1(html), len(html.encode()))
        assert (got[i].record_type, got[i].refers_to) == (
            ("response", None) if first else ("revisit", f"urn:page:{same[html]}"))
        assert got[i].payload == (bytearray(html.encode()) if first else None)
    assert got[2].url == "http://b.test/%20y%0D%0AWARC-Type:%20fake"
    assert got[3].url is None and got[6].url == "http://e.test/%C3%A9"
    assert sum(r.records for r in files.collect()) == len(pages)

    _, larger = read_back(table, f"{fresh_dir}/larger", min_revisit_bytes=3)
    assert {r.record_id for r in warc.read_records(larger).collect() if r.record_type == "revisit"} == {
        "urn:page:1", "urn:page:2"}


def test_chosen_records_are_read_by_their_place(spark, fresh_dir):
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", f"page {i} " * 50) for i in range(500)], PAGES)
    _, index = read_back(pages.repartition(4), fresh_dir)
    chosen = index.where("url LIKE '%7'")
    assert {bytes(r.payload).decode() for r in warc.read_records(chosen).collect()} == {
        f"page {i} " * 50 for i in range(7, 500, 10)}


def test_joined_ranges_cover_every_record_once():
    places = [("a", 0, 10), ("a", 10, 5), ("a", 20 + warc.MAX_GAP, 5), ("b", 0, 7), ("b", 7, warc.MAX_READ), ("b", 7, 1)]
    reads = list(warc.joined_ranges(places))
    assert [(file, *place) for file, _, _, found in reads for place in found] == places
    assert [(file, start, end) for file, start, end, _ in reads] == [
        ("a", 0, 15), ("a", 20 + warc.MAX_GAP, 25 + warc.MAX_GAP), ("b", 0, 7), ("b", 7, 7 + warc.MAX_READ)]


@pytest.mark.parametrize("packed", [True, False])
def test_archives_of_other_writers(spark, fresh_dir, packed):
    def record(kind, body, *fields):
        head = "\r\n".join(["WARC/1.0", f"warc-type: {kind}", *fields, f"Content-Length: {len(body)}", "", ""])
        return head.encode() + body + b"\r\n\r\n"

    records = [record("warcinfo", b"software: none"),
               record("response", b"HTTP/1.0 200 OK\r\n\r\nhello", "WARC-Target-URI: http://a.test/",
                      "Content-Type: application/http"),
               record("resource", b"x" * 3_000_000, "WARC-Target-URI: http://b.test/"),
               record("response", b"", "Content-Type: application/http")]
    path = f"{fresh_dir}/other.warc"
    with open(path, "wb") as file:
        file.write(b"".join(gzip.compress(r) if packed else r for r in records))
    index = warc.index_archives(spark.createDataFrame([(path,)], "file string"))
    assert [(r.url, r.record_type) for r in index.orderBy("offset").collect()] == [
        (None, "warcinfo"), ("http://a.test/", "response"), ("http://b.test/", "resource"), (None, "response")]
    got = {r.url: r for r in warc.read_records(index.where("url IS NOT NULL")).collect()}
    assert bytes(got["http://a.test/"].payload) == b"hello"
    assert got["http://b.test/"].payload_bytes == 3_000_000


def test_an_empty_table(spark, fresh_dir):
    files, index = read_back(spark.createDataFrame([], PAGES), fresh_dir)
    assert (files.count(), index.count(), warc.read_records(index).count()) == (0, 0, 0)
