import gzip
import hashlib
import os
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from tableshift.llm import warc


@pytest.fixture(scope="module")
def rows():
    noise = os.urandom(30_000).hex()
    # A page that holds archive-like bytes, copies, an empty one and a null one.
    return [
        (1, "http://a/1", "<p>é</p>"),
        (2, "http://a/2", "<p>é</p>"),
        (3, None, None),
        (4, "http://a/4\r\nx", ""),
        (5, "http://a/5", noise),
        (6, "http://a/6", "\u001f\u008b\u0008 WARC/1.1\r\n\r\n"),
        (7, "http://a/7", "<p>é</p>"),
        (8, "http://a/8", "unique"),
        (8, "http://a/8", "unique"),
    ]


@pytest.mark.parametrize("range_bytes", [100, 997, 1 << 20])
def test_records_come_back_once_whatever_the_ranges(spark, rows, range_bytes):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.withColumn("payload", F.lit(1)).coalesce(2)
    archives = warc.write_archives(pages)
    found = warc.read_archives(archives, range_bytes).collect()
    assert len(found) == len(rows)
    by_id = {int(r.record_id.removeprefix("urn:page:")): r for r in found}
    for page_id, _, html in rows:
        raw, r = (html or "").encode(), by_id[page_id]
        assert r.payload_bytes == len(raw)
        assert r.payload_digest == b32encode(hashlib.sha1(raw).digest()).decode()
        if r.record_type == "response":
            assert bytes(r.payload) == raw
    refers = {k: r.refers_to for k, r in by_id.items() if r.record_type == "revisit"}
    assert refers == {1: "urn:page:7", 2: "urn:page:7", 3: "urn:page:4"}


def test_short_payloads_can_stay_responses(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages, least_bytes=5)).where("record_type = 'revisit'")
    assert {r.record_id for r in found.collect()} == {"urn:page:1", "urn:page:2"}


def test_an_archive_is_plain_gzip(spark, rows):
    pages = spark.createDataFrame(rows[:1], "page_id long, url string, html string")
    path = warc.write_archives(pages).first().path.removeprefix("file:")
    with gzip.open(path) as f:
        assert f.read().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_empty_table_gives_no_archive(spark, rows):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(pages)
    assert archives.count() == 0
    assert warc.read_archives(archives).count() == 0


def record(kind, block, *lines):
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", f"Content-Length: {len(block)}", *lines]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_archives_of_other_writers(spark, tmp_path):
    # Made up for the test: an archive with all kinds of records, as crawlers write them.
    http, sha = "Content-Type: application/http; msgtype=response", b32encode(hashlib.sha1(b"Hello world").digest()).decode()
    chunked = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n5;x=1\r\nHello\r\n6\r\n world\r\n0\r\n\r\n"
    archive = tmp_path / "crawl.warc.gz"
    archive.write_bytes(
        record("warcinfo", b"software: none\r\n", "Content-Type: application/warc-fields")
        + record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request")
        + record("response", chunked, http, "warc-target-uri:<http://a/>", f"WARC-Payload-Digest: sha1:{sha}")
        + record("response", b"a 1.2.3.4", "Content-Type: text/dns", "WARC-Target-URI: dns:a")
        + record("metadata", b"", "WARC-Target-URI: http://a/")
        + record("response", b"HTTP/1.0 200 OK\r\n\r\nno length", http, "WARC-Target-URI: http://b/")
        + record("revisit", b"", "WARC-Target-URI: http://c/", "WARC-Refers-To: <urn:response>")
    )
    listed = spark.createDataFrame([(str(archive), archive.stat().st_size)], "path string, bytes long")
    for range_bytes in (150, 1 << 20):
        found = {r.url: r for r in warc.read_archives(listed, range_bytes).collect()}
        assert found.keys() == {"http://a/", "http://b/", "http://c/"}
        assert (bytes(found["http://a/"].payload), found["http://a/"].payload_digest) == (b"Hello world", sha)
        assert (bytes(found["http://b/"].payload), found["http://b/"].payload_bytes) == (b"no length", 9)
        assert found["http://c/"][1:] == ("revisit", "http://c/", "urn:response", None, None, None)


def test_changed_payloads_are_an_error():
    http = b"HTTP/1.1 200 OK\r\n\r\nchanged"
    lines = ["Content-Type: application/http", "WARC-Payload-Digest: sha1:AAAA"]
    with pytest.raises(ValueError, match="does not hold"):
        warc.parse(gzip.decompress(record("response", http, *lines)))
    assert warc.parse(gzip.decompress(record("response", http, *lines, "WARC-Truncated: length")))[-1] == b"changed"
