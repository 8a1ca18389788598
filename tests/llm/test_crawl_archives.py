"""Archives as crawlers write them, and pages of which most are copies."""

from __future__ import annotations

import hashlib
import io
import zlib

import pytest

from zonewatch.llm import warc


def _member(kind: str, block: bytes, **fields: str) -> bytes:
    """A made-up record with only the fields given, as a gzip member."""
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in {"WARC_Type": kind, **fields, "Content_Length": str(len(block))}.items()]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def test_records_of_a_crawl(spark, tmp_path):
    http = "application/http; msgtype=response"
    page = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n<p>hi</p>"
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    records = [
        _member("warcinfo", b"software: x\r\n", WARC_Record_ID="<urn:uuid:1>", Content_Type="application/warc-fields"),
        _member("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", WARC_Record_ID="<urn:uuid:2>", WARC_Target_URI="http://a/",
                Content_Type="application/http; msgtype=request"),
        _member("response", page, WARC_Record_ID="<urn:uuid:3>", WARC_Target_URI="<http://a/>", Content_Type=http,
                WARC_Payload_Digest="sha256:" + hashlib.sha256(b"<p>hi</p>").hexdigest(), WARC_Block_Digest="blake9:unknown"),
        _member("response", chunked, WARC_Record_ID="<urn:uuid:4>", Content_Type=http, WARC_Payload_Digest="sha1:" + "A" * 32),
        _member("revisit", b"", WARC_Record_ID="<urn:uuid:5>", WARC_Refers_To="<urn:uuid:3>"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    found = warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/crawl.warc.gz",)], "archive string")).collect()
    assert [(r["page_id"], r["record_type"], r["url"], r["refers_to"], r["payload_bytes"]) for r in found] == [
        ("urn:uuid:1", "warcinfo", None, None, 13), ("urn:uuid:2", "request", "http://a/", None, 0),
        ("urn:uuid:3", "response", "http://a/", None, 9), ("urn:uuid:4", "response", None, None, 12),
        ("urn:uuid:5", "revisit", None, "urn:uuid:3", None),
    ]
    assert bytes(found[2]["payload"]) == b"<p>hi</p>" and found[4]["payload_digest"] is None
    wrong = _member("response", page, Content_Type=http, WARC_Payload_Digest="md5:" + "0" * 32)
    with pytest.raises(ValueError, match="payload does not match"):
        list(warc.read_archive(io.BytesIO(wrong)))


def test_many_copies_refer_to_the_smallest_id_and_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, None, "copy" if i % 3 else f"page {i}") for i in range(600)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/a"), payloads=False).collect()
    assert {int(r["page_id"]): r["refers_to"] for r in rows} == {i: "1" if i % 3 and i > 1 else None for i in range(600)}
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/b")).count() == 0
