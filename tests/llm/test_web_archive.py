"""Derived records, read back from the files they are written to. The responses are made up."""

import base64
import glob
import gzip
import hashlib
import json
import zlib

import pyarrow as pa

from livecast.llm.web_archive import decoded_payload, derive_records, readable_text, write_archive

SCHEMA = "record_id string, target_uri string, date string, warc_headers map<string,string>, block binary, type string"
PAGE = "<html><head><title>A &amp; B</title></head><body><p>Süß &lt;3<script>x('</p>')</script><br>two  words</p><!-- no --><a href='/c'>c</a>"


def response(i, content_type, body, headers=None):
    head = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nX-Own: a: b\r\n\r\n".encode()
    return (f"<urn:r{i}>", f"http://site.example/{i}", "2025-01-01T00:00:00Z", headers, head + body, "response")


def test_readable_text():
    assert readable_text(PAGE) == "Süß <3\ntwo words\nc"
    for odd in ("<script>never closed", "<!-- never closed", "<a<a<a", "<" * 200_000, "<p" * 100_000, "<script>" * 50_000):
        readable_text(odd)


def test_a_head_may_stay_open():
    assert readable_text("<head><title>A</title><meta name=x><style>b{}</style><body><p>text") == "text"
    assert readable_text("<head><title>A</title><p>text</p>more") == "text\nmore"


def test_payloads_are_decoded_by_their_headers():
    page = PAGE.encode()
    chunked = lambda b: b"5;x=y\r\n" + b[:5] + b"\r\n" + f"{len(b) - 5:X}\r\n".encode() + b[5:] + b"\r\n0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    deflated = raw.compress(page) + raw.flush()
    cut, packed = ("Transfer-Encoding", "chunked"), ("content-encoding", "GZIP")
    for http, payload in [
        ([], page), ([cut], chunked(page)), ([packed], gzip.compress(page)), ([packed, cut], chunked(gzip.compress(page))),
        ([("Content-Encoding", "deflate")], deflated), ([("Content-Encoding", "deflate")], zlib.compress(page)),
        ([("Content-Encoding", "br")], pa.compress(page, "brotli", asbytes=True)),
        ([packed, cut], page),  # decoded by the crawler, which kept the headers
        ([packed], gzip.compress(page[:9]) + gzip.compress(page[9:])),
    ]:
        assert decoded_payload(http, payload) == page


def test_records_refer_to_their_response(spark, scratch):
    rows = [
        response(1, "text/html; charset=utf-8", PAGE.encode(), {"WARC-Payload-Digest": "sha1:KEPT", "WARC-IP-Address": "192.0.2.1", "warc-type": "response", "X-Odd": "a\r\nb"}),
        response(2, "text/html; charset=latin-1", PAGE.encode("latin-1")),
        response(3, "image/png", b"\x89PNG"),
        response(4, "text/html; charset=unheard-of", b"<p>x"),
        ("<urn:r5>", None, None, None, None, None),
    ]
    records = derive_records(spark.createDataFrame(rows, SCHEMA))
    found = {(r.refers_to, r.type): r for r in records.collect()}
    assert sorted(k[0] for k in found if k[1] == "conversion") == ["<urn:r1>", "<urn:r2>", "<urn:r4>"]
    assert len(found) == 8 and len({r.record_id for r in found.values()}) == 8
    page = found["<urn:r2>", "conversion"]
    assert page.content == "Süß <3\ntwo words\nc" and page.target_uri == "http://site.example/2"
    assert page.block_digest == "sha1:" + base64.b32encode(hashlib.sha1(page.content.encode()).digest()).decode()
    about = json.loads(found["<urn:r1>", "metadata"].content)
    assert about["title"] == "A & B" and about["links"] == ["/c"] and ["X-Own", "a: b"] in about["headers"]
    assert found["<urn:r1>", "conversion"].source_payload_digest == "sha1:KEPT"

    write_archive(records, f"{scratch}/archive")
    data = b"".join(gzip.open(path).read() for path in sorted(glob.glob(f"{scratch}/archive/*.gz")))
    read = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        assert fields["WARC-Payload-Digest"] == found[fields["WARC-Refers-To"], fields["WARC-Type"]].source_payload_digest
        if fields["WARC-Refers-To"] == "<urn:r1>":
            assert (fields["WARC-IP-Address"], fields["X-Odd"]) == ("192.0.2.1", "a b") and "warc-type" not in fields
        read.append((fields["WARC-Refers-To"], fields["WARC-Type"], rest[:size].decode()))
        data = rest[size + 4 :]
    assert sorted(read) == sorted((*k, r.content) for k, r in found.items())


def test_no_rows(spark):
    assert derive_records(spark.createDataFrame([], SCHEMA)).count() == 0
