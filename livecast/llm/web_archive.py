"""Derive metadata and plain-text records from the response records of a web archive.

For each archived response there are two new records: ``metadata`` describes
it as JSON, ``conversion`` holds the readable text of an HTML page. Both refer
to the response by its record id and keep its address, date, headers and
digests, so that either can be traced to the page it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_COLUMNS = ("record_id", "target_uri", "date", "warc_headers", "block")

_SCHEMA = """record_id string, type string, refers_to string, target_uri string, date string,
    content_type string, block_digest string, source_payload_digest string, warc_headers map<string,string>, content string"""

# Elements whose content isn't text to read, and elements that end a line. A head has no text besides
# that of these elements: with any other the body begins, whether the head is closed or not.
_HIDDEN = {"script", "style", "noscript", "template", "title"}
_LINES = {
    "address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul",
}
_TAG = re.compile(r"<!--|<(/?)([a-zA-Z][a-zA-Z0-9]*)([^<>]*)>|<[!?][^<>]*>")
_TITLE = re.compile(r"<title[^<>]*>([^<]*)", re.I)
_LINK = re.compile(r"<a\s[^<>]*?href\s*=\s*[\"']?([^\"'<>\s]+)", re.I)
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"charset=[\"']?([A-Za-z0-9_-]+)", re.I)


def digest(content: bytes) -> str:
    """SHA-1 in the form that archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and payload; a block without a header end is all payload."""
    head, mark, payload = block.partition(b"\r\n\r\n")
    if not mark or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    return status, [(name.strip(), value.strip()) for name, colon, value in pairs if colon], payload


def _joined_chunks(payload: bytes) -> bytes:
    """The content of a chunked payload, as far as it goes; one stored without chunks is returned as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if payload[at : at + 2] == b"\r\n" else 1
    return b"".join(parts) if parts and at >= len(payload) else payload


def _inflated(payload: bytes, window: int) -> bytes:
    parts = []
    while payload:
        stream = zlib.decompressobj(window)
        try:
            parts.append(stream.decompress(payload))
        except zlib.error:
            if not parts:
                raise
            break  # what follows the last compressed part is padding
        payload = stream.unused_data
    return b"".join(parts)


def _decompressed(payload: bytes, coding: str) -> bytes:
    """The payload without one compression; one stored without it is returned as it is."""
    if coding in ("gzip", "x-gzip", "deflate"):
        for window in (47, -15) if coding == "deflate" else (47,):  # some servers leave out the header of deflate
            try:
                return _inflated(payload, window)
            except zlib.error:
                continue
    elif coding in ("br", "zstd"):
        try:
            with pa.CompressedInputStream(pa.BufferReader(payload), "brotli" if coding == "br" else coding) as stream:
                return stream.read()
        except OSError:
            pass
    return payload


def decoded_payload(http: list[tuple[str, str]], payload: bytes) -> bytes:
    """The payload as it was before it was compressed and cut into chunks for the way."""
    for header in ("transfer-encoding", "content-encoding"):
        codings = ",".join(value for name, value in http if name.lower() == header).lower().split(",")
        for coding in map(str.strip, reversed(codings)):
            payload = _joined_chunks(payload) if coding == "chunked" else _decompressed(payload, coding)
    return payload


def readable_text(page: str) -> str:
    """The text of an HTML page, one line for each block element; unclosed elements are read as far as they go."""
    parts, at = [], 0
    while tag := _TAG.search(page, at):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if tag[0] == "<!--":
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
        elif name in _HIDDEN and not tag[1]:
            close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name in _LINES:
            parts.append("\n")
    text = html.unescape("".join([*parts, page[at:]]))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derive(record_id: str, uri: str, date: str, headers: dict[str, str], block: bytes) -> Iterator[tuple]:
    """The new records of one response, as rows of the result."""
    status, http, payload = split_response(block)
    fields = {name.lower(): value for name, value in http}
    kind = fields.get("content-type", "")
    charset = _CHARSET.search(kind)
    body = decoded_payload(http, payload)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that nobody knows
        page = body.decode("utf-8", "replace")
    is_page = "html" in kind or (not kind and "<html" in page[:1000].lower())
    source = headers.get("WARC-Payload-Digest") or digest(payload)
    about: dict = {"status": status, "headers": http, "payload_bytes": len(payload), "payload_digest": source}
    if is_page:
        title = _TITLE.search(page)
        about |= {"title": html.unescape(title[1]).strip() if title else None, "links": [html.unescape(x) for x in _LINK.findall(page)]}
    new = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if is_page:
        new.append(("conversion", "text/plain", readable_text(page)))
    for type_, content_type, content in new:
        # The same response always gets the same new ids.
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {type_}')}>"
        yield own, type_, record_id, uri, date, content_type, digest(content.encode()), source, list(headers.items()), content


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record for every response, and a conversion record for every HTML page.

    ``responses`` has the columns of ``RESPONSE_COLUMNS``; ``block`` is the
    record's content, HTTP headers included, and ``warc_headers`` may be null.
    Other columns are left out. A null block counts as empty and gives a
    metadata record. Repeated rows give repeated records.
    """
    names = [part.split()[0] for part in re.sub(r"<.*?>", "", _SCHEMA).split(",")]
    types = [pa.map_(pa.string(), pa.string()) if n == "warc_headers" else pa.string() for n in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                found = []
                for r in batch.slice(first, 500).to_pylist():
                    found += derive(r["record_id"], r["target_uri"], r["date"], dict(r["warc_headers"] or {}), r["block"] or b"")
                columns = list(zip(*found)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return responses.select(*RESPONSE_COLUMNS).mapInArrow(run, _SCHEMA)


def as_record(df: DataFrame) -> Column:
    """Each derived record in the archive format, without the two line ends that close it.

    Headers of the source follow those of the record itself, unless the record has its own.
    """
    length = F.octet_length("content").cast("string")
    lines = {
        "WARC-Type": F.col("type"), "WARC-Target-URI": F.col("target_uri"), "WARC-Date": F.col("date"),
        "WARC-Record-ID": F.col("record_id"), "WARC-Refers-To": F.col("refers_to"),
        "WARC-Block-Digest": F.col("block_digest"), "WARC-Payload-Digest": F.col("source_payload_digest"), "Content-Type": F.col("content_type"), "Content-Length": length,
    }
    inherited = F.filter(F.map_entries("warc_headers"), lambda e: ~F.lower(e["key"]).isin([k.lower() for k in lines]))
    inherited = F.transform(inherited, lambda e: F.regexp_replace(F.concat(e["key"], F.lit(": "), e["value"]), r"[\r\n]+", " "))
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *(F.concat(F.lit(f"{k}: "), v) for k, v in lines.items()), inherited)
    return F.concat(head, F.lit("\r\n\r\n"), F.col("content"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as compressed archive files, one for each partition."""
    text = records.select(as_record(records).alias("value"))
    text.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
