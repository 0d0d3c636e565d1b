"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from stopclock.llm.batches import Columns, rows_to_columns, map_texts
from stopclock.llm.markup import Page
from stopclock.llm.warc import (
    Message,
    verify_digest,
    compute_digest,
    format_record,
    parse_record,
)

# Payloads that decompress beyond this size are treated as decompression bombs and reported.
MAX_PAYLOAD_BYTES = 1 << 28

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


class Derivative(NamedTuple):
    """A derived WARC record and its lookup fields."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build ``metadata`` and ``conversion`` records for each response in the ``record`` column.

    Both reference the response by ID, URI and date, and include its digests alongside their own.
    The metadata record is JSON with all WARC and HTTP headers in their original order, the title,
    the links and the conversion record's ID. The conversion record holds all visible text as UTF-8,
    one line per block element. New IDs are derived from the response ID, so reruns and duplicate
    rows produce identical bytes. No shuffle is required.

    The output columns match :class:`Derivative`. ``problem`` is null, or one of:

    - ``not_a_record`` or ``cut_off``: the input is null or malformed; all other columns are null.
    - ``not_http``, ``not_text`` or ``undecodable``: the response gets no conversion record.
    - ``digest_mismatch``: the content fails digest verification but is still converted.

    An empty payload produces an empty conversion, and long payloads are not truncated. A response
    without an ID gets one derived from its content. Other record types and extra columns are
    ignored, and empty input returns no rows.
    """
    string_fields = ", ".join(f"{name} string" for name in Derivative._fields[:-1])
    return map_texts(
        records.select("record"),
        "record",
        _derive_batch,
        f"{string_fields}, record binary",
    )


def _derive_batch(batch: pa.RecordBatch) -> Columns:
    rows = [
        row
        for content in batch["record"].to_pylist()
        for row in _derive_records(content or b"")
    ]
    return rows_to_columns(Derivative._fields, rows)


def _derive_records(content: bytes) -> Iterator[Derivative]:
    try:
        record = parse_record(content)
    except ValueError as error:
        yield Derivative(problem=str(error))
        return
    if (record.get("WARC-Type") or "").lower() != "response":
        return

    http = Message.parse(record.body)
    block_digest = record.get("WARC-Block-Digest")
    payload_digest = record.get("WARC-Payload-Digest")
    payload = _dechunk_payload(http)
    # Crawlers differ on whether the payload digest includes chunk framing, so accept either form.
    digest_mismatch = verify_digest(block_digest, record.body) is False or all(
        verify_digest(payload_digest, variant) is False
        for variant in (payload, http.body)
    )
    try:
        text, page_metadata = _extract_visible_text(http, payload)
        problem = "digest_mismatch" if digest_mismatch else None
    except ValueError as error:
        text, page_metadata, problem = None, {}, str(error)

    source = Derivative(
        refers_to=record.get("WARC-Record-ID") or _record_id(compute_digest(content)),
        target_uri=record.get("WARC-Target-URI"),
        warc_date=record.get("WARC-Date"),
        source_block_digest=block_digest or compute_digest(record.body),
        source_payload_digest=payload_digest or compute_digest(payload),
        problem=problem,
    )
    metadata = {"warc_headers": record.fields, "digest_mismatch": digest_mismatch}
    if problem != "not_http":
        metadata |= {"http_status": http.start, "http_headers": http.fields}
    metadata |= {"payload_bytes": len(payload), **page_metadata}
    conversions = []
    if text is not None:
        conversions = [
            _build_derivative_record(
                source, "conversion", "text/plain; charset=utf-8", text
            )
        ]
        metadata["conversion_id"] = conversions[0].record_id
    yield _build_derivative_record(
        source, "metadata", "application/json", json.dumps(metadata, ensure_ascii=False)
    )
    yield from conversions


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_derivative_record(
    source: Derivative, warc_type: str, content_type: str, text: str
) -> Derivative:
    block = text.encode(errors="replace")
    record_id, digest = _record_id(f"{source.refers_to}#{warc_type}"), compute_digest(
        block
    )
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", source.warc_date),
        ("WARC-Target-URI", source.target_uri),
        ("WARC-Refers-To", source.refers_to),
        ("WARC-Source-Block-Digest", source.source_block_digest),
        ("WARC-Source-Payload-Digest", source.source_payload_digest),
        ("WARC-Block-Digest", digest),
        ("Content-Type", content_type),
    ]
    record = format_record(headers, block)
    return source._replace(
        warc_type=warc_type, record_id=record_id, block_digest=digest, record=record
    )


def _dechunk_payload(http: Message) -> bytes:
    """Strip chunk framing from the payload. Some crawlers already strip it but keep the header."""
    if "chunked" not in (http.get("Transfer-Encoding") or "").lower():
        return http.body
    chunks, position = [], 0
    while chunk_header := _CHUNK.match(http.body, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        position = min(chunk_header.end() + size, len(http.body))
        chunks.append(http.body[chunk_header.end() : position])
    return http.body


def _decompress_payload(http: Message, payload: bytes) -> bytes:
    encoding = (http.get("Content-Encoding") or "identity").lower()
    if encoding == "identity" or not payload:
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(wbits)
            try:
                content = decompressor.decompress(payload, MAX_PAYLOAD_BYTES)
            except zlib.error:
                continue
            if decompressor.eof:
                return content
    raise ValueError("undecodable")


def _extract_visible_text(http: Message, payload: bytes) -> tuple[str, dict]:
    """Return the visible text and page metadata. Raise ``ValueError`` if extraction fails."""
    if not http.start.startswith("HTTP/"):
        raise ValueError("not_http")
    content_type = http.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        raise ValueError("not_text")
    content = _decompress_payload(http, payload)
    # An HTML charset declaration must appear within the first 1024 bytes.
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    if media_type == "text/plain":
        return text, {}
    page = Page(text)
    return "\n".join(line.text for line in page.lines), {
        "title": page.title,
        "links": page.links,
    }
