"""Tests for WARC I/O and derivative records. All responses, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from stopclock.llm import warc
from stopclock.llm.derivatives import build_derivatives
from tests.building import table, values
from tests.llm.corpus import with_conflicting_columns

HTML = "<title>Tőle</title><script>x</script><p>Első &amp; <a href='/b?c&amp;d'>link</a><p>Two"
TEXT = "Első & link\nTwo"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_response(
    name, payload, *http_headers, kind="response", head=b"HTTP/1.1 200 OK"
):
    block = b"\r\n".join([head, *http_headers, b"", payload])
    warc_headers = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\n"
        f"WARC-Date: 2025-10-06T08:00:00Z\r\nWARC-Target-URI: http://a.example/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_headers.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return with_conflicting_columns(
        table(spark, {"record": "binary"}, [(record,) for record in records])
    )


def parse_warc_record(row):
    raw_headers, _, body = row.record.partition(b"\r\n\r\n")
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = body.removesuffix(b"\r\n\r\n")
    assert (version, int(headers["Content-Length"])) == ("WARC/1.1", len(block))
    assert headers["WARC-Block-Digest"] == row.block_digest == sha1(block)
    return headers, block.decode()


def test_derivatives_reference_response_and_preserve_headers_and_digests(spark):
    response = make_warc_response("a", HTML.encode(), b"Vary: a", b"Vary: b,\r\n  c")
    metadata, conversion = build_derivatives(
        make_records_df(spark, [response])
    ).collect()
    for row in (metadata, conversion):
        headers, _ = parse_warc_record(row)
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:a>"
        assert headers["WARC-Target-URI"] == "http://a.example/a"
        assert headers["WARC-Source-Block-Digest"].encode() in response
        assert headers["WARC-Source-Payload-Digest"] == sha1(HTML.encode())
    payload = json.loads(parse_warc_record(metadata)[1])
    assert payload["http_headers"] == [["Vary", "a"], ["Vary", "b, c"]]
    assert payload["warc_headers"][:2] == [
        ["warc-type", "response"],
        ["WARC-Record-ID", "<urn:a>"],
    ]
    assert (payload["title"], payload["links"]) == ("Tőle", ["/b?c&d"])
    assert payload["conversion_id"] == conversion.record_id != metadata.record_id
    assert parse_warc_record(conversion)[1] == TEXT


def test_decodes_http_encodings_and_charsets(spark):
    gzipped = gzip.compress(HTML.encode())
    chunks = b"5;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    records = [
        make_warc_response(
            "a", chunks, b"Transfer-Encoding: chunked", b"Content-Encoding: gzip"
        ),
        make_warc_response("b", HTML.encode(), b"Transfer-Encoding: chunked"),
        make_warc_response(
            "c", HTML.encode("latin2"), b"Content-Type: text/html; charset=ISO-8859-2"
        ),
        make_warc_response("d", f"<meta charset=cp1250>{HTML}".encode("cp1250")),
        make_warc_response(
            "e", TEXT.encode(), b"Content-Type: text/plain; charset=unknown"
        ),
    ]
    rows = (
        build_derivatives(make_records_df(spark, records))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    assert [(parse_warc_record(row)[1], row.problem) for row in rows] == [
        (TEXT, None)
    ] * 5


def test_reports_invalid_records_without_affecting_valid_ones(spark):
    valid_record = make_warc_response("twice", b"text")
    long_payload = b"<p>word " * 200_000
    records = [
        None,
        b"",
        b"<html>",
        valid_record[:-9],
        valid_record,
        valid_record,
        make_warc_response("long", long_payload),
    ]
    records += [
        make_warc_response("asked", b"", kind="request"),
        make_warc_response("changed", b"old").replace(b"old", b"new"),
        make_warc_response("dns", b"", head=b"20251006"),
        make_warc_response("empty", b""),
        make_warc_response("image", b"\x89PNG", b"Content-Type: image/png"),
        make_warc_response("packed", b"\xff not gzip", b"Content-Encoding: gzip"),
    ]
    result_df = build_derivatives(make_records_df(spark, records))
    assert values(result_df.groupBy("refers_to", "problem").count()) == [
        ("<urn:changed>", "digest_mismatch", 2),
        ("<urn:dns>", "not_http", 1),
        ("<urn:empty>", None, 2),
        ("<urn:image>", "not_text", 1),
        ("<urn:long>", None, 2),
        ("<urn:packed>", "undecodable", 1),
        ("<urn:twice>", None, 4),
        (None, "cut_off", 1),
        (None, "not_a_record", 3),
    ]
    texts = {
        parse_warc_record(row)[1]
        for row in result_df.filter("warc_type = 'conversion'").collect()
    }
    assert texts == {"", "new", "text", "\n".join(["word"] * 200_000)}
    assert build_derivatives(make_records_df(spark, [])).isEmpty()


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_warc_files(spark, tmp_path, compression):
    records = [
        make_warc_response(n, bytes(range(256)) * n + b"\r\n\r\nWARC/1.0\r\n")
        for n in range(20)
    ]
    warc.write_records(
        make_records_df(spark, [*records, None]), str(tmp_path / "out"), compression
    )
    assert values(warc.read_records(spark, str(tmp_path)), "record") == sorted(records)


def test_recovers_complete_records_from_corrupt_files(spark, tmp_path):
    first = make_warc_response("a", b"one")
    second = make_warc_response("b", b"two")
    (tmp_path / "a.warc").write_bytes(first + b"stray\r\n" + second + first[:-6])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:30]
    )
    actual = values(warc.read_records(spark, str(tmp_path)), "record")
    assert actual == [b"\r\n\r\nstray\r\n", first[:-6], first, first, second, None]
