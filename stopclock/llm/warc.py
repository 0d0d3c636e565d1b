"""Parse and format WARC (ISO 28500) records, and read and write WARC files as DataFrames."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stopclock.llm.batches import Columns, map_partitions

RECORD_END = "\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Message:
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    start: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, content: bytes) -> Message:
        header, *body = _BLANK_LINE.split(content, maxsplit=1)
        try:
            text = header.decode()
        except UnicodeDecodeError:
            text = header.decode("latin-1")
        start_line, *lines = _HEADER_FOLD.sub(" ", text).split("\n")
        parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in parts if colon
        ]
        return cls(start_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for key, value in self.fields if key.lower() == lower_name), None
        )

    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def parse_record(content: bytes) -> Message:
    """Parse a WARC record, using its content block as the body.

    Raises ``ValueError`` if the record is malformed or truncated.
    """
    record = Message.parse(content)
    length = record.declared_length()
    if not record.start.startswith("WARC/") or length is None:
        raise ValueError("not_a_record")
    if len(record.body) < length:
        raise ValueError("cut_off")
    return Message(record.start, record.fields, record.body[:length])


def format_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding ``Content-Length``."""
    lines = [
        f"{name}: {' '.join(value.splitlines())}" for name, value in fields if value
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([(header + RECORD_END).encode(), block, RECORD_END.encode()])


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(expected_digest: str | None, content: bytes) -> bool | None:
    """Check a hex or base32 digest against the content; ``None`` if missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or (
        value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into ``file`` and ``record`` columns.

    A task loads one raw file into memory (Spark limits this to 2 GB) and decompresses it record by
    record. Data between records and truncated records each get their own row. If the compressed
    data is corrupt, a single null record replaces the rest of the file.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return map_partitions(
        files.select("path", "content"), _extract_records, "file string, record binary"
    )


def _extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            records, size = [], 0
            for record in _split(content.as_buffer()):
                records.append(record)
                if (size := size + len(record or b"")) > _BATCH_BYTES:
                    yield {"file": [path] * len(records), "record": records}
                    records, size = [], 0
            yield {"file": [path] * len(records), "record": records}


def _split(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    unparsed = bytearray()
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                unparsed += line
                continue
            if unparsed.strip():
                yield bytes(unparsed)
            unparsed, record = bytearray(), bytearray(line)
            while line.strip():
                record += (line := stream.readline())
            remaining = Message.parse(bytes(record)).declared_length() or 0
            while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
                record += chunk
                remaining -= len(chunk)
            yield bytes(record if remaining else record + RECORD_END.encode())
    except (OSError, EOFError, zlib.error):
        yield None
    if unparsed.strip():
        yield bytes(unparsed)


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to the new directory ``path``, one WARC file per partition.

    Spark's text writer copies the bytes and appends the record terminator. Compression is per file
    rather than per record, so the output must be read sequentially. Null records are skipped.
    """
    unterminated = expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    output_df = records.filter(col("record").isNotNull()).select(unterminated)
    output_df.write.text(path, compression=compression, lineSep=RECORD_END)
