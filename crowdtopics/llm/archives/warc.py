"""Serialise and parse WARC 1.1 records (ISO 28500:2017), and read them into a DataFrame."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.llm import task_files
from crowdtopics.llm.archives.streams import open_archive, read_block
from crowdtopics.llm.arrays import rows_to_batches

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
# Maps output columns to WARC header fields.
_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_COLUMNS], pa.string())
    | {
        "other_fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


class BadRecordError(ValueError):
    """Raised when a WARC record is malformed, is truncated, or does not match its digest."""


def digest(content: bytes) -> str:
    """Return the ``sha1:``-prefixed base32 digest that archive indexes expect."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the status line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    header_end = separator.end() if separator else len(block)
    return block[:header_end], block[header_end:]


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record, adding the block's digest and length. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record, lowercasing field names and validating the block's length and SHA-1."""
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/1."):
            raise BadRecordError(f"a record starts with {line[:40]!r}")
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and name:
                fields[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        declared_length = fields.get("content-length", "")
        block = (
            read_block(stream, int(declared_length))
            if declared_length.isdecimal()
            else None
        )
        if block is None or len(block) < int(declared_length):
            raise BadRecordError(
                f"record {fields.get('warc-record-id')} does not have its declared length"
            )
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != digest(block):
            raise BadRecordError(
                f"record {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def read_warc(warc_files: DataFrame) -> DataFrame:
    """Read each ``file`` in ``warc_files`` into one row per record. Tasks stream the files; a bad record fails the job.

    The columns are ``file, record_id, record_type, url, date, payload_digest, refers_to, other_fields,
    http_headers, payload``. Missing fields are null. Empty input produces an empty DataFrame.
    """

    def read_rows(uri: str) -> Iterator[tuple]:
        with open_archive(uri) as stream:
            for fields, block in parse_records(stream):
                headers, payload = split_http(block)
                column_values = [fields.pop(name, None) for name in _COLUMNS.values()]
                yield uri, *column_values, fields, headers.decode("latin-1"), payload

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file"].to_pylist())
        yield from rows_to_batches(
            (row for uri in uris for row in read_rows(uri)), _RECORD_SCHEMA
        )

    records = task_files.repartition_files(
        warc_files.select("file").dropna()
    ).mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("date", F.try_to_timestamp("date"))
