"""Convert a folder of ARC files to WARC, deduplicating payloads.

The files are streamed twice, and payloads are never shuffled. The first pass lists every capture with its
payload hash, and an aggregation selects the capture that stores each payload. The second pass writes one WARC
file per ARC file, with duplicate captures written as ``revisit`` records.
"""

from __future__ import annotations

import gzip
import hashlib
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.llm import task_files
from crowdtopics.llm.archives.arc import ArcRecord, CorruptRegion, read_arc
from crowdtopics.llm.archives.streams import list_archives, open_archive
from crowdtopics.llm.archives.warc import digest, serialize_record, split_http
from crowdtopics.llm.arrays import rows_to_batches
from crowdtopics.operators.skew import lookup
from crowdtopics.sources import files
from crowdtopics.sources.scratch import scratch_scope, stage, stage_with_metrics

# The profile URI that the WARC standard requires for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_CAPTURE_SCHEMA = pa.schema(
    {"source": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(
        ["problem", "record_id", "url", "date", "http_headers"], pa.string()
    )
    | {"payload_hash": pa.binary()}
)
_OUTPUT_FILE_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "source": pa.string(),
        "n_records": pa.int64(),
        "n_revisits": pa.int64(),
    }
)

_log = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    """Output tables: ``files`` has ``(file, source, n_records, n_revisits)``, ``problems`` has ``(source, offset, problem)``."""

    files: DataFrame
    problems: DataFrame


def convert_arc_folder(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> ConversionResult:
    """Write WARC files to ``target/warc``, their manifest to ``target/files``, and errors to ``target/problems``.

    The version block becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and anything
    else a ``resource``. Record ids are name-based UUIDs derived from the file's relative path and the record's
    offset, URL and date, so reruns produce identical bytes.

    Responses with identical payloads, including empty ones, are deduplicated by keeping the one with the lowest
    ``precedence``: an expression over ``url``, ``date`` and ``http_headers`` that defaults to the date. Nulls
    sort first, and ties and duplicate records are resolved by file and offset. Truncated records are marked as
    such and excluded from deduplication. Corrupt regions are reported and skipped. A task holds one record
    in memory at a time, regardless of its size. A folder with no ARC files produces empty tables.
    """
    source_uri = files.qualify_path(spark, source).rstrip("/")
    output_folder = task_files.create_folder(spark, f"{target}/warc")

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["source"].to_pylist())
        yield from rows_to_batches(
            (row for path in paths for row in _read_captures(source_uri, path)),
            _CAPTURE_SCHEMA,
        )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (plan.as_py() for batch in batches for plan in batch.to_struct_array())
        yield from rows_to_batches(
            (
                _convert_file(source_uri, output_folder, compression_level, **plan)
                for plan in plans
            ),
            _OUTPUT_FILE_SCHEMA,
        )

    with scratch_scope(spark):
        arc_files = stage(
            list_archives(spark, source, "arc").select(
                _relative_path(source_uri).alias("source")
            ),
            "files",
        )
        captures = task_files.repartition_files(arc_files).mapInArrow(
            list_captures, from_arrow_schema(_CAPTURE_SCHEMA)
        )
        captures, metrics = stage_with_metrics(
            captures, "captures", n_problems=F.count("problem")
        )
        captures.where("problem IS NOT NULL").select(
            "source", "offset", "problem"
        ).write.parquet(f"{target}/problems")
        plans = arc_files.join(
            _find_revisits(
                captures, F.col("date") if precedence is None else precedence
            ),
            "source",
            "left",
        )
        manifest = task_files.repartition_files(plans).mapInArrow(
            write_files, from_arrow_schema(_OUTPUT_FILE_SCHEMA)
        )
        manifest.write.parquet(f"{target}/files")
    if metrics["n_problems"]:
        _log.warning(
            "%d damaged stretches are listed in %s/problems",
            metrics["n_problems"],
            target,
        )
    warc_files = spark.read.parquet(f"{target}/files").withColumn(
        "name", F.concat(F.lit(f"{output_folder}/"), "name")
    )
    return ConversionResult(
        warc_files.withColumnRenamed("name", "file"),
        spark.read.parquet(f"{target}/problems"),
    )


def _relative_path(folder_uri: str) -> Column:
    """Return the ``file`` URI relative to a folder. Uses path depth, as the two URIs may be formatted differently."""
    folder_path, file_path = (
        F.regexp_replace(uri, "^[^:]*:(//[^/]*)?", "")
        for uri in (F.lit(folder_uri), F.col("file"))
    )
    return F.element_at(
        F.split(file_path, "/", F.size(F.split(folder_path, "/")) + 1), -1
    )


def _find_revisits(captures: DataFrame, precedence: Column) -> DataFrame:
    """Collect the revisit offsets and their original captures per source file. The file's size bounds each list."""
    responses = captures.where("payload_hash IS NOT NULL")
    original = F.min_by(
        F.struct("record_id", "url", "date"), F.struct(precedence, "source", "offset")
    )
    payloads = responses.groupBy("payload_hash").agg(
        original.alias("original"), F.count("*").alias("n_captures")
    )
    duplicate_payloads = stage(payloads.where("n_captures > 1"), "originals")
    revisits = lookup(responses, duplicate_payloads, ["payload_hash"]).where(
        "record_id != original.record_id"
    )
    return revisits.groupBy("source").agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )


def _read_captures(source_uri: str, source: str) -> Iterator[tuple]:
    with open_archive(f"{source_uri}/{source}") as stream:
        for record in read_arc(stream):
            if isinstance(record, CorruptRegion):
                yield source, record.offset, record.problem, None, None, None, None, None
            elif record.truncated:
                yield source, record.offset, "shorter than declared", None, record.url, None, None, None
            elif _record_type(record) == "response":
                headers, payload = split_http(record.block)
                metadata = (
                    _record_id(source, record),
                    _target_uri(record),
                    _format_timestamp(record.date),
                )
                # SHA-1 has known collisions, so deduplicate payloads by SHA-256.
                payload_hash = hashlib.sha256(payload).digest()
                yield source, record.offset, None, *metadata, headers.decode(
                    "latin-1"
                ), payload_hash


def _convert_file(
    source_uri: str,
    output_folder: str,
    level: int,
    source: str,
    revisits: list[dict[str, Any]] | None,
) -> tuple:
    originals_by_offset = {
        revisit["offset"]: revisit["original"] for revisit in revisits or []
    }
    stem = re.sub(r"^.*/|\.arc(\.gz)?$", "", source)
    filename = task_files.make_attempt_filename(
        re.sub("[^A-Za-z0-9_]+", "-", stem), "warc.gz"
    )
    n_records, warcinfo_id = 0, None
    with open_archive(f"{source_uri}/{source}") as stream, task_files.create(
        f"{output_folder}/{filename}"
    ) as sink:
        for record in read_arc(stream):
            if isinstance(record, ArcRecord):
                record_id = _record_id(source, record)
                if record.describes_file:
                    warcinfo_id, (fields, block) = record_id, _build_warcinfo_record(
                        source, record
                    )
                else:
                    fields, block = _build_capture_record(
                        record, warcinfo_id, originals_by_offset.get(record.offset)
                    )
                common_fields = {
                    "WARC-Record-ID": record_id,
                    "WARC-Date": _format_timestamp(record.date),
                }
                sink.write(
                    gzip.compress(
                        serialize_record(common_fields | fields, block), level, mtime=0
                    )
                )
                n_records += 1
    return filename, source, n_records, len(originals_by_offset)


def _build_warcinfo_record(
    source: str, record: ArcRecord
) -> tuple[dict[str, object], bytes]:
    """Build a ``warcinfo`` record that preserves the ARC version block as a folded field."""
    folded_description = b"\r\n ".join(filter(bytes.strip, record.block.splitlines()))
    metadata = f"format: WARC File Format 1.1\r\nconverted-from: {source}\r\narc-version: {record.version}\r\n"
    fields = {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
    return (
        fields,
        metadata.encode() + b"arc-description: " + folded_description + b"\r\n",
    )


def _build_capture_record(
    record: ArcRecord, warcinfo_id: str | None, original: dict[str, str] | None
) -> tuple[dict[str, object], bytes]:
    headers, payload = split_http(record.block)
    content_type = (
        " ".join(record.content_type.split())
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": _record_type(record),
        "WARC-Target-URI": _target_uri(record),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-IP-Address": (
            None if record.address in ("-", "0", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "ARC-Checksum": record.checksum,
        "Content-Type": (
            "application/http;msgtype=response" if headers else content_type
        ),
    }
    if original is None:
        return fields, record.block
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        headers,
    )


def _record_type(record: ArcRecord) -> str:
    is_response = record.block.startswith(b"HTTP/") or record.url.lower().startswith(
        ("http:", "https:", "dns:")
    )
    return "response" if is_response and not record.describes_file else "resource"


def _record_id(source: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record.url} {record.date} {source} {record.offset}').urn}>"


def _target_uri(record: ArcRecord) -> str:
    return quote(record.url, safe=_URL_SAFE_CHARS)


def _format_timestamp(date: datetime) -> str:
    return date.isoformat().replace("+00:00", "Z")
