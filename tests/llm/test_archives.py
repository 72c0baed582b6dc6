"""Tests for ARC to WARC conversion. All captures are synthetic, and some files are deliberately corrupted."""

import gzip
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crowdtopics.llm.archives.arc import ArcRecord, CorruptRegion, read_arc
from crowdtopics.llm.archives.conversion import convert_arc_folder
from crowdtopics.llm.archives.warc import (
    BadRecordError,
    parse_records,
    read_warc,
    serialize_record,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
EMPTY_SHA1 = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def make_arc_record(
    url, block, version=1, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Example\nURL IP-address\n".encode(), version
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2]),
            st.binary() | st.just(make_arc_record("http://inner/", b"x")),
        )
    )
)
def test_declared_lengths_determine_record_boundaries(captures):
    data = b"".join(
        make_version_block(version) + make_arc_record("http://a/", block, version)
        for version, block in captures
    )
    records = list(read_arc(io.BytesIO(data)))[1::2]
    assert [(record.version, record.block) for record in records] == captures
    assert all(data.startswith(b"http://a/ ", record.offset) for record in records)


@pytest.mark.parametrize(
    ("version", "checksum"), [(1, None), (2, "fac069150613fe55599cc7fa88aa089d")]
)
def test_parses_header_fields_containing_spaces(version, checksum):
    data = make_version_block(version) + make_arc_record(
        "http://a/b c", b"x", version, content_type="text/html; charset=x"
    )
    _, record = read_arc(io.BytesIO(data))
    date = datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
    assert record[1:] == (
        version,
        "http://a/b c",
        "192.0.2.1",
        date,
        "text/html; charset=x",
        checksum,
        b"x",
        False,
    )


def test_arc_reader_recovers_from_corruption():
    valid_record = make_arc_record("http://a/", b"page")
    data = (
        valid_record
        + b"junk\nmore junk\n"
        + make_arc_record("http://a/", b"x", date="19961399000000")
        + valid_record
        + valid_record[:-3]
    )
    first, corrupt_region, second, truncated_record = read_arc(io.BytesIO(data))
    assert (first.block, corrupt_region.offset, second.block) == (
        b"page",
        len(valid_record),
        b"page",
    )
    assert (truncated_record.block, truncated_record.truncated) == (b"pa", True)
    truncated_gzip = gzip.GzipFile(
        fileobj=io.BytesIO(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
        )
    )
    assert list(map(type, read_arc(truncated_gzip))) == [ArcRecord, CorruptRegion]


def test_warc_reader_validates_lengths_and_digests():
    data = serialize_record(
        {"WARC-Type": "resource", "Note": "folded\r\n  line", "Left-Out": None},
        b"block",
    )
    ((fields, block),) = parse_records(io.BytesIO(data))
    assert (fields["note"], block) == (
        "folded line",
        b"block",
    ) and "left-out" not in fields
    for corrupt_data in (data[:-6], data.replace(b"\nblock", b"\nblack"), data[1:]):
        with pytest.raises(BadRecordError):
            list(parse_records(io.BytesIO(corrupt_data)))


@pytest.fixture
def crawl(tmp_path):
    folder = tmp_path / "old crawl"
    (folder / "deeper").mkdir(parents=True)
    plain_records = [
        *(
            make_version_block(1),
            make_arc_record(
                "http://a/late copy", HTTP_HEADERS + b"same", date="20010101000000"
            ),
        ),
        *(
            make_arc_record("http://a/empty", HTTP_HEADERS),
            make_arc_record("http://a/empty", HTTP_HEADERS),
            b"junk\n",
        ),
        *(
            make_arc_record("ftp://a/file", b"same", content_type="no-type"),
            make_arc_record("http://a/cut", HTTP_HEADERS + b"same!")[:-2],
        ),
    ]
    gzip_records = [
        make_version_block(2),
        make_arc_record("http://b/first", HTTP_HEADERS + b"same", 2),
        make_arc_record("http://b/long", bytes(3 << 20), 2),
    ]
    (folder / "part 1.arc").write_bytes(b"".join(plain_records))
    (folder / "deeper" / "part 1.arc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    (folder / "notes.txt").write_text("no archive")
    return str(folder)


def test_conversion_preserves_records_and_deduplicates_payloads(spark, tmp_path, crawl):
    conversion = convert_arc_folder(spark, crawl, str(tmp_path / "new"))
    records = read_warc(with_conflicting_columns(conversion.files)).collect()
    assert sorted(
        (row.url or "", row.record_type, len(row.payload)) for row in records if row.url
    ) == [
        ("ftp://a/file", "resource", 4),
        ("http://a/cut", "response", 4),
        ("http://a/empty", "response", 0),
        ("http://a/empty", "revisit", 0),
        ("http://a/late%20copy", "revisit", 0),
        ("http://b/first", "response", 4),
        ("http://b/long", "response", 3 << 20),
    ]
    by_url = {row.url: row for row in records}
    by_id = {row.record_id: row for row in records}
    revisit = by_url["http://a/late%20copy"]
    original = by_url["http://b/first"]
    assert (
        len(by_id) == 9
        and by_id[revisit.other_fields["warc-warcinfo-id"]].record_type == "warcinfo"
    )
    assert (revisit.refers_to, revisit.payload_digest) == (
        original.record_id,
        original.payload_digest,
    )
    assert revisit.http_headers == HTTP_HEADERS.decode()
    assert revisit.other_fields["warc-refers-to-date"] == "1996-11-04T14:21:03Z"
    assert revisit.date.astimezone(UTC) == datetime(2001, 1, 1, tzinfo=UTC)
    assert by_url["http://a/empty"].payload_digest == EMPTY_SHA1
    assert "warc-truncated" in by_url["http://a/cut"].other_fields
    assert collect_sorted_rows(conversion.problems, "problem") == [
        ("not a header line of version 1",),
        ("shorter than declared",),
    ]


def test_conversion_output_is_deterministic(spark, tmp_path, crawl):
    outputs = []
    for name in ("once", "again"):
        convert_arc_folder(spark, crawl, str(tmp_path / name))
        outputs.append(
            sorted(
                path.read_bytes() for path in (tmp_path / name).glob("warc/*.warc.gz")
            )
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) == 2


def test_empty_folder_produces_empty_output(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    conversion = convert_arc_folder(
        spark, str(tmp_path / "empty"), str(tmp_path / "new")
    )
    assert read_warc(conversion.files).isEmpty() and conversion.problems.isEmpty()
