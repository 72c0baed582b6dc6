"""Reader for ARC files (Burner and Kahle, 1996), versions 1 and 2.

A record consists of a header line, a block whose length is the last header field, and a line feed. The first
record, whose URL starts with ``filedesc:``, declares the format version of the subsequent header lines::

    1: URL address date content-type length
    2: URL address date content-type status checksum location offset file-name length
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from crowdtopics.llm.archives.streams import (
    MAX_LINE_BYTES,
    DECOMPRESSION_ERRORS,
    read_block,
)

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the IP address and date.
_LEADING_FIELDS = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<address>[0-9A-Fa-f.:]+|-) (?P<date>\d{14}) (?P<content_type>.*?)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_LEADING_FIELDS + _LENGTH_FIELD),
    2: re.compile(
        _LEADING_FIELDS + rb" (?:\d+|-) (?P<checksum>\S+) \S+ \d+ \S+" + _LENGTH_FIELD
    ),
}
_FILEDESC_PREFIX = b"filedesc:"


class ArcRecord(NamedTuple):
    """A record and where it starts in the unpacked file. ``block`` is shorter than declared if ``truncated``."""

    offset: int
    version: int
    url: str
    address: str
    date: datetime
    content_type: str
    checksum: str | None
    block: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this record is the version block rather than a capture."""
        return self.url.encode().startswith(_FILEDESC_PREFIX)


class CorruptRegion(NamedTuple):
    """The start offset of a byte range with no readable record, and the reason it is unreadable."""

    offset: int
    problem: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRegion]:
    """Yield the records of a decompressed file. After a corrupt region, resume at the next valid header line.

    Concatenated files may change version mid-stream. Without a version block, version 1 is assumed.
    """
    version, offset, in_corrupt_region = 1, 0, False
    try:
        while line := stream.readline(MAX_LINE_BYTES):
            record = _read_record(line, stream, offset, version)
            if record:
                version, in_corrupt_region = record.version, False
                yield record
                offset += len(record.block)
            elif line.strip() and not in_corrupt_region:
                in_corrupt_region = True
                yield CorruptRegion(offset, f"not a header line of version {version}")
            offset += len(line)
    except DECOMPRESSION_ERRORS as error:
        yield CorruptRegion(offset, f"the rest cannot be unpacked: {error}")


def _read_record(
    line: bytes, stream: BinaryIO, offset: int, version: int
) -> ArcRecord | None:
    is_version_block = line.startswith(_FILEDESC_PREFIX)
    fields = is_version_block and _HEADER_LINES[2].fullmatch(line)
    fields = fields or _HEADER_LINES[1 if is_version_block else version].fullmatch(line)
    if not fields or not (date := _parse_date(fields["date"].decode())):
        return None
    declared_length = int(fields["length"])
    block = read_block(stream, declared_length)
    if is_version_block:
        version = 2 if block.startswith(b"2 ") else 1
    checksum = fields.groupdict().get("checksum", b"-")
    url, address, content_type = (
        _decode_field(fields[name]) for name in ("url", "address", "content_type")
    )
    checksum = None if checksum == b"-" else _decode_field(checksum)
    return ArcRecord(
        offset,
        version,
        url,
        address,
        date,
        content_type,
        checksum,
        block,
        len(block) < declared_length,
    )


def _parse_date(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}Z")
    except ValueError:
        return None


def _decode_field(field: bytes) -> str:
    """Decode as UTF-8, falling back to Latin-1 as the most likely alternative. ARC specifies no encoding."""
    try:
        return field.decode()
    except UnicodeDecodeError:
        return field.decode("latin-1")
