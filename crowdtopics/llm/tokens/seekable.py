"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table holds frame sizes and checksums. It is stored in a skippable frame, so any zstd tool can
still decompress the file sequentially.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from crowdtopics.llm.arrays import lengths_to_offsets

# Binary layouts and constants defined by the format specification.
_TABLE_HEADER = "<II"
_TABLE_ENTRY = np.dtype(
    [("stored_bytes", "<u4"), ("content_bytes", "<u4"), ("checksum", "<u4")]
)
_TABLE_FOOTER = "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80


class DamagedFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends compressed frames to an open file. Call ``finish`` to write the seek table."""

    def __init__(self, sink: BinaryIO, level: int = 1) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as an independent frame."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        """Write the seek table. The caller is responsible for closing the file."""
        footer = struct.pack(
            _TABLE_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = np.array(self._entries, _TABLE_ENTRY).tobytes() + footer
        self._sink.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table
        )


class FrameReader:
    """Provides random access to the frames of an open file, reading only the seek table and requested frames."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._entries = _read_seek_table(source)
        self._frame_offsets = lengths_to_offsets(self._entries["stored_bytes"])
        self.content_offsets = lengths_to_offsets(self._entries["content_bytes"])
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, index: int) -> bytes:
        """Decompress one frame and validate its size and checksum against the seek table."""
        stored_bytes, content_bytes, checksum = self._entries[index].item()
        frame = self._source.read_at(stored_bytes, self._frame_offsets[index])
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFileError(f"frame {index} cannot be unpacked") from error
        if (len(content), _checksum(content)) != (content_bytes, checksum):
            raise DamagedFileError(f"frame {index} does not match its checksum")
        return content


def _read_seek_table(source: pa.NativeFile) -> np.ndarray:
    footer_bytes = struct.calcsize(_TABLE_FOOTER)
    table_end = source.size() - footer_bytes
    if table_end >= 0:
        n_frames, flags, magic = struct.unpack(
            _TABLE_FOOTER, source.read_at(footer_bytes, table_end)
        )
        table_bytes = n_frames * _TABLE_ENTRY.itemsize
        if (flags, magic) == (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) and table_bytes <= table_end:
            return np.frombuffer(
                source.read_at(table_bytes, table_end - table_bytes), _TABLE_ENTRY
            )
    raise DamagedFileError("the file does not end in a seek table with checksums")


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
