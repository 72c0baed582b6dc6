"""Small Arrow and NumPy helpers for code that runs inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

# The increment and multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized, non-empty slices with at most ``max_bytes`` of ``text``, plus one row."""
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + 1
        )
        n_slices = -(-byte_offsets[-1] // max_bytes)
        boundaries = np.unique(
            np.searchsorted(
                byte_offsets, np.linspace(0, byte_offsets[-1], n_slices + 1)
            )
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, max_bytes: int = 4 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of about ``max_bytes``, regardless of row size."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(map(sys.getsizeof, row))
        if n_bytes >= max_bytes:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``bytes_and_offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(hashes: np.ndarray) -> pa.Array:
    """Convert each row of a matrix of 64-bit hashes to a list of signed longs for Spark."""
    return list_array(
        hashes.ravel().view(np.int64), np.full(len(hashes), hashes.shape[1])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values
