"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtopics.llm.arrays import (
    GOLDEN_GAMMA,
    bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte matching ``pattern``, which must treat all non-ASCII bytes alike."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_WHITESPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")


class HashedWords(NamedTuple):
    """A flat array of 64-bit word hashes for a batch, with zero padding before, between and after the texts."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def grams(self, k: int) -> np.ndarray:
        """Return the hash of the ``k``-gram starting at each position."""
        n_grams = len(self.hashes) - k + 1
        combined = self.hashes[:n_grams].copy()
        for offset in range(1, k):
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset : offset + n_grams]
        return mix64(combined)


class WordSlices(NamedTuple):
    """The byte offset and length of each word in a batch of texts, and the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def prefixes(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` bytes (at most eight) of each word, packed into an integer."""
        return self._chunks(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, each mixed with the remaining byte count."""

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                self._chunks(offsets, remaining_bytes)
                + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        n_extra = (self.lengths[long_words] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_words, n_extra)
        offsets = _CHUNK_BYTES * concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            ),
        )
        return hashes

    def _chunks(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return sliding_windows[offsets] & _CHUNK_MASKS.take(n_bytes, mode="clip")


def split_words(texts: pa.Array, word_mask: bytes) -> WordSlices:
    """Lowercase ASCII letters and split the texts into runs of bytes selected by ``word_mask``."""
    data, offsets = bytes_and_offsets(
        pc.binary_join_element_wise("", pc.ascii_lower(texts.cast(pa.string())), " ")
    )
    padded = data.tobytes() + b" " * _CHUNK_BYTES
    is_word_byte = np.frombuffer(padded.translate(word_mask), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    return WordSlices(
        padded, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))
    )


def hash_words(texts: pa.Array, word_mask: bytes, gap: int) -> HashedWords:
    """Hash the words found by ``split_words``, separating the texts with ``gap`` zeros."""
    words = split_words(texts, word_mask)
    starts = lengths_to_offsets(words.counts + gap) + gap
    hashes = np.zeros(starts[-1], np.uint64)
    hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    return HashedWords(hashes, starts[:-1], words.counts)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Hash each string as a single word, without splitting or lowercasing."""
    data, offsets = bytes_and_offsets(values)
    return WordSlices(
        data.tobytes() + bytes(_CHUNK_BYTES),
        offsets[:-1],
        np.diff(offsets),
        np.ones(len(values)),
    ).hashes()
