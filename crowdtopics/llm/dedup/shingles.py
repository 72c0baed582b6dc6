"""Shingle sets for similarity comparison: each text's distinct word n-grams as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crowdtopics.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from crowdtopics.llm.words import NON_WHITESPACE_MASK, hash_words


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, similarity threshold and LSH banding parameters for near-duplicate detection.

    A pair with Jaccard similarity ``s`` shares no band with probability ``(1 - s**band_rows)**n_bands``. With
    the defaults, this false negative rate is 5e-6 at the threshold and 5e-8 at a similarity of 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 32
    band_rows: int = 4

    def is_reached(
        self,
        n_shared: np.ndarray | int,
        size_a: np.ndarray | int,
        size_b: np.ndarray | int,
    ) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold. Integer arithmetic keeps the boundary case exact."""
        return 100 * n_shared >= self.min_percent * (size_a + size_b - n_shared)


class ShingleSets(NamedTuple):
    """Sorted shingle sets stored as one flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        """Return the shingle set at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set, as two columns, for detecting identical sets."""
        prefix_sums = [
            np.cumulative_sum(values, include_initial=True)
            for values in (self.values, mix64(self.values))
        ]
        return np.column_stack([np.diff(sums[self.offsets]) for sums in prefix_sums])


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build each text's shingle set. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words."""
    words = hash_words(texts, NON_WHITESPACE_MASK, gap=shingle_words)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    values = words.grams(shingle_words)[concat_ranges(words.starts, n_shingles)]
    offsets = lengths_to_offsets(n_shingles)
    for text_shingles in np.split(values, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return ShingleSets(
        values[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
