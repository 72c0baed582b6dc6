"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each window of words is kept as a fingerprint. Identical windows have the
same fingerprint, so a join on fingerprints finds every shared window even though two thirds of the
k-grams are discarded. Each match is then extended word by word in both directions, and counts as a
hit if it covers a full window.

Before the join, a fixed-size bitmap filters out fingerprints that cannot occur in any benchmark item.
This does not affect the result, and eliminates almost all shuffle data for a clean corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.llm.arrays import (
    MEGABYTE,
    split_batches,
    list_array,
    matrix_to_list_array,
    mix64,
    concat_ranges,
)
from crowdtopics.llm.corpus import sanitize_text
from crowdtopics.llm.words import HashedWords, hash_words, build_byte_mask
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage, stage_with_metrics

WINDOW_WORDS = 10

# Words are runs of digits, a-z and non-ASCII characters.
_IS_WORD_BYTE = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
# 16 MB. A benchmark of ten million words would set one bit in forty.
_BITMAP_BITS = 1 << 27
_ANCHOR_TYPE = "struct<fingerprint: bigint, window: int, position: bigint, before: array<bigint>, onward: array<bigint>>"


class _Anchors(NamedTuple):
    """Fingerprints with their positions in a batch's word hashes and the window lengths used to select them."""

    fingerprints: np.ndarray
    positions: np.ndarray
    windows: np.ndarray


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Report which words of each document match a passage of a ``benchmark`` item ``(item_id, text)``.

    A passage is any ``window`` consecutive words of an item, or the entire item if it is shorter. Matching
    ignores ASCII case and punctuation. Returns ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)``,
    where ``spans`` are the runs of matched words as end-exclusive word offsets.

    Null and empty texts have no words in either input. Long texts are not truncated. Every input row
    yields one output row, even with a null or duplicate id. Duplicate items count once, and items with a
    null id are matched but omitted from ``item_ids``. Other columns are ignored. An empty benchmark yields no hits.
    """
    document_anchors, hits = _find_shared_passages(documents, benchmark, window)
    hit_positions = F.flatten(
        F.transform("ranges", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    hits_by_row = hits.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"),
        F.collect_set("item_id").alias("item_ids"),
    )
    report = lookup(
        document_anchors.select("row", "n_words"),
        stage(hits_by_row, "hits"),
        ["row"],
        "left",
    ).select(
        "row.doc_id",
        "n_words",
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        F.sort_array(F.coalesce(F.array_distinct(hit_positions), F.array())).alias(
            "hit"
        ),
    )
    n_hit = F.size("hit").cast("bigint")
    return report.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        _positions_to_ranges(F.col("hit")).alias("spans"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    _, hits = _find_shared_passages(documents, benchmark, window)
    contaminated = stage(hits.select("row").distinct(), "contaminated")
    keyed_rows = documents.select(_row_key(), F.struct("*").alias("columns"))
    return keyed_rows.join(contaminated, "row", "left_anti").select("columns.*")


def winnow(words: HashedWords, window: int, text_mask: np.ndarray) -> _Anchors:
    """Select the minimum k-gram hash of every ``window`` words in the texts in ``text_mask``, taking the rightmost on ties."""
    k = window // 2 + 1
    gram_hashes = words.grams(k)
    n_windows = len(words.hashes) - window + 1
    min_hashes = gram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int16)
    for offset in range(1, window - k + 1):
        candidates = gram_hashes[offset : offset + n_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int16(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    window_starts = concat_ranges(
        words.starts[text_mask], words.counts[text_mask] - window + 1
    )
    positions = window_starts + min_offsets[window_starts]
    positions = positions[np.diff(positions, prepend=-1) != 0]
    # Minima skew low, so rehash to distribute them evenly. Salting with the window length keeps lengths distinct.
    return _Anchors(
        mix64(gram_hashes[positions] + np.uint64(window)),
        positions,
        np.full(len(positions), window, np.int32),
    )


def _row_key() -> Column:
    """Build a join key from the id and text hash. Using a struct lets rows with a null id match."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row")


def _find_shared_passages(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents as ``(row, n_words, ...)`` and the shared passages as ``(row, item_id, window, start, end)``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items, metrics = stage_with_metrics(
        _extract_item_anchors(benchmark, window),
        "items",
        windows=F.collect_set("window"),
    )
    document_anchors = stage(
        _extract_document_anchors(
            documents,
            window,
            {window, *metrics["windows"]},
            _build_fingerprint_bitmap(items),
        ),
        "anchors",
    )

    item_anchors = items.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    matches = lookup(
        document_anchors.select("row", F.inline("anchors")),
        item_anchors,
        ["fingerprint", "window"],
    )
    extended_matches = matches.select(
        "row",
        "item_id",
        "window",
        (F.col("position") - _common_prefix_length("before", "item_before")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("onward", "item_onward")).alias(
            "end"
        ),
    )
    return document_anchors, extended_matches.where(
        F.col("end") - F.col("start") >= F.col("window")
    )


def _extract_item_anchors(benchmark: DataFrame, window: int) -> DataFrame:
    """Extract each item's distinct anchors. An item shorter than ``window`` uses its own length as the window."""

    def fingerprint_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MEGABYTE):
            words = hash_words(batch["text"], _IS_WORD_BYTE, gap=window)
            item_windows = np.minimum(words.counts, window)
            anchor_sets = [
                winnow(words, length, item_windows == length)
                for length in {window, *item_windows.tolist()} - {0}
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "anchors": _with_context(words, anchor_sets, window),
                }
            )

    items = benchmark.select("item_id", sanitize_text())
    item_anchors = items.mapInArrow(
        fingerprint_items,
        f"item_id {items.dtypes[0][1]}, anchors array<{_ANCHOR_TYPE}>",
    )
    return (
        item_anchors.select("item_id", F.inline("anchors")).drop("position").distinct()
    )


def _build_fingerprint_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap of the item fingerprints modulo ``_BITMAP_BITS``, packed into 64-bit words."""
    bit_index = F.pmod("fingerprint", F.lit(_BITMAP_BITS))
    bits = items.select(
        F.shiftright(bit_index, 6).alias("word"),
        F.expr("shiftleft(1L, int(fingerprint & 63))").alias("bit"),
    )
    nonzero_words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(_BITMAP_BITS // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _extract_document_anchors(
    documents: DataFrame, window: int, window_lengths: set[int], bitmap: np.ndarray
) -> DataFrame:
    """Return one row per document with its anchors for each window length, prefiltered by the bitmap."""
    broadcast_bitmap = documents.sparkSession.sparkContext.broadcast(bitmap)

    def filter_by_bitmap(anchors: _Anchors) -> _Anchors:
        bit_index = anchors.fingerprints.view(np.int64) & (_BITMAP_BITS - 1)
        match_indices = np.flatnonzero(
            broadcast_bitmap.value[bit_index >> 6] >> (bit_index & 63) & 1
        )
        return _Anchors(*(values[match_indices] for values in anchors))

    def fingerprint_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MEGABYTE):
            words = hash_words(batch["text"], _IS_WORD_BYTE, gap=window)
            anchor_sets = [
                filter_by_bitmap(winnow(words, length, words.counts >= length))
                for length in window_lengths
            ]
            anchors = _with_context(words, anchor_sets, window)
            yield pa.record_batch(
                {"row": batch["row"], "n_words": words.counts, "anchors": anchors}
            )

    texts = documents.select(_row_key(), sanitize_text())
    key_schema = texts.select("row").schema
    return texts.mapInArrow(
        fingerprint_documents,
        f"{key_schema.toDDL()}, n_words bigint, anchors array<{_ANCHOR_TYPE}>",
    )


def _with_context(
    words: HashedWords, anchor_sets: list[_Anchors], window: int
) -> pa.Array:
    """Group anchors by text and attach the surrounding word hashes that a window containing each anchor can cover."""
    fingerprints, positions, windows = map(np.concatenate, zip(*anchor_sets))
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    text_indices = np.searchsorted(words.starts, positions, side="right") - 1
    anchors = pa.record_batch(
        {
            "fingerprint": fingerprints[order].view(np.int64),
            "window": windows[order],
            "position": positions - words.starts[text_indices],
            "before": matrix_to_list_array(
                words.hashes[positions[:, None] - np.arange(1, window // 2 + 1)]
            ),
            "onward": matrix_to_list_array(
                words.hashes[positions[:, None] + np.arange(window)]
            ),
        }
    )
    return list_array(
        anchors.to_struct_array(),
        np.bincount(text_indices, minlength=len(words.counts)),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the common prefix length of two word hash arrays. Zero marks a text boundary and never matches."""
    is_match = F.zip_with(
        left_col, right_col, lambda left, right: (left == right) & (left != 0)
    )
    return F.array_position(F.array_append(is_match, False), False) - 1


def _positions_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous, end-exclusive ``(start, end)`` ranges."""
    starts = F.filter(
        positions, lambda value, i: ~F.get(positions, i - 1).eqNullSafe(value - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda value, i: ~F.get(positions, i + 1).eqNullSafe(value + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
