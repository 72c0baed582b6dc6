"""Verify candidate links on full shingle sets, either per pair or per tile (a pair of document blocks).

Texts are smaller than their shingle sets, so the texts are shuffled and each task rebuilds the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.llm.arrays import MEGABYTE, split_batches
from crowdtopics.llm.dedup.shingles import SimilaritySettings, build_shingle_sets
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage

_LINK_SCHEMA = "doc_id bigint, other bigint"


def verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``(doc_id, other)`` pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MEGABYTE):
            other_texts = batch["other_text"].dictionary_encode()
            left_sets, right_sets = (
                build_shingle_sets(side, similarity.shingle_words)
                for side in (batch["text"], other_texts.dictionary)
            )
            right_indices = other_texts.indices.to_numpy()
            n_shared = np.array(
                [
                    _intersection_size(left_sets.of(i), right_sets.of(j))
                    for i, j in enumerate(right_indices)
                ]
            )
            is_match = similarity.is_reached(
                n_shared, left_sets.sizes, right_sets.sizes[right_indices]
            )
            yield batch.select(["doc_id", "other"]).filter(is_match)

    text_pairs = lookup(
        pairs.join(texts, "doc_id"),
        texts.toDF("other", "other_text"),
        ["other"],
        origin=pairs,
    )
    return text_pairs.mapInArrow(verify_batches, _LINK_SCHEMA)


def link_within_neighbourhoods(
    documents: DataFrame, similarity: SimilaritySettings, block_shingles: int
) -> DataFrame:
    """Return enough links to give the same components as an all-pairs comparison within each ``neighbourhood``.

    ``documents`` must also contain ``doc_id``, ``text``, ``n_shingles`` and the current ``component``.
    Each neighbourhood is split into blocks of about ``block_shingles`` shingles, and a task compares a tile
    of two blocks. The largest component gets dedicated blocks that are never compared with each other, so a
    large group of n near duplicates with m outliers costs O(n * m) rather than O(n^2).
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        endpoints = np.array(
            list(_find_spanning_links(tile, similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "doc_id": tile["doc_id"].take(endpoints[:, 0]),
                "other": tile["doc_id"].take(endpoints[:, 1]),
            }
        )

    component_sizes = documents.groupBy("neighbourhood", "component").agg(
        F.sum("n_shingles").alias("volume")
    )
    layouts = component_sizes.groupBy("neighbourhood").agg(
        F.max_by("component", "volume").alias("core"),
        F.ceil(F.max("volume") / block_shingles).alias("n_core"),
        F.ceil((F.sum("volume") - F.max("volume")) / block_shingles).alias("n_rest"),
    )
    in_core = F.expr("component = core")
    id_hash = F.xxhash64("doc_id")
    n_core = F.col("n_core")
    n_rest = F.col("n_rest")
    block_id = F.when(in_core, n_rest + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_rest)
    )
    n_tiles = F.when(in_core, n_rest).otherwise(n_rest + n_core)
    with_layout = lookup(
        documents, stage(layouts.where("n_rest > 0"), "layouts"), ["neighbourhood"]
    )
    replicated = with_layout.withColumn("block", block_id).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tiles = replicated.select(
        "neighbourhood",
        F.least("block", "partner").alias("first_block"),
        F.greatest("block", "partner").alias("second_block"),
        "block",
        "doc_id",
        "component",
        "text",
    )
    return tiles.groupBy("neighbourhood", "first_block", "second_block").applyInArrow(
        link_tile, _LINK_SCHEMA
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _find_spanning_links(
    tile: pa.Table, similarity: SimilaritySettings
) -> Iterator[tuple[int, int]]:
    """Compare each row of the first block with every row of the second, yielding the links that merge two components."""
    shingle_sets = build_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = shingle_sets.sizes
    block_ids = tile["block"].to_numpy()
    is_target = block_ids == tile["second_block"][0].as_py()
    targets = np.flatnonzero(is_target)
    unique_shingles, codes = np.unique(shingle_sets.values, return_inverse=True)
    target_codes = codes[np.repeat(is_target, sizes)]
    target_starts = np.cumsum(sizes[targets]) - sizes[targets]

    components = tile["component"].to_numpy().copy()
    in_probe = np.zeros(len(unique_shingles), np.int32)
    for probe in np.flatnonzero(block_ids == tile["first_block"][0].as_py()):
        in_other_component = components[targets] != components[probe]
        if not in_other_component.any():
            continue
        probe_codes = codes[
            shingle_sets.offsets[probe] : shingle_sets.offsets[probe + 1]
        ]
        in_probe[probe_codes] = 1
        n_shared = np.add.reduceat(
            in_probe.take(target_codes), target_starts, dtype=np.int64
        )
        in_probe[probe_codes] = 0
        matches = targets[
            in_other_component
            & similarity.is_reached(n_shared, sizes[probe], sizes[targets])
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        yield from ((probe, target) for target in matches[first_indices])
