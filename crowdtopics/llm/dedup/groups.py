"""Group near duplicates without materializing all pairs in an LSH bucket.

1. Documents with identical shingle sets collapse to one representative, regardless of the number of copies.
2. Representatives that match in a signature band share a bucket. Each is compared with the bucket's
   first member only, and union-find merges the verified links. This resolves most buckets.
3. A bucket that still spans several components is unresolved. A member can link to another component
   only if enough of its shingles occur outside its own, which prunes documents that only share
   boilerplate, as well as most heavily edited copies.
4. Overlapping unresolved buckets form a neighbourhood, whose remaining candidates are compared tile by tile.

Steps 3 and 4 are exact, so the groups match those from an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.llm.arrays import (
    MEGABYTE,
    split_batches,
    list_array,
    matrix_to_list_array,
)
from crowdtopics.llm.corpus import select_id_and_text
from crowdtopics.llm.dedup.shingles import SimilaritySettings, build_shingle_sets
from crowdtopics.llm.dedup.superminhash import compute_band_keys, compute_signatures
from crowdtopics.llm.dedup.verification import verify_pairs, link_within_neighbourhoods
from crowdtopics.operators.graph.components import connected_components
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage, stage_with_count, stage_result

BLOCK_SHINGLES = 100_000
_LINKABLE_CONDITION = "doc_id IS NOT NULL AND n_shingles > 0"


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Each document is represented by the distinct shingles of its ``text``, with A-Z lower-cased and words split
    on ASCII whitespace. Two documents are linked if their Jaccard similarity is at or above the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is marked as ``kept``.

    A text that is null or has no words has an empty set and is never linked. A text shorter than a shingle
    yields one shingle, and long texts are not truncated. A row with a null id is never linked: its
    component is null and it is kept. Rows that share an id are treated as one document with the union of
    their links, and each yields an output row. Other columns are ignored. Empty input yields empty output.
    """

    def label_documents() -> DataFrame:
        texts = select_id_and_text(documents)
        sketches = stage(_compute_sketches(texts, similarity), "sketches")
        labelled = _with_component(
            sketches, _find_components(texts, sketches, similarity, block_shingles)
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component"))
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            is_kept.alias("kept"),
        )

    return stage_result(documents.sparkSession, "near-duplicates", label_documents)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per group found by ``find_near_duplicate_groups``, preserving all columns.

    If several rows share the kept id, the one with the smallest text hash is kept; other columns are not compared.
    All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicate_groups(documents, similarity)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    dropped_or_repeated = stage(
        id_counts.where("NOT kept OR count > 1").drop("count"), "dropped-or-repeated"
    )
    repeated_ids = stage(
        dropped_or_repeated.where("kept").select("doc_id"), "repeated-ids"
    )

    documents_with_id = documents.where("doc_id IS NOT NULL")
    keyed_rows = documents_with_id.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.struct("*").alias("columns")
    )
    repeated_groups = lookup(keyed_rows, repeated_ids, ["doc_id"], "left_semi").groupBy(
        "doc_id"
    )
    deduplicated_rows = repeated_groups.agg(
        F.min_by("columns", F.xxhash64("columns.text")).alias("columns")
    )
    unique_rows = lookup(
        keyed_rows, dropped_or_repeated.select("doc_id"), ["doc_id"], "left_anti"
    )
    return (
        unique_rows.unionByName(deduplicated_rows)
        .select("columns.*")
        .union(documents.where("doc_id IS NULL"))
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MEGABYTE):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            signatures = compute_signatures(
                shingle_sets, similarity.n_bands * similarity.band_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": matrix_to_list_array(shingle_sets.digests()),
                    "buckets": matrix_to_list_array(
                        compute_band_keys(signatures, similarity.n_bands)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest array<bigint>, buckets array<bigint>",
    )


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
    block_shingles: int,
) -> DataFrame:
    """Return ``(doc_id, component)`` for every linked document."""
    representatives, duplicate_links = _collapse_exact_duplicates(
        sketches.where(_LINKABLE_CONDITION)
    )
    members = _find_shared_buckets(representatives)
    texts = stage(
        texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct(),
        "candidates",
    )

    smaller_size = F.least("n_shingles", "other_size")
    larger_size = F.greatest("n_shingles", "other_size")
    size_filtered = members.where("doc_id != other").where(
        100 * smaller_size >= similarity.min_percent * larger_size
    )
    pairs = stage(size_filtered.select("doc_id", "other").distinct(), "pairs")
    components = _union_find(
        duplicate_links.union(stage(verify_pairs(pairs, texts, similarity), "links"))
    )

    # Skip two-member buckets: their only pair has already been checked.
    members = _with_component(
        members.where("n_members > 2").select("bucket", "doc_id", "n_shingles"),
        components,
    )
    min_size = F.min("n_shingles").alias("least_size")
    members, n_unresolved = stage_with_count(
        _filter_cross_component_keys(members, "bucket", min_size), "open"
    )
    if not n_unresolved:
        return components
    candidates = members.groupBy("doc_id", "component").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("least_size").alias("least_size")
    )
    candidates, n_candidates = _filter_by_shingle_overlap(
        stage(candidates.join(texts, "doc_id"), "contested"), similarity
    )
    if not n_candidates:
        return components

    members = stage(members.join(candidates, "doc_id", "left_semi"), "open")
    first_members = stage(
        members.groupBy("bucket").agg(F.min("doc_id").alias("other")), "firsts"
    )
    neighbourhoods = _union_find(
        lookup(members, first_members, ["bucket"]).select("doc_id", "other")
    )
    candidates = stage(
        candidates.join(neighbourhoods.toDF("doc_id", "neighbourhood"), "doc_id"),
        "neighbours",
    )
    return _union_find(
        components.union(
            stage(
                link_within_neighbourhoods(candidates, similarity, block_shingles),
                "links",
            )
        )
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its smallest id, and links from each duplicate to that id."""
    representatives = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
    )
    representatives = stage(representatives, "sets")
    duplicated = representatives.where("n_copies > 1").select(
        "digest", F.col("doc_id").alias("other")
    )
    return representatives, lookup(
        sketches.select("digest", "doc_id"), duplicated, ["digest"]
    ).select("doc_id", "other")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per member of each multi-member bucket, with the id and size of the bucket's first member."""
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"),
        F.min("doc_id").alias("other"),
        F.min_by("n_shingles", "doc_id").alias("other_size"),
    )
    return stage(
        lookup(members, stage(buckets.where("n_members > 1"), "buckets"), ["bucket"]),
        "members",
    )


def _filter_by_shingle_overlap(
    documents: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, int]:
    """Return the documents that share enough shingles with other components to allow a link, and their count.

    The similarity upper bound assumes a match that contains all the shared shingles, plus only as many
    others as it needs to reach ``least_size``, the minimum set size in the document's buckets.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MEGABYTE):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            shingle_lists = list_array(
                shingle_sets.values.view(np.int64), shingle_sets.sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "component": batch["component"],
                    "shingles": shingle_lists,
                }
            )

    shingle_lists = documents.mapInArrow(
        extract_shingles, "doc_id bigint, component bigint, shingles array<bigint>"
    )
    shingles = shingle_lists.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    overlaps = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_shared"))
    )
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("least_size") - F.col("n_shared"), F.lit(0)
    )
    can_match = 100 * F.col("n_shared") >= similarity.min_percent * min_union_size
    return stage_with_count(
        documents.join(overlaps, "doc_id")
        .where(can_match)
        .drop("n_shared", "least_size"),
        "contested",
    )


def _filter_cross_component_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one ``component``, adding any per-key ``aggregates``."""
    df = stage(df, key)
    key_stats = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans"), *aggregates
    )
    return lookup(df, stage(key_stats.where("spans").drop("spans"), "spanning"), [key])


def _union_find(links: DataFrame) -> DataFrame:
    return connected_components(links.toDF("user_a", "user_b")).toDF(
        "doc_id", "component"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
