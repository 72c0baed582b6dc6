"""Build unpadded, single-document training sequences by power-of-two decomposition.

A document of 2 * 2048 + 512 + 4 + 1 tokens is split into chunks of exactly those lengths. Chunks of equal
length form a bucket from which a trainer samples whole batches (Pouransari et al., "Dataset
Decomposition", 2024). No cross-document attention mask is needed, and no tokens are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.llm.arrays import binary_array, split_batches, lengths_to_offsets
from crowdtopics.llm.corpus import select_id_and_text
from crowdtopics.llm.tokens.encoding import (
    BATCH_BYTES,
    END_ID,
    ID_TYPE,
    broadcast_encoder,
)
from crowdtopics.operators.skew import lookup, with_running_total
from crowdtopics.sources.scratch import stage

MAX_LENGTH = 2048
_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, rank bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the ids into chunks, longest first.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, offset, bucket_position, ids)``. Each chunk
    is its own sequence, so ``offset`` is 0. Sequence ids are contiguous from 0, ordered by ascending bucket
    length. ``bucket_position`` is the zero-based index within a bucket: dividing it by a batch size gives
    batches of equal shape. Numbering follows the input read order and only requires a running total of
    the counts per task and bucket.

    A null or empty text produces one chunk containing the end id. A very long text produces as many
    full-length chunks as needed. Rows with a null or duplicate id are packed normally and independently.
    Other columns are ignored, and empty input produces no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = {1 << bit: 0 for bit in range(max_length.bit_length())}
        for batch in split_batches(batches, BATCH_BYTES):
            ids, doc_offsets = encoder.value.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            doc_indices, lengths = decompose(doc_lengths, max_length)
            offsets = lengths_to_offsets(lengths)
            ranks = np.empty_like(lengths)
            for length, rank_offset in bucket_counts.items():
                chunk_indices = np.flatnonzero(lengths == length)
                ranks[chunk_indices] = rank_offset + np.arange(len(chunk_indices))
                bucket_counts[length] += len(chunk_indices)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - doc_offsets[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "rank": ranks,
                    "ids": binary_array(ids, offsets * ID_TYPE.itemsize),
                }
            )

    # Materialize the chunks so that partition ids and ranks are stable across task retries.
    chunks = stage(
        select_id_and_text(documents)
        .mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
        .withColumn("task", F.spark_partition_id()),
        "pieces",
    )
    return lookup(
        chunks, _compute_sequence_id_offsets(chunks), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first_id") + F.col("rank")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        (F.col("first_id") - F.col("bucket_start") + F.col("rank")).alias(
            "bucket_position"
        ),
        "ids",
    )


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length: full-length chunks, then one per set bit of the remainder."""
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    n_chunks = doc_lengths[:, None] // chunk_sizes
    n_chunks[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(chunk_sizes, len(doc_lengths)), n_chunks.ravel()
    )


def _compute_sequence_id_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the first sequence id of each (bucket, task) pair and of each bucket."""
    chunk_counts = chunks.groupBy("length", "task").agg(F.count("*").alias("n_pieces"))
    running_totals = with_running_total(
        chunk_counts, "task", F.col("length"), "n_pieces", "end"
    )
    id_offsets = running_totals.select(
        "length", "task", (F.col("end") - F.col("n_pieces")).alias("first_id")
    )
    return stage(
        id_offsets.withColumn(
            "bucket_start", F.min("first_id").over(Window.partitionBy("length"))
        ),
        "buckets",
    )
