"""Compressed storage for a tokenized corpus, with random access to individual documents.

::

    store/shards/<task>-<number>-<attempt>.zst    seekable zstd, one frame per document, in doc_id order
    store/index/                                  Parquet, one row per shard: name, offset and doc_ids

Decompressing the indexed shards and concatenating them in filename order yields the token stream of the
whole corpus. Each token id takes two bytes if the vocabulary is small enough, otherwise four.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.llm import task_files
from crowdtopics.llm.arrays import split_batches, rows_to_batches
from crowdtopics.llm.corpus import select_id_and_text
from crowdtopics.llm.tokens.encoding import (
    BATCH_BYTES,
    END_ID,
    ID_TYPE,
    TextEncoder,
    broadcast_encoder,
)
from crowdtopics.llm.tokens.seekable import DamagedFileError, FrameReader, FrameWriter
from crowdtopics.operators.skew import with_running_total
from crowdtopics.sources import files

SHARD_TOKENS = 1 << 27
# Limits the size of a shard's seek table and index row.
_MAX_SHARD_DOCUMENTS = 1 << 17
_TASKS_PER_SUM_GROUP = 1024

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "task": pa.int32(),
        "id_bytes": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store in ascending ``doc_id`` order.

    Requires one shuffle, to range-partition by id. A shard is closed after the document that brings it to
    ``shard_tokens``, so documents never span shards. A null or empty text is stored as just ``end_id``.
    Null ids sort first. Rows with duplicate ids are all stored, ordered by a hash of their text.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    shards_dir = task_files.create_folder(spark, f"{path}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        id_bytes = 2 if encoder.value.largest_id < 1 << 16 else 4
        encoded_docs = _encode_documents(batches, encoder.value, id_bytes)
        for shard_number, first_doc in enumerate(encoded_docs):
            shard = task_files.make_attempt_filename(
                f"{partition_id:07d}-{shard_number:06d}", "zst"
            )
            n_tokens, doc_ids = _write_shard(
                f"{shards_dir}/{shard}", chain([first_doc], encoded_docs), shard_tokens
            )
            yield pa.record_batch(
                [[shard], [partition_id], [id_bytes], [n_tokens], [doc_ids]],
                schema=_SHARD_SCHEMA,
            )

    # The last two keys spread a heavily duplicated doc_id across partitions to avoid skew.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    texts = select_id_and_text(documents).withColumn("origin", F.spark_partition_id())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_texts.mapInArrow(write_shards, from_arrow_schema(_SHARD_SCHEMA))
    index = with_running_total(
        shards,
        "shard",
        F.floor(F.col("task") / _TASKS_PER_SUM_GROUP),
        "n_tokens",
        "end",
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    index.select("shard", "id_bytes", start, "n_tokens", "doc_ids").write.parquet(
        f"{path}/index"
    )


def read_token_store(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read documents as ``(doc_id, start, n_tokens, ids)``, where ``start`` is the token offset in the corpus.

    If ``requested_ids`` is given, only frames matching its ``doc_id`` values are fetched and decompressed;
    ids missing from the store are ignored. A checksum mismatch fails the job.
    """
    shards_dir = files.qualify_path(spark, f"{path}/shards")
    index = spark.read.parquet(f"{path}/index")
    if requested_ids is None:
        requests = index.withColumn(
            "frames", F.sequence(F.lit(0), F.size("doc_ids") - 1)
        )
    else:
        shard_cols = ["shard", "id_bytes", "start", "n_tokens"]
        entries = index.select(
            *shard_cols, F.posexplode("doc_ids").alias("frame", "doc_id")
        )
        matched = entries.join(
            requested_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        per_shard = matched.groupBy(*shard_cols).agg(
            F.sort_array(F.collect_list(F.struct("frame", "doc_id"))).alias("asked")
        )
        requests = per_shard.select(
            *shard_cols,
            F.col("asked.frame").alias("frames"),
            F.col("asked.doc_id").alias("doc_ids"),
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_struct_array():
                yield from rows_to_batches(
                    _read_frames(shards_dir, **request.as_py()), _DOCUMENT_SCHEMA
                )

    return task_files.repartition_files(requests).mapInArrow(
        read_shards, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, id_bytes: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches, BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids.astype(f"<u{id_bytes}"), offsets[1:-1]),
        )


def _write_shard(
    uri: str, documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> tuple[int, list[int | None]]:
    """Write documents until the shard is full, and return its token count and document ids."""
    n_tokens, doc_ids = 0, []
    with task_files.create(uri) as sink:
        writer = FrameWriter(sink)
        for doc_id, ids in documents:
            writer.add(ids.tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(ids)
            if n_tokens >= shard_tokens or len(doc_ids) == _MAX_SHARD_DOCUMENTS:
                break
        writer.finish()
    return n_tokens, doc_ids


def _read_frames(
    shards_dir: str,
    shard: str,
    id_bytes: int,
    start: int,
    n_tokens: int,
    frames: list[int],
    doc_ids: list[int | None],
) -> Iterator[tuple]:
    with task_files.open_file(f"{shards_dir}/{shard}") as source:
        try:
            reader = FrameReader(source)
            if reader.content_offsets[-1] != n_tokens * id_bytes:
                raise DamagedFileError("its length is not the one in the index")
            for frame, doc_id in zip(frames, doc_ids):
                ids = np.frombuffer(reader.read(frame), f"<u{id_bytes}")
                yield doc_id, start + reader.content_offsets[frame] // id_bytes, len(
                    ids
                ), ids.astype(ID_TYPE).tobytes()
        except DamagedFileError as error:
            raise DamagedFileError(f"{shards_dir}/{shard}: {error}") from error
