"""Test encoding, the token store and packing against the tokenizer library and with round trips."""

import io
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from crowdtopics.llm import queries
from crowdtopics.llm.corpus import read_corpus_table
from crowdtopics.llm.tokens.encoding import ID_TYPE, TextEncoder
from crowdtopics.llm.tokens.packing import decompose, pack_documents
from crowdtopics.llm.tokens.seekable import DamagedFileError, FrameReader, FrameWriter
from crowdtopics.llm.tokens.store import read_token_store, write_token_store
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    reference_token_ids,
    tokenizer_path,
)

EDGE_CASE_STRINGS = [
    *"asAIJ'.,!  \n19é",
    "́",
    "̌",
    "İ",
    "Σ",
    "\xa0",
    "\x1c",
    "\x00",
    "😀",
    "<|endoftext|>",
]


def unpack_token_ids(ids):
    return np.frombuffer(ids, ID_TYPE).tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer_on_full_texts(name, by_word):
    encoder = TextEncoder(
        Path(tokenizer_path(name)).read_text(), max_remembered_bytes=2000
    )
    assert encoder.works_word_by_word == by_word

    @given(
        st.lists(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text())
    )
    @settings(deadline=None)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [reference_token_ids(text, name) for text in texts]

    assert_matches_reference()


def make_seekable_file(payloads):
    writer = FrameWriter(sink := io.BytesIO())
    for payload in payloads:
        writer.add(payload)
    writer.finish()
    return sink.getvalue()


@given(st.lists(st.binary(min_size=1)))
def test_frames_support_random_access_and_standard_zstd_decompression(payloads):
    data = make_seekable_file(payloads)
    reader = FrameReader(pa.BufferReader(data))
    assert [
        reader.read(frame_index) for frame_index in reversed(range(len(reader)))
    ] == payloads[::-1]
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(payloads)


def test_corruption_is_detected_and_other_frames_remain_readable():
    # Deliberately corrupted for the test.
    data = make_seekable_file([b"first frame", b"second frame"])
    reader = FrameReader(pa.BufferReader(data.replace(b"first", b"worst")))
    assert reader.read(1) == b"second frame"
    with pytest.raises(DamagedFileError, match="checksum"):
        reader.read(0)
    for truncated in (data[:-1], b""):
        with pytest.raises(DamagedFileError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))


@pytest.mark.parametrize(
    ("rows", "end_id"), [(EDGE_CASE_ROWS, 1), (EDGE_CASE_ROWS[:6], 70_000), ([], 1)]
)
def test_token_store_round_trips_in_doc_id_order(spark, tmp_path, rows, end_id):
    path = str(tmp_path / "token store")
    write_token_store(documents(spark, rows), path, end_id=end_id, shard_tokens=300)
    stored = collect_sorted_rows(
        read_token_store(spark, path), "start", "doc_id", "n_tokens", "ids"
    )
    expected = [
        (doc_id, [*reference_token_ids(text)[:-1], end_id]) for doc_id, text in rows
    ]
    assert sort_rows(
        (doc_id, unpack_token_ids(ids)) for _, doc_id, _, ids in stored
    ) == sort_rows(expected)
    assert [row[0] for row in stored] == list(
        accumulate((row[2] for row in stored), initial=0)
    )[:-1]
    assert [row[1] for row in stored] == [
        doc_id for (doc_id,) in collect_sorted_rows(documents(spark, rows), "doc_id")
    ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path)


def test_only_requested_documents_are_decompressed(spark, tmp_path):
    write_token_store(
        documents(spark, [(seed, generate_text(seed)) for seed in range(4)]),
        str(tmp_path),
    )
    (shard,) = tmp_path.glob("shards/*.zst")
    # Deliberately corrupt the first document and simulate an orphan file from a failed task attempt.
    shard.write_bytes(shard.read_bytes()[:20] + bytes(8) + shard.read_bytes()[28:])
    shard.with_name("0000000-000000-failed.zst").write_bytes(b"half a frame")
    requested_df = make_dataframe(spark, "doc_id bigint", [(2,), (2,), (99,), (None,)])
    ((doc_id, start, _, ids),) = collect_sorted_rows(
        read_token_store(spark, str(tmp_path), requested_df)
    )
    assert (doc_id, start, unpack_token_ids(ids)) == (
        2,
        len(
            reference_token_ids(generate_text(0))
            + reference_token_ids(generate_text(1))
        ),
        reference_token_ids(generate_text(2)),
    )
    with pytest.raises(PythonException, match=f"{shard.name}: frame 0"):
        read_token_store(spark, str(tmp_path)).count()


@given(st.lists(st.integers(1, 100)), st.sampled_from([1, 4, 32]))
def test_decompose_yields_max_length_chunks_then_powers_of_two(sizes, max_length):
    doc_indices, lengths = decompose(np.array(sizes, np.int64), max_length)
    for doc_index, size in enumerate(sizes):
        remainder_lengths = [
            1 << bit for bit in reversed(range(6)) if size % max_length >> bit & 1
        ]
        assert (
            lengths[doc_indices == doc_index].tolist()
            == [max_length] * (size // max_length) + remainder_lengths
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_each_token_is_packed_once_and_bucket_positions_are_contiguous(
    spark, no_broadcast, rows
):
    chunks = sorted(
        pack_documents(documents(spark, rows), max_length=256).collect(),
        key=lambda row: row.sequence_id,
    )
    expected = []
    for doc_id, text in rows:
        ids, start = reference_token_ids(text), 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, len(ids), 0, ids[start : start + length])
            )
            start += length
    assert sort_rows(
        (*chunk[:4], chunk.offset, unpack_token_ids(chunk.ids)) for chunk in chunks
    ) == sort_rows(expected)
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    bucket_sizes = sorted(Counter(chunk.length for chunk in chunks).items())
    assert [(chunk.length, chunk.bucket_position) for chunk in chunks] == [
        (length, position) for length, size in bucket_sizes for position in range(size)
    ]


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), max_length=1000)


def test_token_queries_match_reference_on_sample_data(spark, data_dir):
    texts = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: reference_token_ids(text) for doc_id, text in texts}
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, data_dir)) == expected

    packed_counts = defaultdict(int)
    for doc_id, start, length, ids_crc32, *_ in collect_sorted_rows(
        queries.packed_sequences(spark, data_dir)
    ):
        assert start == packed_counts[doc_id] and ids_crc32 == checksum(
            ids_by_doc[doc_id][start : start + length]
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
