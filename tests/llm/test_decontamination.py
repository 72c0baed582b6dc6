"""Compare winnowing-based contamination detection with a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crowdtopics.llm import queries, queries_sql
from crowdtopics.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow,
)
from crowdtopics.llm.words import hash_words, build_byte_mask
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    extract_words,
)
from tests.llm.sql import assert_matches_corpus_sql

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
EDGE_CASE_BENCHMARK_ITEMS = [
    *((1, None), (2, "?!"), (3, "ONE"), (3, "ONE"), (4, "again " * 500)),
    *(
        (None, generate_text(8)[:150]),
        (10, generate_text(7).replace(" ", ", ")),
        (9, generate_text(9, 30_000)[-200:]),
    ),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        make_dataframe(spark, "item_id bigint, text string", items)
    )


def brute_force_contamination(doc_id, text, items, window):
    words = extract_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text, WORD_PATTERN)
        width = min(len(item_words), window)
        item_ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in item_ngrams:
                matched_positions.update(range(i, i + width))
                matched_item_ids.add(item_id)
    spans = zip(
        sorted(i for i in matched_positions if i - 1 not in matched_positions),
        sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions),
    )
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        list(spans),
        bool(matched_positions),
    )


def assert_equals_brute_force(spark, rows, items, window=10):
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), window
    ).collect()
    expected = [brute_force_contamination(*row, items, window) for row in rows]
    assert sort_rows(
        (*row[:4], list(map(tuple, row.spans)), row.contaminated) for row in actual
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(10, "ab"), (5, "abc"), (1, "abcdefghijklmnopqrstuvwxyz")]
)
def test_finds_all_matching_windows_among_near_matches(
    spark, no_broadcast, window, alphabet
):
    rng = random.Random(window)

    def make_random_text(length):
        return " ".join(rng.choices(alphabet, k=length))

    items = [
        (length, make_random_text(length))
        for length in range(max(window - 3, 1), window + 5)
    ]
    assert_equals_brute_force(
        spark,
        [(length, make_random_text(length)) for length in range(150)],
        items,
        window,
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (EDGE_CASE_ROWS, EDGE_CASE_BENCHMARK_ITEMS),
        (EDGE_CASE_ROWS, []),
        ([], EDGE_CASE_BENCHMARK_ITEMS),
    ],
)
def test_handles_edge_cases_and_empty_tables(spark, rows, items):
    assert_equals_brute_force(spark, rows, items)


def test_winnowing_selects_one_third_of_ngrams_as_fingerprints():
    words = hash_words(
        pa.array([generate_text(1, 9000)]), build_byte_mask(rb"\S"), gap=10
    )
    positions = winnow(words, 10, np.array([True])).positions
    assert (
        len(positions) == pytest.approx(3000, rel=0.05)
        and np.diff(positions).max() <= 5
    )


def test_only_contaminated_rows_are_dropped(spark):
    documents_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        documents_df, benchmark(spark, EDGE_CASE_BENCHMARK_ITEMS)
    )
    expected = [
        row
        for row in EDGE_CASE_ROWS
        if not brute_force_contamination(*row, EDGE_CASE_BENCHMARK_ITEMS, 10)[-1]
    ]
    assert clean_df.columns == documents_df.columns and sort_rows(
        collect_sorted_rows(clean_df, "doc_id", "text")
    ) == sort_rows(expected)
    assert (7, generate_text(70)) in expected and (
        None,
        generate_text(8),
    ) not in expected


def test_query_matches_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.benchmark_overlap(spark, data_dir),
        queries_sql.BENCHMARK_OVERLAP,
        data_dir,
    )
