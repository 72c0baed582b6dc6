"""Test SuperMinHash signatures against the published algorithm, and groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crowdtopics.llm import queries, queries_sql
from crowdtopics.llm.arrays import lengths_to_offsets
from crowdtopics.llm.dedup.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from crowdtopics.llm.dedup.shingles import (
    ShingleSets,
    SimilaritySettings,
    build_shingle_sets,
)
from crowdtopics.llm.dedup.superminhash import (
    EMPTY,
    draw_values_and_swaps,
    compute_signatures,
)
from crowdtopics.llm.dedup.verification import link_within_neighbourhoods
from tests import brute_force
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    extract_words,
)
from tests.llm.sql import assert_matches_corpus_sql


def extract_shingles(text):
    words = extract_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(rows):
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, text in rows
        if doc_id is not None and (shingles := extract_shingles(text))
    ]
    pairs = combinations(shingle_sets, 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 4 * len(left & right) >= 3 * len(left | right)
    ]
    return dict(brute_force.components(edges))


def generate_near_duplicates(seed, n_copies):
    """Yield copies of one text with up to four words changed, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    original = generate_text(seed, 110).split()
    for _ in range(n_copies):
        edit_positions = set(rng.sample(range(0, 110, 8), rng.randint(1, 4)))
        yield " ".join(
            f"edit{i}" if i in edit_positions else word
            for i, word in enumerate(original)
        )


def generate_shingle_sets(sizes, seed=1):
    return ShingleSets(
        np.random.default_rng(seed).integers(2**64, size=sum(sizes), dtype=np.uint64),
        lengths_to_offsets(sizes),
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ\x00  \x0b", "a" * 8, "b" * 17])).map("".join)
    )
)
def test_hashing_preserves_shingle_set_overlap(texts):
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()), 5)
    assert shingle_sets.sizes.tolist() == [
        len(extract_shingles(text)) for text in texts
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(shingle_sets.of(a), shingle_sets.of(b))) == len(
            extract_shingles(texts[a]) & extract_shingles(texts[b])
        )
        assert (shingle_sets.digests()[a] == shingle_sets.digests()[b]).all() == (
            extract_shingles(texts[a]) == extract_shingles(texts[b])
        )


def test_early_stopping_matches_full_permutation_signatures():
    shingle_sets = generate_shingle_sets([0, 1, 2, 7, 40, 150])
    n_slots = 16
    for set_index, signature in enumerate(compute_signatures(shingle_sets, n_slots)):
        expected = [EMPTY] * n_slots
        for element in shingle_sets.of(set_index):
            permutation = list(range(n_slots))
            for rank in range(n_slots):
                (value,), (swap_index,) = draw_values_and_swaps(
                    np.array([element]), rank, n_slots
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(expected[permutation[rank]], value)
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    n_pairs, n_slots = 2000, 128
    unions = generate_shingle_sets([40] * n_pairs).values.reshape(n_pairs, 40)
    left, right = (
        ShingleSets(part.ravel(), lengths_to_offsets([35] * n_pairs))
        for part in (unions[:, :35], unions[:, 5:])
    )
    estimates = (
        compute_signatures(left, n_slots) == compute_signatures(right, n_slots)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / n_slots


def generate_near_duplicate_corpus():
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    with_boilerplate = [
        f"{generate_text(1, 60)} {generate_text(100 + i, 12 + i)}" for i in range(40)
    ]
    duplicates = [
        *generate_near_duplicates(2, 150),
        *[generate_text(3).upper(), generate_text(3)] * 40,
    ]
    texts = [*chain, *with_boilerplate, *duplicates, "a b", "A  b", "a b c"]
    return list(zip(random.Random(4).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "rows",
    [
        generate_near_duplicate_corpus(),
        [*EDGE_CASE_ROWS, (0, generate_text(70)), (9, generate_text(7))],
        [],
    ],
    ids=["tangled", "odd", "none"],
)
def test_groups_match_brute_force(spark, rows):
    component_ids = brute_force_components(rows)
    expected = [
        (doc_id, len(extract_shingles(text)), component_ids.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), block_shingles=1500)
    )
    assert sort_rows(actual) == sort_rows((*row, row[0] == row[2]) for row in expected)


def test_tiled_verification_finds_all_missing_edges(spark, no_broadcast):
    rows = list(enumerate(generate_near_duplicates(5, 90)))
    component_ids = brute_force_components(rows)
    initial_components = {
        doc_id: component_ids.get(doc_id, doc_id) if doc_id % 3 else doc_id
        for doc_id, _ in rows
    }
    schema = "doc_id bigint, text string, n_shingles bigint, component bigint, neighbourhood bigint"
    members_df = make_dataframe(
        spark,
        schema,
        [(doc_id, text, 106, initial_components[doc_id], 0) for doc_id, text in rows],
    )
    edges = collect_sorted_rows(
        link_within_neighbourhoods(
            members_df, SimilaritySettings(), block_shingles=1200
        )
    )
    merged_components = dict(
        brute_force.components([*edges, *initial_components.items()])
    )
    assert merged_components == {
        doc_id: component_ids.get(doc_id, doc_id) for doc_id in initial_components
    }


def test_keeps_one_row_per_group_with_all_columns(spark):
    documents_df = documents(
        spark, [*EDGE_CASE_ROWS, (20, generate_text(6)), (21, None)]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        *range(1, 8),
        10,
        21,
        2**63 - 1,
    ]


def test_deduplicates_rows_with_skewed_doc_id(spark, no_broadcast):
    documents_df = documents(
        spark,
        [*[(1, "Same words.")] * 30_000, (2, "same  WORDS."), (3, "Other words.")],
    )
    deduplicated_df = drop_near_duplicates(
        documents_df.selectExpr("*", "map('id', doc_id) AS notes")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "notes.id") == [
        (1, "Same words.", 1),
        (3, "Other words.", 3),
    ]


def test_query_matches_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.near_duplicates(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_GROUPS,
        data_dir,
    )
