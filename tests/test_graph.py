"""Test graph operators against hand-computed results and brute-force implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crowdtopics.operators.graph.audiences import find_similar_audiences
from crowdtopics.operators.graph.clustering import find_structural_communities
from crowdtopics.operators.graph.components import (
    NotConvergedError,
    connected_components,
    union_find,
)
from crowdtopics.operators.graph.edges import build_follower_edges, compute_graph_stats
from crowdtopics.operators.graph.influence import pagerank
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.graph.similarity import meets_threshold, score_links
from tests import brute_force
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows

EDGES_SCHEMA = "src bigint, dst bigint"
LINKS_SCHEMA = "user_a bigint, user_b bigint"
BRIDGED_TRIANGLES = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def test_follower_edges_keep_duplicates_and_drop_self_loops(spark):
    edges_df = build_follower_edges(
        make_dataframe(
            spark,
            "userid bigint, followers string",
            [(5, "7 5 8 8 5"), (6, ""), (9, None)],
        )
    )
    assert collect_sorted_rows(edges_df) == [(7, 5, 1), (8, 5, 1), (8, 5, 1)]
    assert collect_sorted_rows(compute_graph_stats(LinkGraph(edges_df).users)) == [
        (3, 2, 2, 3)
    ]


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        (0.5, {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}),
        (0.7, {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}),
        (0.9, {1: 1, 2: 1, 5: 5, 6: 5}),
    ],
)
def test_clusters_bridged_triangles_by_threshold(spark, threshold, expected):
    graph = LinkGraph(make_dataframe(spark, EDGES_SCHEMA, BRIDGED_TRIANGLES))
    assert (
        dict(collect_sorted_rows(find_structural_communities(graph, threshold)))
        == expected
    )


def test_threshold_is_exact_at_ties_and_beyond_64_bits(spark):
    billion = 10**9
    cases = [(7, 10, 10, True), (7, 10, 11, False)]
    cases += [
        (7 * billion, 10 * billion, 10 * billion, True),
        (7 * billion, 10 * billion, 10 * billion + 1, False),
    ]
    links_df = make_dataframe(
        spark, "n_shared bigint, size_a bigint, size_b bigint, expected boolean", cases
    )
    assert all(
        actual == expected
        for actual, expected in collect_sorted_rows(
            links_df.select(meets_threshold(0.7), "expected")
        )
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        meets_threshold(50)


def test_clustering_without_broadcasts_matches_brute_force(spark, no_broadcast):
    edges = brute_force.generate_social_graph(seed=1)
    graph = LinkGraph(make_dataframe(spark, EDGES_SCHEMA, edges))
    assert collect_sorted_rows(
        score_links(graph).drop("similarity")
    ) == brute_force.scored_links(edges)
    assert collect_sorted_rows(
        find_structural_communities(graph, 0.65)
    ) == brute_force.communities(edges, "0.65")


@pytest.mark.parametrize(("n_fans", "n_members"), [(7, 8), (8, 0)])
def test_only_small_star_graphs_form_a_community(spark, n_fans, n_members):
    star_graph = LinkGraph(
        make_dataframe(
            spark, EDGES_SCHEMA, [(follower, 0) for follower in range(1, n_fans + 1)]
        )
    )
    assert collect_sorted_rows(find_structural_communities(star_graph)) == [
        (user, 0) for user in range(n_members)
    ]


@given(
    st.lists(
        st.tuples(st.integers(-30, 30), st.integers(-30, 30)), min_size=1, max_size=60
    )
)
def test_union_find_matches_brute_force(links):
    users, labels = union_find(*np.array(links).T)
    assert list(zip(users, labels)) == brute_force.components(links)


def test_contraction_handles_long_paths_hubs_and_multiple_graphs(spark):
    users = random.Random(2).sample(range(-5000, 5000), 3000)
    graphs = {
        0: list(pairwise(users)),
        1: [(user, users[0]) for user in users[1:1000]]
        + list(zip(users[1000::2], users[1001::2])),
    }
    rows = [(layer, *link) for layer, links in graphs.items() for link in links]
    links_df = make_dataframe(spark, f"layer int, {LINKS_SCHEMA}", rows).repartition(8)
    expected = [
        (layer, *label)
        for layer, links in graphs.items()
        for label in brute_force.components(links)
    ]
    assert (
        collect_sorted_rows(connected_components(links_df, ["layer"], task_links=50))
        == expected
    )


def test_connected_components_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        connected_components(
            make_dataframe(spark, LINKS_SCHEMA, pairwise(range(500))).repartition(8),
            task_links=5,
            max_passes=1,
        )


@pytest.mark.parametrize(("n_iterations", "damping"), [(0, 0.85), (7, 0.6)])
def test_pagerank_matches_brute_force(spark, no_broadcast, n_iterations, damping):
    edges = brute_force.generate_social_graph(seed=3)
    scores = dict(
        collect_sorted_rows(
            pagerank(
                LinkGraph(make_dataframe(spark, EDGES_SCHEMA, edges)),
                n_iterations,
                damping,
            )
        )
    )
    assert scores == pytest.approx(
        brute_force.pagerank(edges, n_iterations, damping), rel=1e-12
    )


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [("0.5", 3), ("0.3", 1)])
def test_find_similar_audiences_matches_brute_force(spark, min_jaccard, min_shared):
    rng = random.Random(4)
    edges = brute_force.generate_social_graph(seed=4)
    # Two accounts follow every author, and ten authors have audiences too large for the signature.
    edges += [
        (bot, author) for author in {author for _, author in edges} for bot in (-1, -2)
    ]
    edges += [
        (follower, author)
        for author in range(10, 20)
        for follower in rng.sample(range(1000, 1900), 600)
    ]
    pairs_df = find_similar_audiences(
        make_dataframe(spark, EDGES_SCHEMA, edges), float(min_jaccard), min_shared
    )
    expected = brute_force.similar_audiences(edges, min_jaccard, min_shared)
    assert len(expected) > 20
    assert collect_sorted_rows(pairs_df.drop("jaccard")) == expected
