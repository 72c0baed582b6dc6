"""Test that approximate queries stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdtopics.operators.graph.edges import approx_graph_stats
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.graph.similarity import estimate_similarity
from crowdtopics.operators.terms import approx_frequent_terms
from crowdtopics.plans import graph, graph_sql, text, text_sql
from tests import brute_force
from tests.builders import make_dataframe
from tests.helpers import on_every_dataset, collect_sorted_rows, query_rows


def assert_close_similarities(estimated, exact):
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    errors = np.array(
        [
            abs(row[4] - n_shared / (a * b) ** 0.5)
            for row, (*_, a, b, n_shared) in zip(estimated, exact)
        ]
    )
    assert all(0 <= row[4] <= 1 for row in estimated)
    assert (errors <= 0.1).sum() >= 0.95 * len(errors)
    assert errors.sum() <= 0.05 * len(errors)
    return errors


def assert_frequent_terms(estimated, exact):
    total = sum(exact.values())
    assert {term for term, n in exact.items() if n >= 0.001 * total} <= {
        term for term, *_ in estimated
    }
    for term, approx_n, n_total in estimated:
        assert n_total == total
        assert exact[term] >= 0.0005 * total >= abs(approx_n - exact[term])


@on_every_dataset
def test_approx_graph_stats(spark, any_dir):
    (exact,) = query_rows(graph_sql.GRAPH_STATS, any_dir)
    (estimated,) = collect_sorted_rows(graph.approx_graph_stats(spark, any_dir))
    assert estimated[0] == exact["n_edges"]
    assert estimated == pytest.approx(tuple(exact.values()), rel=0.05, abs=2)


def test_approx_graph_stats_beyond_sketch_exact_range(spark):
    edges_df = spark.range(1, 300_001).select(
        F.col("id").alias("src"), (-F.col("id")).alias("dst")
    )
    (estimated,) = collect_sorted_rows(
        approx_graph_stats(
            edges_df.union(edges_df).union(edges_df.select("dst", "src"))
        )
    )
    assert estimated == pytest.approx((900_000, 600_000, 300_000, 600_000), rel=0.05)


@on_every_dataset
def test_approx_link_similarities(spark, any_dir):
    exact = sorted(
        tuple(row.values())[:5]
        for row in query_rows(graph_sql.LINK_SIMILARITIES, any_dir)
    )
    assert_close_similarities(
        collect_sorted_rows(graph.approx_structural_similarity(spark, any_dir)), exact
    )


def test_approx_link_similarities_when_every_neighbourhood_is_sampled(spark):
    rng = random.Random(5)
    edges = [
        (a, b)
        for a, b in combinations(range(600), 2)
        if rng.random() < (0.9 if a < 60 else 0.45)
    ]
    estimated = collect_sorted_rows(
        estimate_similarity(
            LinkGraph(make_dataframe(spark, "src bigint, dst bigint", edges))
        )
    )
    assert (
        assert_close_similarities(estimated, brute_force.scored_links(edges)).mean() > 0
    )


@on_every_dataset
def test_approx_quantiles(spark, any_dir):
    values_by_metric = {
        "similarity": sorted(
            row["similarity"]
            for row in query_rows(graph_sql.LINK_SIMILARITIES, any_dir)
        ),
        "degree": sorted(
            row["neighbourhood_size"] - 1
            for row in query_rows(graph_sql.USER_DEGREES, any_dir)
        ),
    }
    estimated = collect_sorted_rows(graph.approx_similarity_quantiles(spark, any_dir))
    assert len(estimated) == (12 if values_by_metric["degree"] else 0)
    for metric, percentile, value in estimated:
        sorted_values = values_by_metric[metric]
        target_rank = len(sorted_values) * percentile / 100
        tolerance = 0.005 * len(sorted_values) + 1
        assert value in sorted_values
        assert (
            bisect_left(sorted_values, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_values, value) + tolerance
        )


@on_every_dataset
def test_approx_hashtag_reach(spark, any_dir):
    exact = sorted(
        tuple(row.values()) for row in query_rows(text_sql.EXACT_HASHTAG_REACH, any_dir)
    )
    estimated = collect_sorted_rows(text.approx_hashtag_reach(spark, any_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, approx_reach), (*_, reach) in zip(estimated, exact):
        assert abs(approx_reach - reach) <= (2 + 0.05 * reach if reach else 0)


@on_every_dataset
def test_approx_frequent_terms(spark, any_dir):
    exact = {
        row["term"]: row["n"]
        for row in query_rows(text_sql.EXACT_STREAM_TERM_COUNTS, any_dir)
    }
    assert_frequent_terms(
        collect_sorted_rows(text.approx_frequent_terms(spark, any_dir)), exact
    )


def test_approx_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_id = F.when(F.col("id") % 2 == 0, -F.col("id")).otherwise(
        F.floor(F.sqrt("id") / 2)
    )
    docs_df = spark.range(0, 400_000, numPartitions=3).select(
        F.array(term_id.cast("string")).alias("tokens")
    )
    exact = dict(collect_sorted_rows(docs_df.groupBy(F.col("tokens")[0]).count()))
    del exact["300"]
    assert_frequent_terms(
        collect_sorted_rows(
            approx_frequent_terms(
                docs_df, make_dataframe(spark, "term string", [("300",)])
            )
        ),
        exact,
    )
