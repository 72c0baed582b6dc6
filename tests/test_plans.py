"""Physical plan tests for predicate pushdown, column pruning and shuffle avoidance."""

import re

import pytest

from crowdtopics.operators.posts import filter_posts, flatten_posts
from crowdtopics.operators.skew import repeated_join
from crowdtopics.plans import graph, ingest, stores, text
from crowdtopics.session import session_settings
from crowdtopics.sources.readers import load


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*?)\), ", plan)
    ]


def test_ingest_filters_are_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(flatten_posts(filter_posts(load(spark, odd_dir, "raw_posts"))))
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    for predicate in (
        "EqualTo(lang,en)",
        "GreaterThan(author.followers_count,3)",
        "StringContains(text,#)",
    ):
        assert predicate in pushed_filters
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (graph.graph_stats, {"userid:bigint,followers:string"}),
        (
            stores.profile_lookup_queue,
            {"userid:bigint,followers:string", "userid:bigint"},
        ),
        (text.global_vocabulary, {"status:string", "list_name:string,word:string"}),
    ],
    ids=["graph", "queue", "vocabulary"],
)
def test_unused_columns_are_pruned(spark, odd_dir, plan_of, query, scans):
    assert (
        set(re.findall("ReadSchema: struct<(.*)>", plan_of(query(spark, odd_dir))))
        == scans
    )


@pytest.mark.parametrize(
    "query",
    [
        graph.approx_graph_stats,
        text.status_terms,
        text.document_term_counts,
        text.strip_leading_block,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_hash_shuffle_or_python_udf(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert not extract_shuffle_keys(plan) and "Python" not in plan


def test_latest_status_uses_partial_aggregation(spark, odd_dir, plan_of):
    plan = plan_of(ingest.latest_status_per_user(spark, odd_dir))
    assert "partial_max_by" in plan and "Window" not in plan


def test_profile_joins_reuse_aggregate_partitioning(
    spark, odd_dir, plan_of, no_broadcast
):
    assert (
        extract_shuffle_keys(plan_of(stores.profile_lookup_outcomes(spark, odd_dir)))
        == [["userid"]] * 3
    )


def test_repeated_join_does_not_reshuffle_cached_side(spark, plan_of, no_broadcast):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with repeated_join(spark.range(100), ["id"]) as join:
            assert plan_of(join(spark.range(50))).count("ENSURE_REQUIREMENTS") == 1
