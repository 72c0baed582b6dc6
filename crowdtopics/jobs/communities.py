"""Jobs that publish the follower graph, its communities and their topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from crowdtopics.operators import community_text
from crowdtopics.operators.graph.clustering import (
    collect_member_lists,
    find_structural_communities,
)
from crowdtopics.operators.graph.edges import build_follower_edges, compute_graph_stats
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.graph.similarity import DEFAULT_THRESHOLD
from crowdtopics.operators.terms import COMMUNITY_TEXT_RULES, TextRules
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import read_table
from crowdtopics.sources.scratch import scratch_scope
from crowdtopics.sources.tables import publish

_log = logging.getLogger(__name__)


def publish_edges(spark: SparkSession, posts: str, target: str) -> DataFrame:
    """Publish a follower-to-author edge for every id in the post store's follower lists."""
    return publish(
        build_follower_edges(read_table(spark, posts, schemas.STORED_POSTS)), target
    )


def publish_members(
    spark: SparkSession, posts: str, target: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Publish ``(userid, community)`` rows. This layout scales to communities of any size."""
    graph = LinkGraph(
        build_follower_edges(read_table(spark, posts, schemas.STORED_POSTS))
    )
    with scratch_scope(spark):
        return publish(find_structural_communities(graph, threshold), target)


def publish_communities(
    spark: SparkSession, posts: str, target: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Publish one row per community in the post store's follower graph, with its member list."""
    graph = LinkGraph(
        build_follower_edges(read_table(spark, posts, schemas.STORED_POSTS))
    )
    with scratch_scope(spark):
        return publish(
            collect_member_lists(find_structural_communities(graph, threshold)), target
        )


def publish_community_topics(
    spark: SparkSession,
    posts: str,
    profiles: str,
    stop_words: DataFrame,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
    rules: TextRules = COMMUNITY_TEXT_RULES,
    settings: LdaSettings = LdaSettings(),
    as_rows: bool = False,
) -> DataFrame:
    """Detect communities, fit a topic model to each one's statuses, and publish members and topic terms.

    By default, writes one row per community with its member list. ``as_rows`` scales to communities of any size:
    it writes one row per member to ``<target>/members`` and one per term to ``<target>/terms``, and returns the terms.
    """
    graph = LinkGraph(
        build_follower_edges(read_table(spark, posts, schemas.STORED_POSTS))
    )
    statuses = read_table(spark, profiles, schemas.PROFILES)
    with scratch_scope(spark):
        _log.info(
            "follower graph: %s", compute_graph_stats(graph.users).first().asDict()
        )
        members = find_structural_communities(graph, threshold)
        if as_rows:
            terms = community_text.fit_community_topic_terms(
                members, statuses, stop_words, rules, settings
            )
            published_terms = publish(terms, f"{target}/terms")
            publish(members, f"{target}/members")
            return published_terms
        return publish(
            community_text.fit_community_topics(
                members, statuses, stop_words, rules, settings
            ),
            target,
        )
