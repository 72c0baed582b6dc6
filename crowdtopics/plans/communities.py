"""Queries for community detection, community metrics and clustering comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.jobs.communities import publish_communities
from crowdtopics.operators import community_text
from crowdtopics.operators.followers import attach_followers, get_latest_follower_lists
from crowdtopics.operators.graph import clustering, compare, describe, edges
from crowdtopics.operators.graph.similarity import DEFAULT_THRESHOLD
from crowdtopics.operators.posts import clean_posts
from crowdtopics.plans import inputs
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.scratch import scratch_path


def structural_communities(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Assign every user in the follower graph to a community by structural clustering, including singletons."""
    graph = inputs.load_follower_graph(spark, data_dir)
    return clustering.label_all_users(
        graph, clustering.find_structural_communities(graph, threshold)
    )


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every community of more than one user with its member list."""
    return publish_communities(
        spark,
        dataset_path(data_dir, "stored_posts"),
        scratch_path(spark, "communities"),
    )


def core_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster around well-connected core users, so that sparse chains of links do not merge communities."""
    return clustering.find_core_communities(inputs.load_follower_graph(spark, data_dir))


def label_propagation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by label propagation, which needs no similarity threshold."""
    return clustering.with_community_sizes(
        clustering.propagate_labels(inputs.load_follower_graph(spark, data_dir))
    )


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the clustering at six similarity thresholds to help tune the threshold."""
    return clustering.sweep_thresholds(inputs.load_follower_graph(spark, data_dir))


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density and separation metrics for each community."""
    graph = inputs.load_follower_graph(spark, data_dir)
    return describe.compute_community_quality(
        graph, clustering.find_structural_communities(graph)
    )


def hubs_and_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify users without a community as hubs, which bridge communities, or outliers."""
    graph = inputs.load_follower_graph(spark, data_dir)
    return describe.find_hubs_and_outliers(
        graph, clustering.find_structural_communities(graph)
    )


def community_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the follower graph into directed follow counts between communities."""
    graph = inputs.load_follower_graph(spark, data_dir)
    return describe.count_inter_community_follows(
        graph, clustering.find_structural_communities(graph)
    )


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top three members by follower count within that community."""
    graph = inputs.load_follower_graph(spark, data_dir)
    posts = load(spark, data_dir, "stored_posts")
    return describe.get_community_leaders(
        graph, clustering.find_structural_communities(graph), posts
    )


def community_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each community's topic modelling corpus from its members' statuses."""
    return community_text.build_community_corpus(
        inputs.members(spark, data_dir), load(spark, data_dir, "profiles")
    )


def community_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top five hashtags by the number of members using them."""
    return community_text.get_top_hashtags(
        inputs.members(spark, data_dir), load(spark, data_dir, "profiles")
    )


def community_profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's document counts and the fraction of its members with a profile."""
    return community_text.compute_profile_coverage(
        inputs.members(spark, data_dir), load(spark, data_dir, "profiles")
    )


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the mention graph and join each member to their follower community."""
    posts = load(spark, data_dir, "stored_posts")
    memberships = compare.compare_memberships(
        edges.build_mention_edges(posts), edges.build_follower_edges(posts)
    )
    members = memberships.toDF(
        "userid", "mention_community", "follower_community"
    ).dropna(subset="mention_community")
    with_sizes = clustering.with_community_sizes(members, "mention_community")
    return with_sizes.select(
        "userid", "mention_community", "n_members", "follower_community"
    )


def community_changes_after_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by old and new community after cleaning the posts and enriching them with follower lists."""
    posts = load(spark, data_dir, "stored_posts")
    enriched = attach_followers(
        clean_posts(posts),
        get_latest_follower_lists(load(spark, data_dir, "follower_lists")),
    )
    return (
        compare.compare_memberships(
            edges.build_follower_edges(posts), edges.build_follower_edges(enriched)
        )
        .toDF("userid", "old_community", "new_community")
        .groupBy("old_community", "new_community")
        .agg(F.count("*").alias("n_users"))
    )


def community_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track communities across daily snapshots of the follower lists, linking each to its predecessor."""
    return compare.build_community_history(load(spark, data_dir, "follower_lists"))
