"""Queries on the follower graph, its links and its users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.jobs.communities import publish_edges
from crowdtopics.operators.graph import (
    audiences,
    clustering,
    components,
    edges,
    influence,
    similarity,
)
from crowdtopics.plans import inputs
from crowdtopics.sources.readers import dataset_path
from crowdtopics.sources.scratch import scratch_path


def follower_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored follower lists as a table of directed edges from follower to author."""
    return publish_edges(
        spark, dataset_path(data_dir, "stored_posts"), scratch_path(spark, "edges")
    )


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follower graph's total edges, distinct edges, undirected links and vertices."""
    return edges.compute_graph_stats(_load_degrees(spark, data_dir))


def approx_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the follower graph in a single scan."""
    return edges.approx_graph_stats(inputs.load_stored_edges(spark, data_dir))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's in-degree, out-degree, mutual follow count and closed neighbourhood size."""
    return _load_degrees(spark, data_dir).select(
        "userid",
        "in_degree",
        "out_degree",
        (F.col("in_degree") + F.col("out_degree") - F.col("degree")).alias("n_mutual"),
        (F.col("degree") + 1).alias("neighbourhood_size"),
    )


def closed_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the closed neighbourhoods used for similarity: each user plus their neighbours in either direction."""
    return clustering.build_closed_neighbourhoods(
        inputs.load_follower_graph(spark, data_dir)
    )


def structural_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every link by how much the neighbourhoods of its two users overlap."""
    return similarity.score_links(inputs.load_follower_graph(spark, data_dir))


def strong_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links with a similarity of at least 0.5, which are used to form communities."""
    links = similarity.score_links(
        inputs.load_follower_graph(spark, data_dir), similarity.DEFAULT_THRESHOLD
    )
    return links.select("user_a", "user_b", "similarity")


def approx_structural_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every link's similarity from fixed-size samples of the two neighbourhoods."""
    return similarity.estimate_similarity(inputs.load_follower_graph(spark, data_dir))


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of link similarity and user degree, to help choose a threshold and detect hubs."""
    return similarity.approx_quantiles(inputs.load_follower_graph(spark, data_dir))


def user_clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return similarity.compute_clustering_coefficients(
        inputs.load_follower_graph(spark, data_dir)
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of the unfiltered follower graph."""
    links = (
        inputs.load_stored_edges(spark, data_dir)
        .select("src", "dst")
        .toDF("user_a", "user_b")
    )
    return clustering.with_community_sizes(
        components.connected_components(links), "component"
    )


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by PageRank, which gives more weight to influential followers."""
    return influence.pagerank(inputs.load_follower_graph(spark, data_dir))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of authors whose follower sets have high Jaccard similarity."""
    return audiences.find_similar_audiences(inputs.load_stored_edges(spark, data_dir))


def _load_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return edges.compute_degrees(
        edges.build_undirected_links(inputs.load_stored_edges(spark, data_dir))
    )
