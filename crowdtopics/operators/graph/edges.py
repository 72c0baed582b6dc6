"""Build directed edges ``(src, dst)`` and compute graph statistics from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import extract_integer_tokens

# HyperLogLog sketches of 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def build_follower_edges(posts: DataFrame) -> DataFrame:
    """Build a follower-to-author edge per id in each stored list, keeping duplicates and dropping self-loops."""
    return _explode_user_ids(posts, "followers").select(
        F.col("listed").alias("src"),
        F.col("userid").alias("dst"),
        F.lit(1).alias("weight"),
    )


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build an edge from each stored post's author to each mentioned user, excluding self-mentions."""
    return _explode_user_ids(posts, "mentionids").toDF("src", "dst")


def build_edges_from_lists(fetches: DataFrame, *extra_cols: str) -> DataFrame:
    """Build distinct follower-to-user edges per fetched list, dropping self-loops and keeping ``extra_cols``."""
    followers = F.explode(F.array_distinct("followers")).alias("src")
    return fetches.select(followers, F.col("userid").alias("dst"), *extra_cols).where(
        F.col("src") != F.col("dst")
    )


def build_undirected_links(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate edges into one row per pair ``user_a < user_b``, with the edge count in each direction."""
    src, dst = F.col("src"), F.col("dst")
    return edges.groupBy(
        *by, F.least(src, dst).alias("user_a"), F.greatest(src, dst).alias("user_b")
    ).agg(
        F.count_if(src < dst).alias("n_a_to_b"), F.count_if(src > dst).alias("n_b_to_a")
    )


def explode_link_endpoints(links: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per link endpoint, with ``extra_cols`` followed by ``(userid, neighbour)``."""
    endpoints = F.stack(F.lit(2), "user_a", "user_b", "user_b", "user_a").alias(
        "userid", "neighbour"
    )
    return links.select(*extra_cols, endpoints)


def compute_degrees(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each vertex's degree, in-degree and out-degree, plus its incoming edge count with duplicates."""
    endpoints = F.stack(
        F.lit(2), "user_a", "n_b_to_a", "n_a_to_b", "user_b", "n_a_to_b", "n_b_to_a"
    )
    return (
        links.select(*by, endpoints.alias("userid", "n_in", "n_out"))
        .groupBy(*by, "userid")
        .agg(
            F.count("*").alias("degree"),
            F.count_if(F.col("n_in") > 0).alias("in_degree"),
            F.count_if(F.col("n_out") > 0).alias("out_degree"),
            F.sum("n_in").alias("n_edges_in"),
        )
    )


def compute_graph_stats(degrees: DataFrame) -> DataFrame:
    """Return one row with the counts of edges, distinct edges, undirected links and vertices."""
    totals = degrees.agg(
        F.sum("n_edges_in").alias("n_edges"),
        F.sum("in_degree").alias("n_distinct_edges"),
        F.expr("sum(degree) div 2").alias("n_links"),
        F.count("*").alias("n_vertices"),
    )
    return totals.fillna(0)


def approx_graph_stats(edges: DataFrame) -> DataFrame:
    """Return the exact edge count and HyperLogLog estimates of the other counts, without shuffling edges."""

    def build_sketch(column: Column | str) -> Column:
        return F.hll_sketch_agg(column, SKETCH_BITS)

    link_hash = F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst"))
    return edges.agg(
        F.count("*").alias("n_edges"),
        F.hll_sketch_estimate(build_sketch(F.xxhash64("src", "dst"))).alias(
            "approx_distinct_edges"
        ),
        F.hll_sketch_estimate(build_sketch(link_hash)).alias("approx_links"),
        F.hll_sketch_estimate(
            F.hll_union(build_sketch("src"), build_sketch("dst"))
        ).alias("approx_vertices"),
    )


def _explode_user_ids(posts: DataFrame, packed_col: str) -> DataFrame:
    return (
        posts.select(
            "userid", F.explode(extract_integer_tokens(packed_col)).alias("piece")
        )
        .select("userid", F.col("piece").try_cast("bigint").alias("listed"))
        .where(F.col("listed") != F.col("userid"))
    )
