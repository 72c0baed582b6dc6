"""Link-based community metrics. ``members`` has one ``(userid, community)`` row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.edges import explode_link_endpoints
from crowdtopics.operators.graph.links import LinkGraph, join_on_endpoints
from crowdtopics.operators.skew import get_latest_per_key, lookup, get_top_k_per_group


def compute_community_quality(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Compute each community's density, boundary share (boundary links / volume) and modularity."""
    endpoints = F.stack(
        F.lit(2), "community_a", "community_b", "community_b", "community_a"
    )
    is_internal = F.col("community").eqNullSafe(F.col("other"))
    link_counts = (
        join_on_endpoints(graph.links, members, "community", how="left", hot=graph.hubs)
        .select(endpoints.alias("community", "other"))
        .groupBy("community")
        .agg(F.count("*").alias("volume"), F.count_if(~is_internal).alias("n_boundary"))
        .withColumn("n_inside", F.expr("(volume - n_boundary) div 2"))
    )
    sizes = members.groupBy("community").agg(F.count("*").alias("n_members"))
    n_links = graph.links.count()
    n_members = F.col("n_members")
    n_inside = F.col("n_inside")
    volume = F.col("volume")
    return sizes.join(link_counts, "community").select(
        "community",
        "n_members",
        "n_inside",
        "n_boundary",
        F.try_divide(2.0 * n_inside, n_members * (n_members - 1.0)).alias("density"),
        (F.col("n_boundary") / volume).alias("boundary_share"),
        (n_inside / n_links - F.pow(volume / (2 * n_links), 2)).alias("modularity"),
    )


def find_hubs_and_outliers(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Classify each unassigned user as a ``hub`` if adjacent to two or more communities, else an ``outlier``."""
    endpoints = explode_link_endpoints(graph.links)
    unassigned = lookup(endpoints, members, ["userid"], "left_anti", hot=graph.hubs)
    neighbours = members.select(F.col("userid").alias("neighbour"), "community")
    return (
        lookup(
            unassigned,
            neighbours,
            ["neighbour"],
            "left",
            origin=endpoints,
            hot=graph.hubs,
        )
        .groupBy("userid")
        .agg(
            F.count("*").alias("degree"),
            F.count_distinct("community").alias("n_communities"),
        )
        .withColumn(
            "kind", F.when(F.col("n_communities") >= 2, "hub").otherwise("outlier")
        )
    )


def count_inter_community_follows(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Count follows and distinct followers for each ordered pair of different communities."""
    return (
        _get_member_follows(graph, members)
        .where(F.col("src_community") != F.col("dst_community"))
        .groupBy("src_community", "dst_community")
        .agg(
            F.count("*").alias("n_follows"),
            F.count_distinct("src").alias("n_followers"),
        )
    )


def get_community_leaders(
    graph: LinkGraph, members: DataFrame, posts: DataFrame, k: int = 3
) -> DataFrame:
    """Return each community's top ``k`` members by intra-community followers, with their latest screen name."""
    follower_counts = (
        _get_member_follows(graph, members)
        .where(F.col("src_community") == F.col("dst_community"))
        .groupBy(
            F.col("dst_community").alias("community"), F.col("dst").alias("userid")
        )
        .agg(F.count("*").alias("n_inside_followers"))
    )
    leaders = get_top_k_per_group(
        follower_counts,
        ["community"],
        [F.desc("n_inside_followers"), F.asc("userid")],
        k,
    )
    screen_names = get_latest_per_key(
        posts.select("userid", "doc_id", "screen_name"), ["userid"], ["doc_id"]
    )
    return leaders.join(screen_names, "userid", "left").select(
        "community", "rank", "userid", "screen_name", "n_inside_followers"
    )


def _get_member_follows(graph: LinkGraph, members: DataFrame) -> DataFrame:
    labelled = follows = graph.follows()
    for endpoint in ("src", "dst"):
        communities = members.select("userid", "community").toDF(
            endpoint, f"{endpoint}_community"
        )
        labelled = lookup(
            labelled, communities, [endpoint], origin=follows, hot=graph.hubs
        )
    return labelled
