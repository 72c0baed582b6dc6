"""Community detection algorithms. A community is labelled with its smallest user id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.components import connected_components
from crowdtopics.operators.graph.edges import explode_link_endpoints
from crowdtopics.operators.graph.links import LinkGraph, join_on_endpoints
from crowdtopics.operators.graph.similarity import (
    DEFAULT_THRESHOLD,
    meets_threshold,
    score_links,
)
from crowdtopics.operators.skew import lookup, repeated_join
from crowdtopics.sources.scratch import stage

_ITERATIONS_PER_STAGE = 5


def find_structural_communities(
    graph: LinkGraph, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(userid, community)`` for users with a strong link (similarity of at least ``threshold``).

    Communities are the connected components of the strong links (Zhao et al., PSCAN, AINA 2013), so
    each has at least two members.
    """
    components = connected_components(score_links(graph, threshold), graph.by)
    return components.withColumnRenamed("component", "community")


def with_community_sizes(labels: DataFrame, label_col: str = "community") -> DataFrame:
    """Add ``n_members``, the number of users who have the same label."""
    sizes = labels.groupBy(label_col).agg(F.count("*").alias("n_members"))
    return lookup(labels, sizes, [label_col]).select(*labels.columns, "n_members")


def label_all_users(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Return every linked user's community and its size, treating unassigned users as singletons."""
    return graph.users.join(with_community_sizes(members), "userid", "left").select(
        "userid",
        F.coalesce("community", "userid").alias("community"),
        F.coalesce("n_members", F.lit(1)).alias("n_members"),
    )


def collect_member_lists(members: DataFrame) -> DataFrame:
    """Return one row per community with its ``members`` in ascending order.

    Row size grows with community size, so use this only for publishing. All other processing uses
    the table with one row per member.
    """
    return members.groupBy("community").agg(
        F.sort_array(F.collect_list("userid")).alias("members"),
        F.count("*").alias("n_members"),
    )


def find_core_communities(
    graph: LinkGraph, threshold: float = DEFAULT_THRESHOLD, min_links: int = 3
) -> DataFrame:
    """Cluster core users, those with at least ``min_links`` strong links, as in SCAN.

    Only core-to-core links connect a community. A ``border`` user has a strong link to a core and is
    assigned the smallest community id among those cores; all other users are ``outside``.
    """
    strong_links = stage(
        score_links(graph, threshold).select("user_a", "user_b"), "strong-links"
    )
    endpoints = explode_link_endpoints(strong_links)
    cores = stage(
        endpoints.groupBy("userid").count().where(F.col("count") >= min_links), "cores"
    )
    components = connected_components(join_on_endpoints(strong_links, cores, "count"))
    core_labels = stage(
        cores.join(components, "userid", "left").select(
            "userid", F.coalesce("component", "userid").alias("own")
        ),
        "core-labels",
    )
    neighbour_labels = (
        lookup(endpoints, core_labels.toDF("neighbour", "nearest"), ["neighbour"])
        .groupBy("userid")
        .agg(F.min("nearest").alias("nearest"))
    )
    kind = F.when(F.col("own").isNotNull(), "core").when(
        F.col("nearest").isNotNull(), "border"
    )
    return (
        graph.users.join(core_labels, "userid", "left")
        .join(neighbour_labels, "userid", "left")
        .select(
            "userid",
            kind.otherwise("outside").alias("kind"),
            F.coalesce("own", "nearest").alias("community"),
        )
    )


def build_closed_neighbourhoods(graph: LinkGraph) -> DataFrame:
    """Return ``(userid, neighbour)`` for both directions of each link, plus a self-loop per user."""
    self_loops = graph.users.select(
        *graph.by, "userid", F.col("userid").alias("neighbour")
    )
    return explode_link_endpoints(graph.links, *graph.by).unionByName(self_loops)


def propagate_labels(graph: LinkGraph, n_iterations: int = 10) -> DataFrame:
    """Run label propagation from each user's own id and return ``(userid, community)``.

    Each iteration picks the most frequent label among a user and their neighbours; ties go to the smallest.
    """
    labels = graph.users.select("userid", F.col("userid").alias("community"))
    top_label = F.min(F.struct(-F.col("count"), "community"))["community"]
    with repeated_join(
        build_closed_neighbourhoods(graph), ["neighbour"]
    ) as join_neighbours:
        for iteration in range(1, n_iterations + 1):
            label_counts = (
                join_neighbours(labels.toDF("neighbour", "community"))
                .groupBy("userid", "community")
                .count()
            )
            labels = label_counts.groupBy("userid").agg(top_label.alias("community"))
            if iteration % _ITERATIONS_PER_STAGE == 0 or iteration == n_iterations:
                labels = stage(labels, "labels")
    return labels


def sweep_thresholds(
    graph: LinkGraph, percents: Sequence[int] = (30, 40, 50, 60, 70, 80)
) -> DataFrame:
    """Compute size statistics for the structural clustering at each similarity threshold.

    Links are scored once, and all thresholds are clustered together as separate graphs.
    """
    passed = F.array_compact(
        F.array(
            *(F.when(meets_threshold(percent / 100), percent) for percent in percents)
        )
    )
    scored = score_links(graph, min(percents) / 100)
    staged_links = stage(
        scored.select("user_a", "user_b", passed.alias("passed")), "graded-links"
    )
    links = staged_links.withColumn("percent", F.explode("passed"))
    communities = (
        connected_components(links, ["percent"]).groupBy("percent", "component").count()
    )

    metrics = (
        communities.select("percent", F.col("count").alias("size"))
        .unionByName(
            links.groupBy("percent").agg(F.count("*").alias("n_links")),
            allowMissingColumns=True,
        )
        .unionByName(
            graph.users.agg(F.count("*").alias("n_users")), allowMissingColumns=True
        )
    )

    def build_summary(percent: int) -> Column:
        size, n_links = (
            F.when(F.col("percent") == percent, F.col(name))
            for name in ("size", "n_links")
        )
        return F.struct(
            F.lit(percent).alias("threshold_percent"),
            F.zeroifnull(F.sum(n_links)).alias("n_links"),
            F.count(size).alias("n_communities"),
            F.zeroifnull(F.sum(size)).alias("n_members"),
            F.zeroifnull(F.max(size)).alias("largest"),
            (F.sum("n_users") - F.zeroifnull(F.sum(size))).alias("n_alone"),
        )

    return metrics.agg(F.array(*map(build_summary, percents)).alias("rows")).select(
        F.inline("rows")
    )
