"""Structural similarity: the overlap between the neighbourhoods of a link's two endpoints.

As in SCAN (Xu et al., KDD 2007), a neighbourhood includes the user, and a link's similarity is
``n_shared / sqrt(size_a * size_b)``. ``n_shared`` counts the two endpoints plus one user per triangle
containing the link.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.edges import explode_link_endpoints
from crowdtopics.operators.graph.links import LinkGraph, join_on_endpoints
from crowdtopics.operators.skew import lookup, get_top_k_per_group
from crowdtopics.sources.scratch import stage

DEFAULT_THRESHOLD = 0.5
# Number of consecutive links in an adjacency list whose triangle counts are shuffled as one row.
_BLOCK_LINKS = 8


def meets_threshold(threshold: float, n_shared: str = "n_shared") -> Column:
    """Return a predicate for scored links with similarity of at least ``threshold`` (up to four decimals).

    The comparison uses integer arithmetic, so a similarity exactly equal to the threshold passes.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie between 0 and 1, not {threshold}"
        )
    if threshold == 0:
        return F.lit(True)
    threshold_sq = Fraction(threshold).limit_denominator(10_000) ** 2

    def build_comparison(sql_type: str) -> str:
        lhs = f"try_multiply(CAST({n_shared} AS {sql_type}), try_multiply({n_shared}, {threshold_sq.denominator}))"
        rhs = f"try_multiply(CAST(size_a AS {sql_type}), try_multiply(size_b, {threshold_sq.numerator}))"
        return f"{lhs} >= {rhs}"

    # DECIMAL arithmetic is slow, so fall back to it only when BIGINT overflows.
    return F.expr(
        f"coalesce({build_comparison('BIGINT')}, {build_comparison('DECIMAL(38, 0)')})"
    )


def score_links(graph: LinkGraph, threshold: float = 0.0) -> DataFrame:
    """Return links that meet ``threshold``, with both neighbourhood sizes, ``n_shared`` and ``similarity``."""
    group_cols = graph.by
    # The smaller neighbourhood size is an upper bound on n_shared, which prunes most of a hub's links.
    can_meet_threshold = meets_threshold(threshold, n_shared="size_a")
    adjacency = _build_oriented_adjacency_lists(
        _orient_links_by_degree(graph).where(
            can_meet_threshold | _could_be_in_triangle()
        ),
        group_cols,
    )
    scored = _count_common_neighbours(adjacency, graph).where(
        meets_threshold(threshold)
    )
    return scored.select(
        *group_cols,
        *_order_endpoints_by_id(),
        "n_shared",
        _cosine_similarity("n_shared").alias("similarity"),
    )


def compute_clustering_coefficients(graph: LinkGraph) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    vertex = F.explode(F.array("low", "middle", "high")).alias("userid")
    adjacency = _build_oriented_adjacency_lists(
        _orient_links_by_degree(graph).where(_could_be_in_triangle()), graph.by
    )
    triangle_vertices = _enumerate_triangles(adjacency, graph).select(*graph.by, vertex)
    degree = F.col("degree")
    coefficient = F.when(
        degree > 1, 2.0 * F.col("n_triangles") / (degree * (degree - 1.0))
    ).otherwise(0.0)
    return (
        graph.users.unionByName(triangle_vertices, allowMissingColumns=True)
        .groupBy(*graph.by, "userid")
        .agg(
            F.max(degree).alias("degree"),
            F.count_if(degree.isNull()).alias("n_triangles"),
        )
        .withColumn("coefficient", coefficient)
    )


def estimate_similarity(graph: LinkGraph, sample_size: int = 160) -> DataFrame:
    """Return every link with exact neighbourhood sizes and ``approx_similarity``, at a bounded cost per link.

    Each user is represented by a bottom-k sketch of their ``sample_size`` smallest neighbour hashes. Two
    sketches are both complete up to the lower of their maximum hashes, so within that range the fraction
    of the smaller neighbourhood found in the larger is a fair estimate. The standard error in similarity is
    at most ``0.5 / sqrt(sample_size)``, and the result is exact if neither degree exceeds ``sample_size``.
    """
    user_key = [*graph.by, "userid"]
    neighbour_hashes = explode_link_endpoints(graph.links, *graph.by).select(
        *user_key, F.xxhash64("neighbour").alias("hash")
    )
    bottom_k = get_top_k_per_group(
        neighbour_hashes, user_key, [F.asc("hash")], sample_size
    )
    sketches = (
        bottom_k.groupBy(*user_key)
        .agg(F.collect_list("hash").alias("hashes"))
        .join(graph.users, user_key)
    )
    hash_cutoff = F.when(
        F.col("degree") > sample_size, F.array_max("hashes")
    ).otherwise(2**63 - 1)
    sketches = stage(
        sketches.select(*user_key, "hashes", hash_cutoff.alias("horizon")),
        "neighbour-samples",
    )

    # Join the lower-degree endpoint's sketch first, so a hub's sketch is never shuffled once per link.
    links = oriented_links = stage(_orient_links_by_degree(graph), "upward-links")
    for endpoint in ("low", "high"):
        endpoint_sketches = sketches.toDF(
            *graph.by, endpoint, f"{endpoint}_hashes", f"{endpoint}_horizon"
        )
        links = lookup(
            links,
            endpoint_sketches,
            [*graph.by, endpoint],
            origin=oriented_links,
            hot=graph.hubs,
        )
    probes = F.array_remove("low_hashes", F.xxhash64("high"))
    high_cutoff = F.col("high_horizon")
    probes_in_range = F.when(
        high_cutoff < F.col("low_horizon"),
        F.filter(probes, lambda value: value <= high_cutoff),
    ).otherwise(probes)
    links = links.withColumn("probes", probes_in_range)
    containment = F.try_divide(
        F.size(F.array_intersect("high_hashes", "probes")), F.size("probes")
    )
    n_shared = 2 + (F.col("size_a") - 2) * F.coalesce(containment, F.lit(0.0))
    estimate = F.least(_cosine_similarity(n_shared), F.lit(1.0))
    return links.select(
        *graph.by, *_order_endpoints_by_id(), estimate.alias("approx_similarity")
    )


def approx_quantiles(
    graph: LinkGraph, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of link ``similarity`` and user ``degree``, each within 0.01% of the true rank."""

    def compute_quantiles(df: DataFrame, measure: str) -> DataFrame:
        values = F.percentile_approx(
            F.col(measure).cast("double"),
            [percentile / 100 for percentile in percentiles],
        )
        percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "values")
        return df.agg(values.alias("values")).select(
            F.lit(measure).alias("measure"),
            F.explode(percentile_map).alias("percent_point", "approx_value"),
        )

    return compute_quantiles(score_links(graph), "similarity").unionByName(
        compute_quantiles(graph.users, "degree")
    )


def _orient_links_by_degree(graph: LinkGraph) -> DataFrame:
    """Orient each link from its lower-degree endpoint (``low``, ``size_a``) to the other (``high``)."""
    links = join_on_endpoints(
        graph.links, graph.users, "degree", graph.by, hot=graph.hubs
    )
    a_is_low = F.col("degree_a") <= F.col("degree_b")
    return links.select(
        *graph.by,
        F.when(a_is_low, F.col("user_a")).otherwise(F.col("user_b")).alias("low"),
        F.when(a_is_low, F.col("user_b")).otherwise(F.col("user_a")).alias("high"),
        (F.least("degree_a", "degree_b") + 1).alias("size_a"),
        (F.greatest("degree_a", "degree_b") + 1).alias("size_b"),
    )


def _could_be_in_triangle() -> Column:
    """Return a predicate that excludes oriented links from degree-1 users, such as most followers of a hub."""
    return F.col("size_a") > 2


def _build_oriented_adjacency_lists(
    links: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Collect each user's higher-ranked neighbours into ``above``, ranked and sorted by (degree, id).

    A user with ``d`` such neighbours implies at least ``d * d / 2`` links, so list length is bounded by
    ``sqrt(2 * links)``. A hub's list is nearly empty regardless of its follower count.
    """
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("size_b", "high"))).alias(
        "ranked"
    )
    # Lists are bounded and partial aggregation does not shrink them, so shuffling raw rows is cheaper.
    adjacency = (
        links.repartition(*group_cols, "low")
        .groupBy(*group_cols, "low", F.col("size_a").alias("size"))
        .agg(sorted_neighbours)
    )
    neighbour_cols = [
        F.col("ranked.high").alias("above"),
        F.col("ranked.size_b").alias("sizes_above"),
    ]
    return stage(
        adjacency.select(*group_cols, "low", "size", *neighbour_cols), "upward-lists"
    )


def _count_common_neighbours(adjacency: DataFrame, graph: LinkGraph) -> DataFrame:
    """Count common neighbours per link in ``adjacency``, returning ``(low, size_a, high, size_b, n_shared)``.

    Triangles far outnumber links, and one link's triangles are spread across many tasks. Counts are therefore keyed
    by position within adjacency list blocks, where each takes a few bytes, rather than by the link's two ids.
    """
    group_cols = graph.by
    block_key = [*graph.by, "low", "start"]
    triangle_sides = F.stack(
        F.lit(3),
        "low",
        "middle_at_low",
        "low",
        "high_at_low",
        "middle",
        "high_at_middle",
    )
    offset = F.col("position") % _BLOCK_LINKS
    count_cols = [f"n{i}" for i in range(_BLOCK_LINKS)]
    triangle_counts = (
        _enumerate_triangles(adjacency, graph)
        .select(*group_cols, triangle_sides.alias("low", "position"))
        .withColumn("start", F.col("position") - offset)
        .groupBy(*block_key)
        .agg(
            *(F.count_if(offset == i).alias(name) for i, name in enumerate(count_cols))
        )
    )
    block_starts = F.sequence(F.lit(0), F.size("above") - 1, F.lit(_BLOCK_LINKS))
    block_slices = {
        name: F.slice(name, F.col("start") + 1, _BLOCK_LINKS)
        for name in ("above", "sizes_above")
    }
    blocks = adjacency.withColumn("start", F.explode(block_starts)).withColumns(
        block_slices
    )
    n_shared = F.slice(
        F.array(*(F.zeroifnull(name) + 2 for name in count_cols)), 1, F.size("above")
    )
    links = F.inline(F.arrays_zip(*block_slices, n_shared)).alias(
        "high", "size_b", "n_shared"
    )
    return blocks.join(triangle_counts, block_key, "left").select(
        *group_cols, "low", F.col("size").alias("size_a"), links
    )


def _enumerate_triangles(adjacency: DataFrame, graph: LinkGraph) -> DataFrame:
    """Return each triangle once as ``(low, middle, high)``, using one list intersection per link.

    ``middle_at_low``, ``high_at_low`` and ``high_at_middle`` are the positions of its sides in the adjacency lists.
    """
    group_cols = graph.by
    probes = (
        adjacency.select(
            *group_cols,
            "low",
            "above",
            F.posexplode("above").alias("position", "middle"),
        )
        .where(F.col("position") + 1 < F.size("above"))
        .withColumn("rest", F.slice("above", F.col("position") + 2, F.size("above")))
        .drop("above")
    )
    middle_adjacency = adjacency.select(
        *group_cols, F.col("low").alias("middle"), "above"
    )
    joined = lookup(probes, middle_adjacency, [*group_cols, "middle"], hot=graph.hubs)
    high = F.col("high")
    return joined.withColumn(
        "high", F.explode(F.array_intersect("rest", "above"))
    ).select(
        *group_cols,
        "low",
        "middle",
        "high",
        F.col("position").alias("middle_at_low"),
        (F.col("position") + F.array_position("rest", high))
        .cast("int")
        .alias("high_at_low"),
        (F.array_position("above", high) - 1).cast("int").alias("high_at_middle"),
    )


def _order_endpoints_by_id() -> list[Column]:
    is_id_ordered = F.col("low") < F.col("high")
    return [
        F.least("low", "high").alias("user_a"),
        F.greatest("low", "high").alias("user_b"),
        F.when(is_id_ordered, F.col("size_a"))
        .otherwise(F.col("size_b"))
        .alias("size_a"),
        F.when(is_id_ordered, F.col("size_b"))
        .otherwise(F.col("size_a"))
        .alias("size_b"),
    ]


def _cosine_similarity(n_shared: Column | str) -> Column:
    return F.try_divide(
        n_shared, F.sqrt(F.col("size_a").cast("double") * F.col("size_b"))
    )
