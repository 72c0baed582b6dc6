"""PageRank influence scores for the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.skew import lookup, repeated_join
from crowdtopics.sources.scratch import IterationState, stage, stage_result


def pagerank(
    graph: LinkGraph, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(userid, score)`` after exactly ``n_iterations``, starting from uniform scores that sum to 1.

    Each iteration propagates a ``damping`` fraction of each score along outgoing edges. The rest, including
    the scores of dangling nodes (users who follow nobody), is redistributed uniformly, so each score is a
    uniform base score plus an inflow. Inflows per unit of base score are aggregated only once. Iterations
    then read only edges from users who have followers themselves, a small fraction of a crawled network.
    """
    n_users = max(graph.users.count(), 1)
    return stage_result(
        graph.users.sparkSession,
        "scores",
        lambda: _run_pagerank_iterations(graph, n_users, n_iterations, damping),
    )


def _run_pagerank_iterations(
    graph: LinkGraph, n_users: int, n_iterations: int, damping: float
) -> DataFrame:
    followers = graph.users.where(F.col("out_degree") > 0).select(
        F.col("userid").alias("src"),
        "out_degree",
        (F.col("in_degree") > 0).alias("has_inflow"),
    )
    follows = stage(
        lookup(graph.follows(), followers, ["src"], hot=graph.hubs), "follows"
    )
    edge_weight = damping / F.col("out_degree")
    unit_inflows = stage(
        _sum_scores_per_user(follows.select("dst", edge_weight)), "inflows"
    )

    base_score = 1 / n_users
    inflows = unit_inflows.limit(0)
    state = IterationState("inflows")
    with repeated_join(
        follows.where("has_inflow").drop("has_inflow"), ["src"]
    ) as join_follows:
        for _ in range(n_iterations):
            next_inflows = _sum_scores_per_user(
                unit_inflows.select("userid", base_score * F.col("score")),
                join_follows(inflows.toDF("src", "score")).select(
                    "dst", edge_weight * F.col("score")
                ),
            )
            inflows, metrics = state.advance(
                next_inflows, total=F.zeroifnull(F.sum("score"))
            )
            base_score = (1 - metrics["total"]) / n_users
    return _sum_scores_per_user(
        graph.users.select("userid", F.lit(base_score)), inflows
    )


def _sum_scores_per_user(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union ``(userid, score)`` contributions by column position and sum them per user."""
    contributions = first.toDF("userid", "score")
    for other in others:
        contributions = contributions.union(other)
    return contributions.groupBy("userid").agg(F.sum("score").alias("score"))
