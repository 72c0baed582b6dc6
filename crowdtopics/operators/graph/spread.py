"""Hashtag propagation from authors to their followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.links import join_on_endpoints
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import IterationState, stage, stage_result


def trace_hashtag_spread(raw_posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each user's first use of each hashtag, with the ``source_user`` they may have adopted it from.

    The source is the followed author who most recently adopted the tag before them; ties go to the smaller id.
    Following the source chain for ``depth`` hops leads to the ``root_user``, who has no source.
    """

    def compute_spread() -> DataFrame:
        first_uses = stage(_get_first_uses(raw_posts), "first-uses")
        chains = _resolve_roots(_find_source_users(first_uses, edges))
        return first_uses.join(chains, ["hashtag", "userid"], "left").select(
            *first_uses.columns,
            "source_user",
            F.coalesce("root_user", "userid").alias("root_user"),
            F.zeroifnull("depth").alias("depth"),
        )

    return stage_result(raw_posts.sparkSession, "spread", compute_spread)


def _get_first_uses(raw_posts: DataFrame) -> DataFrame:
    tags = raw_posts.select(
        F.explode("hashtag_entities.text").alias("tag"), "userid", "created_at"
    ).where("tag != ''")
    return tags.groupBy(F.lower("tag").alias("hashtag"), "userid").agg(
        F.min("created_at").alias("first_used")
    )


def _find_source_users(first_uses: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the source user for each first use of a hashtag.

    Each edge is joined on the endpoint with fewer tags first, so a bot's tags do not fan out across its followers.
    """
    follows = stage(
        edges.select("src", "dst").distinct().toDF("user_a", "user_b"), "follows"
    )
    with_tag_counts = join_on_endpoints(
        follows, stage(first_uses.groupBy("userid").count(), "tag-counts"), "count"
    )
    join_follower_first = F.col("count_a") <= F.col("count_b")
    endpoints = F.when(join_follower_first, F.array("user_a", "user_b")).otherwise(
        F.array("user_b", "user_a")
    )
    follows = with_tag_counts.select(
        "user_a", "user_b", endpoints[0].alias("near"), endpoints[1].alias("far")
    )

    candidates = stage(
        lookup(
            stage(follows, "follows"),
            first_uses.toDF("hashtag", "near", "near_used"),
            ["near"],
        ),
        "tried",
    )
    shared_tags = lookup(
        candidates, first_uses.toDF("hashtag", "far", "far_used"), ["hashtag", "far"]
    )
    author_first_used = F.when(
        F.col("near") == F.col("user_a"), F.col("far_used")
    ).otherwise(F.col("near_used"))
    return (
        shared_tags.where(author_first_used < F.greatest("near_used", "far_used"))
        .groupBy("hashtag", F.col("user_a").alias("userid"))
        .agg(
            F.min_by(
                "user_b", F.struct(-F.unix_micros(author_first_used), "user_b")
            ).alias("source_user")
        )
    )


def _resolve_roots(sources: DataFrame) -> DataFrame:
    """Resolve each chain's root and depth by pointer jumping, in log n iterations for a chain of n users."""
    chains = sources.withColumns(
        {"root_user": F.col("source_user"), "depth": F.lit(1), "ended": F.lit(False)}
    )
    state = IterationState("chains")
    while True:
        chains, metrics = state.advance(chains, n_open=F.count_if(~F.col("ended")))
        if not metrics["n_open"]:
            return chains
        ancestors = chains.select(
            "hashtag",
            F.col("userid").alias("root_user"),
            F.struct("*").alias("further"),
        )
        extended_chains = lookup(
            chains.where("NOT ended"), ancestors, ["hashtag", "root_user"], "left"
        ).withColumns(
            {
                "root_user": F.coalesce("further.root_user", "root_user"),
                "depth": F.col("depth") + F.zeroifnull("further.depth"),
                "ended": F.coalesce("further.ended", F.lit(True)),
            }
        )
        chains = chains.where("ended").unionByName(extended_chains.drop("further"))
