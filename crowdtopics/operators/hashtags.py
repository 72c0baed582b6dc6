"""Hashtag co-occurrence and follower reach, computed from the post store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import tag_set
from crowdtopics.operators.graph.edges import SKETCH_BITS, build_follower_edges
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage


def compute_cooccurrence(posts: DataFrame) -> DataFrame:
    """Compute the post count, author count and Jaccard index over posts for each co-occurring tag pair.

    Pairs are generated within each post's tag list, which avoids a self-join. Posts are pre-aggregated
    by author and tag set, so a bot's repeated posts are exploded only once.
    """
    tag_lists = stage(
        posts.groupBy("userid", F.sort_array(tag_set("hashtags")).alias("tags")).agg(
            F.count("*").alias("n")
        ),
        "tag-lists",
    )
    tags = tag_lists.select("*", F.posexplode("tags").alias("position", "tag_a"))
    remaining_tags = F.slice("tags", F.col("position") + 2, F.size("tags"))
    pairs = pair_counts = stage(
        tags.withColumn("tag_b", F.explode(remaining_tags))
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("n").alias("n_posts"), F.count_distinct("userid").alias("n_authors")
        ),
        "tag-pairs",
    )
    tag_counts = tags.groupBy("tag_a").agg(F.sum("n"))
    for suffix in "ab":
        pairs = lookup(
            pairs,
            tag_counts.toDF(f"tag_{suffix}", f"n_{suffix}"),
            [f"tag_{suffix}"],
            origin=pair_counts,
        )
    jaccard = F.col("n_posts") / (F.col("n_a") + F.col("n_b") - F.col("n_posts"))
    return pairs.select(
        "tag_a", "tag_b", "n_posts", "n_authors", jaccard.alias("jaccard")
    )


def approx_reach(posts: DataFrame) -> DataFrame:
    """Return each hashtag's exact author count and the approximate number of their distinct followers.

    One HyperLogLog sketch of followers is built per author, and sketches are merged per tag, which
    avoids producing a row for every follower and tag.
    """
    follower_sketches = (
        build_follower_edges(posts)
        .groupBy(F.col("dst").alias("userid"))
        .agg(F.hll_sketch_agg("src", SKETCH_BITS).alias("audience"))
    )
    author_tags = posts.select(
        "userid", F.explode(tag_set("hashtags")).alias("hashtag")
    ).distinct()
    reach = F.coalesce(
        F.hll_sketch_estimate(F.hll_union_agg("audience", True)), F.lit(0)
    )
    return (
        lookup(author_tags, follower_sketches, ["userid"], "left")
        .groupBy("hashtag")
        .agg(F.count("*").alias("n_authors"), reach.alias("approx_reach"))
    )
