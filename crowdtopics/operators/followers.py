"""Select each user's latest follower list and attach it to their posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import pack
from crowdtopics.operators.skew import get_latest_per_key, lookup

# Number of ids per page returned by the follower service. Only one page is kept per user.
PAGE_SIZE = 5000
FETCH_ORDER = ("fetched_at", "fetch_id")


def get_first_pages(follower_lists: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the successful fetches, each truncated to its first ``page_size`` non-null ids."""
    first_page = F.slice(F.array_compact("followers"), 1, page_size)
    return follower_lists.where(F.col("followers").isNotNull()).withColumn(
        "followers", first_page
    )


def get_latest_follower_lists(
    follower_lists: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of each user's latest successful fetch."""
    return get_latest_per_key(
        get_first_pages(follower_lists, page_size), ["userid"], FETCH_ORDER
    )


def attach_followers(posts: DataFrame, follower_lists: DataFrame) -> DataFrame:
    """Backfill missing followers on stored posts from ``follower_lists``, which has one row per user.

    ``filled`` flags the backfilled posts. Posts that already have a list are not shuffled.
    """
    packed = follower_lists.select(
        "userid", pack(F.col("followers")).alias("followers")
    )
    has_list = F.col("followers").isNotNull()
    pending = lookup(
        posts.where(~has_list).drop("followers"), packed, ["userid"], "left"
    )
    complete = posts.where(has_list).withColumn("filled", F.lit(False))
    return complete.unionByName(pending.withColumn("filled", has_list))


def get_pending_requests(posts: DataFrame) -> DataFrame:
    """Return one row per author with posts missing a follower list, using the latest such post's screen name."""
    is_pending = F.col("followers").isNull()
    return (
        posts.groupBy("userid")
        .agg(
            F.max_by("screen_name", F.when(is_pending, F.col("doc_id"))).alias(
                "screen_name"
            ),
            F.count_if(is_pending).alias("n_pending"),
            F.bool_or(~is_pending).alias("has_stored_list"),
        )
        .where(F.col("n_pending") > 0)
    )


def compute_follower_changes(follower_lists: DataFrame) -> DataFrame:
    """Return the followers ``gained`` and ``lost`` between each user's first and last successful fetch."""
    sort_key = F.struct(*FETCH_ORDER)
    first_and_last = (
        follower_lists.where(F.col("followers").isNotNull())
        .groupBy("userid")
        .agg(
            F.min_by("followers", sort_key).alias("first"),
            F.max_by("followers", sort_key).alias("last"),
        )
    )
    changes = F.create_map(
        F.lit("gained"),
        F.array_except("last", "first"),
        F.lit("lost"),
        F.array_except("first", "last"),
    )
    return (
        first_and_last.select("userid", F.explode(changes).alias("change_type", "ids"))
        .select("userid", F.explode("ids").alias("follower_id"), "change_type")
        .where(F.col("follower_id") != F.col("userid"))
    )
