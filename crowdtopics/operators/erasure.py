"""Erase user data from the stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import extract_integer_tokens
from crowdtopics.operators.skew import get_latest_per_key, lookup
from crowdtopics.sources.scratch import stage

_ID_LIST_COLUMNS = ("followers", "mentionids")


def get_protected_users(user_lookups: DataFrame) -> DataFrame:
    """Return the users marked as protected in their latest successful lookup."""
    successful = user_lookups.where("error_code IS NULL").select(
        "userid", "fetched_at", "lookup_id", "is_protected"
    )
    return (
        get_latest_per_key(successful, ["userid"], ["fetched_at", "lookup_id"])
        .where("is_protected")
        .select("userid")
    )


def erase_from_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Drop posts by ``users`` and remove their ids from the remaining follower and mention lists.

    ``edited`` flags the modified posts. All other tokens are preserved, including malformed and empty ones.
    """
    tokens = F.array_distinct(
        extract_integer_tokens(F.concat_ws(" ", *_ID_LIST_COLUMNS))
    )
    exploded = posts.select("doc_id", F.explode(tokens).alias("piece"))
    matched = lookup(
        exploded.withColumn("userid", F.col("piece").try_cast("bigint")),
        users,
        ["userid"],
        "left_semi",
    )
    ids_to_erase = stage(
        matched.groupBy("doc_id").agg(F.collect_list("piece").alias("unwanted")),
        "unwanted-ids",
    )

    def remove_ids(column: str) -> Column:
        return F.array_join(
            F.filter(
                F.split(column, " "), lambda token: ~F.array_contains("unwanted", token)
            ),
            " ",
        )

    is_edited = F.col("unwanted").isNotNull()
    remaining = lookup(posts, users, ["userid"], "left_anti").join(
        ids_to_erase, "doc_id", "left"
    )
    cleaned = remaining.withColumns(
        {
            name: F.when(is_edited, remove_ids(name)).otherwise(F.col(name))
            for name in _ID_LIST_COLUMNS
        }
    )
    return cleaned.select(*posts.columns, is_edited.alias("edited"))
