"""Data quality checks for store rows that are incomplete, malformed or unusable by the graph and topic jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import unpack_ids
from crowdtopics.functions.text import has_body


def audit_posts(posts: DataFrame) -> DataFrame:
    """Audit the post store in a single scan and return one row per check."""
    followers = F.col("followers")
    checks = {
        "unfetched": followers.isNull(),
        "empty_followers": followers == "",
        "junk_follower": (followers != "")
        & (F.size("ids") < F.size(F.split(followers, " "))),
        "self_follow": F.array_contains("ids", F.col("userid")),
        "zero_followers": F.col("followers_count") == 0,
        "no_hashtags": F.col("hashtags") == "",
    }
    return _summarise_checks(
        _count_flagged_per_user(posts.withColumn("ids", unpack_ids(followers)), checks)
    )


def audit_profiles(profiles: DataFrame) -> DataFrame:
    """Audit the profile store in a single scan and return one row per check."""
    checks = {
        "null_status": F.col("status").isNull(),
        "no_blank_line": ~has_body("status"),
    }
    n_duplicate_rows = F.when(F.col("n_total") > 1, F.col("n_total")).otherwise(0)
    return _summarise_checks(
        _count_flagged_per_user(profiles, checks).withColumn(
            "repeated_user", n_duplicate_rows
        )
    )


def _count_flagged_per_user(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    flagged_counts = [F.count_if(check).alias(name) for name, check in checks.items()]
    return (
        df.groupBy("userid")
        .agg(F.count("*").alias("n_total"), *flagged_counts)
        .drop("userid")
    )


def _summarise_checks(user_counts: DataFrame) -> DataFrame:
    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    summaries = [
        F.struct(
            F.lit(name).alias("check_name"),
            sum_or_zero(name).alias("n_rows"),
            F.count_if(F.col(name) > 0).alias("n_users"),
            sum_or_zero("n_total").alias("n_total"),
        )
        for name in user_counts.columns
        if name != "n_total"
    ]
    return user_counts.agg(F.array(*summaries).alias("rows")).select(F.inline("rows"))
