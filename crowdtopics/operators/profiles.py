"""Finding users without profiles, classifying user service responses and merging them into the profile store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import pack, unpack_ids
from crowdtopics.operators.skew import get_latest_per_key
from crowdtopics.sources.schemas import PROFILES

LOOKUP_OUTCOMES = ("known", "no_answer", "failed", "protected", "no_status", "stored")
MERGE_OUTCOMES = ("inserted", "updated", "deleted", "kept")


def extract_profile_fields(text_col: str) -> list[Column]:
    """Extract a profile's ``status`` and ``hashtags`` from a post. Only the status is lowercased."""
    return [
        F.lower(text_col).alias("status"),
        pack(F.col("hashtag_entities.text")).alias("hashtags"),
    ]


def get_users_in_posts(posts: DataFrame) -> DataFrame:
    """Return the distinct authors and followers in the post store, with their appearance counts."""
    user_ids = F.concat(
        F.array("userid"), F.coalesce(unpack_ids("followers"), F.array())
    )
    return (
        posts.select(F.posexplode(user_ids).alias("position", "userid"))
        .groupBy("userid")
        .agg(
            F.bool_or(F.col("position") == 0).alias("is_author"),
            F.count("*").alias("n_appearances"),
        )
    )


def get_known_users(profiles: DataFrame) -> DataFrame:
    """Return the ids of users with a profile, deduplicated to avoid hot join keys."""
    return profiles.select("userid").distinct()


def build_lookup_queue(posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the authors and followers who have no profile yet."""
    return get_users_in_posts(posts).join(
        get_known_users(profiles), "userid", "left_anti"
    )


def get_latest_lookups(user_lookups: DataFrame) -> DataFrame:
    """Return each user's latest lookup response, with status and hashtags in the profile format."""
    latest = get_latest_per_key(user_lookups, ["userid"], ["fetched_at", "lookup_id"])
    return latest.select(
        "userid",
        "lookup_id",
        "error_code",
        "is_protected",
        *extract_profile_fields("status"),
    )


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's most recently stored profile."""
    return get_latest_per_key(profiles, ["userid"], ["profile_id"])


def classify_lookup_outcomes(
    posts: DataFrame, user_lookups: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Label each user in the post store with one of ``LOOKUP_OUTCOMES``; ``stored`` rows are new profiles."""
    outcome = (
        F.when(F.col("is_known"), "known")
        .when(F.col("lookup_id").isNull(), "no_answer")
        .when(F.col("error_code").isNotNull(), "failed")
        .when(~F.col("is_protected").eqNullSafe(False), "protected")
        .when(F.col("status").isNull(), "no_status")
        .otherwise("stored")
    )
    return (
        get_users_in_posts(posts)
        .join(
            get_known_users(profiles).withColumn("is_known", F.lit(True)),
            "userid",
            "left",
        )
        .join(get_latest_lookups(user_lookups), "userid", "left")
        .select("userid", "is_author", outcome.alias("outcome"), "status", "hashtags")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count users and authors per lookup outcome, including zero counts for outcomes that do not occur."""

    def build_count_struct(outcome: str) -> Column:
        has_outcome = F.col("outcome") == outcome
        return F.struct(
            F.lit(outcome).alias("outcome"),
            F.count_if(has_outcome).alias("n_users"),
            F.count_if(has_outcome & F.col("is_author")).alias("n_authors"),
        )

    return outcomes.agg(
        F.array(*map(build_count_struct, LOOKUP_OUTCOMES)).alias("rows")
    ).select(F.inline("rows"))


def merge_lookups(profiles: DataFrame, user_lookups: DataFrame) -> DataFrame:
    """Upsert each user's latest successful lookup, returning one profile per user with one of ``MERGE_OUTCOMES``.

    Users who became protected stay in the result, marked ``deleted``. Inserted rows have no ``profile_id`` yet.
    """
    successful_lookups = get_latest_lookups(
        user_lookups.where(F.col("error_code").isNull())
    )
    joined = (
        get_latest_profiles(profiles)
        .alias("old")
        .join(successful_lookups.alias("new"), "userid", "full")
    )
    has_profile = F.col("profile_id").isNotNull()
    has_valid_lookup = (
        F.col("is_protected").eqNullSafe(False) & F.col("new.status").isNotNull()
    )
    outcome = (
        F.when(~has_profile, "inserted")
        .when(F.col("is_protected"), "deleted")
        .when(has_valid_lookup, "updated")
        .otherwise("kept")
    )
    merged_cols = [
        F.when(has_valid_lookup, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in ("status", "hashtags")
    ]
    return joined.where(has_profile | has_valid_lookup).select(
        "profile_id", "userid", *merged_cols, outcome.alias("outcome")
    )


def to_documents(profiles: DataFrame) -> DataFrame:
    """Serialize each profile as one line of JSON in the ``document`` column."""
    return profiles.select(F.to_json(F.struct(*PROFILES.names)).alias("document"))


def from_documents(documents: DataFrame) -> DataFrame:
    """Parse profiles from JSON lines, keeping the ``document`` column. A malformed line fails the job."""
    profile = F.from_json("document", PROFILES, {"mode": "FAILFAST"})
    return documents.select(profile.alias("profile"), "document").select(
        "profile.*", "document"
    )
