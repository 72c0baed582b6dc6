"""Queries that audit, convert and enrich the post store and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.jobs import enrichment, loading
from crowdtopics.operators import followers, profiles
from crowdtopics.operators.posts import clean_posts
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.scratch import scratch_path
from crowdtopics.sources.stores import initialize_store
from crowdtopics.sources.tables import Table


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both stores that are incomplete, malformed or unusable by downstream jobs."""
    return enrichment.audit_stores(
        spark,
        dataset_path(data_dir, "stored_posts"),
        dataset_path(data_dir, "profiles"),
    )


def stored_posts_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the post store's space-delimited strings into typed arrays and count the invalid ids."""
    typed_posts = loading.convert_posts(
        spark,
        dataset_path(data_dir, "stored_posts"),
        scratch_path(spark, "typed-posts"),
    )
    return typed_posts.select(
        "doc_id", "userid", "hashtags", "mentionids", "followers", "n_junk"
    )


def cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts, excluding those with no followers or no hashtags."""
    return clean_posts(load(spark, data_dir, "stored_posts"))


def current_follower_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of followers that enrichment uses for each user, with its fetch id and timestamp."""
    return followers.get_latest_follower_lists(load(spark, data_dir, "follower_lists"))


def pending_follower_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct authors whose follower lists still need to be requested."""
    return followers.get_pending_requests(cleaned_posts(spark, data_dir))


def enrich_posts_with_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a copy of the post store and backfill missing follower lists with one page of followers."""
    store_path = scratch_path(spark, "posts")
    enrichment.enrich_posts(
        spark,
        store_path,
        dataset_path(data_dir, "follower_lists"),
        initial=dataset_path(data_dir, "stored_posts"),
    )
    return Table(spark, store_path, schemas.STORED_POSTS).read()


def follower_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the followers each user gained and lost between their first and latest fetch."""
    return followers.compute_follower_changes(load(spark, data_dir, "follower_lists"))


def post_store_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct authors and followers in the post store, with or without a profile."""
    return profiles.get_users_in_posts(load(spark, data_dir, "stored_posts"))


def profile_lookup_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the authors and followers without a profile, to be looked up in the user service."""
    return profiles.build_lookup_queue(
        load(spark, data_dir, "stored_posts"), load(spark, data_dir, "profiles")
    )


def profile_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users processed by the profile job by outcome: known, stored or the reason for skipping."""
    tables = (
        load(spark, data_dir, name)
        for name in ("stored_posts", "user_lookups", "profiles")
    )
    return profiles.count_outcomes(profiles.classify_lookup_outcomes(*tables))


def collect_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing author and follower profiles to a copy of the profile store."""
    store_path = scratch_path(spark, "profiles")
    posts_path, lookups_path, initial_path = (
        dataset_path(data_dir, name)
        for name in ("stored_posts", "user_lookups", "profiles")
    )
    enrichment.collect_profiles(
        spark, posts_path, store_path, lookups_path, initial_path
    )
    table = Table(spark, store_path, schemas.PROFILES)
    existing_df, new_df = (
        table.read_parts([part]).drop("profile_id") for part in table.current_parts()
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lookups into a copy of the profile store, keeping one current row per public user."""
    store_path = scratch_path(spark, "profiles")
    enrichment.refresh_profiles(
        spark,
        store_path,
        dataset_path(data_dir, "user_lookups"),
        initial=dataset_path(data_dir, "profiles"),
    )
    return Table(
        spark,
        store_path,
        "userid bigint, status string, hashtags string, outcome string",
    ).read()


def purge_protected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete users who are now protected from copies of both stores and return the remaining rows."""
    post_store, profile_store = (
        initialize_store(
            Table(spark, scratch_path(spark, name), schemas.DATASET_SCHEMAS[name]),
            dataset_path(data_dir, name),
        )
        for name in ("stored_posts", "profiles")
    )
    enrichment.purge_protected(
        spark,
        post_store.path,
        profile_store.path,
        dataset_path(data_dir, "user_lookups"),
    )

    def read_remaining_rows(
        store_name: str, store: Table, id_col: str, *extra_cols: str
    ) -> DataFrame:
        remaining_df = Table(spark, store.path, store.schema).read()
        return remaining_df.select(
            F.lit(store_name).alias("store"),
            F.col(id_col).alias("row_id"),
            "userid",
            *extra_cols,
        )

    posts = read_remaining_rows(
        "posts", post_store, "doc_id", "followers", "mentionids"
    )
    return posts.unionByName(
        read_remaining_rows("profiles", profile_store, "profile_id"),
        allowMissingColumns=True,
    )


def export_profiles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profile store as JSON Lines and read the export back."""
    return loading.export_profiles(
        spark, dataset_path(data_dir, "profiles"), scratch_path(spark, "export")
    )
