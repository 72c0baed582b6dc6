"""Streaming jobs that upsert user profiles and queue authors who have no profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.operators.posts import DEFAULT_RULES, IngestRules, filter_posts
from crowdtopics.operators.profiles import (
    get_known_users,
    get_latest_profiles,
    extract_profile_fields,
)
from crowdtopics.operators.skew import get_latest_per_key, lookup
from crowdtopics.sources import files
from crowdtopics.sources.scratch import scratch_scope, stage
from crowdtopics.sources.streams import StreamSource
from crowdtopics.streaming.batches import checkpoint_path
from crowdtopics.streaming.changes import ChangeLog
from crowdtopics.streaming.sinks import append_batches, read_sink
from crowdtopics.streaming.state import deduplicate_by_key

_IMPORT_BATCH_ID = -1
_POST_ORDER_COLUMNS = ("created_at", "post_id", "received_at")
_LIVE_PROFILES_SCHEMA = "userid bigint, post_id bigint, status string, hashtags string, created_at timestamp, received_at timestamp"


def upsert_profiles(
    source: StreamSource, profiles: DataFrame, target: str
) -> DataFrame:
    """Upsert one profile per user from public posts, starting from each user's latest row in ``profiles``.

    The post with the latest ``created_at`` takes precedence, regardless of arrival order.
    """
    change_log = ChangeLog(source.spark, target, _LIVE_PROFILES_SCHEMA)
    if not files.exists(source.spark, checkpoint_path(target)):
        null_post_columns = {
            name: F.lit(None).cast(change_log.schema[name].dataType)
            for name in _POST_ORDER_COLUMNS
        }
        change_log.append(
            get_latest_profiles(profiles).withColumns(null_post_columns),
            _IMPORT_BATCH_ID,
        )
    public_posts = source.read().where(
        ~F.col("author.is_protected") & F.col("text").isNotNull()
    )
    updates = public_posts.select(
        "userid", *_POST_ORDER_COLUMNS, *extract_profile_fields("text")
    )
    change_log.follow(
        source,
        updates,
        lambda batch, batch_id: change_log.append(
            _get_latest_profiles(batch), batch_id
        ),
    )
    return read_profiles(source.spark, target)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest profile that ``upsert_profiles`` has written for each user."""
    return _get_latest_profiles(ChangeLog(spark, path, _LIVE_PROFILES_SCHEMA).read())


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile per user. Imported profiles rank as older than any derived from a post."""
    return get_latest_per_key(profiles, ["userid"], _POST_ORDER_COLUMNS)


def queue_new_authors(
    source: StreamSource,
    profiles: DataFrame,
    target: str,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Queue each author without a profile once, when their first post that passes ``rules`` arrives."""
    first_post = F.min(
        F.struct(F.col("received_at").alias("first_seen"), "post_id")
    ).alias("first")
    authors = deduplicate_by_key(
        filter_posts(source.read(), rules), ["userid"], first_post
    ).select("userid", "first.*")
    with scratch_scope(source.spark):
        known_users = stage(get_known_users(profiles), "known-users")

        def exclude_known_users(batch: DataFrame) -> DataFrame:
            return lookup(
                stage(batch, "new-authors"), known_users, ["userid"], "left_anti"
            )

        append_batches(
            source, authors, target, "first_seen", choose=exclude_known_users
        )
    return read_sink(source.spark, target, authors.schema)
