"""Queries that ingest posts and report ingestion metrics."""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.functions.times import utc_date
from crowdtopics.jobs import loading
from crowdtopics.operators import posts
from crowdtopics.plans import inputs
from crowdtopics.sources import files
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.scratch import scratch_path
from crowdtopics.streaming import ingest
from crowdtopics.streaming.batches import checkpoint_path

_log = logging.getLogger(__name__)


def ingest_until_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest English posts with hashtags from the stream into a new post store until 120 are stored."""
    source = inputs.replay_posts_in_growing_batches(spark, data_dir)
    return ingest.collect_posts(
        source, scratch_path(spark, "posts"), ingest.POST_LIMIT
    ).drop("doc_id")


def ingest_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every streamed post that passes the ingest rules, including duplicate deliveries."""
    source = inputs.create_backlog_source(spark, data_dir, "raw_posts")
    return ingest.archive_posts(source, scratch_path(spark, "archive")).drop(
        "post_id", "received_at"
    )


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash of the archive job and count the stored copies of each delivery after recovery.

    The job fails between its first write and the checkpoint commit, is restarted, and then runs once
    more without new input. The only duplicates should be those already present in the source.
    """
    source = inputs.replay_posts_in_arrival_order(spark, data_dir)
    archive_path = scratch_path(spark, "archive")
    # A file in place of the commits directory lets Spark write the first batch but makes its commit fail.
    commits_path = f"{checkpoint_path(archive_path)}/commits"
    files.create_empty_file(spark, commits_path)
    try:
        ingest.archive_posts(source, archive_path)
    except StreamingQueryException as error:
        if "commits" not in str(error):
            raise
        _log.info("restarting after the planned failure")
    files.remove(spark, commits_path)
    ingest.archive_posts(source, archive_path)
    archived_posts = ingest.archive_posts(source, archive_path)
    return archived_posts.groupBy("post_id", "received_at", "userid", "text").agg(
        F.count("*").alias("copies")
    )


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts from the JSON feed as a stream, quarantining invalid lines."""
    source = inputs.create_backlog_source(spark, data_dir, "feed_lines")
    return ingest.ingest_feed(
        source, scratch_path(spark, "posts"), scratch_path(spark, "quarantine")
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line of the JSON feed that is not a valid post, with its rejection reason."""
    return loading.quarantine_feed(
        spark, dataset_path(data_dir, "feed_lines"), scratch_path(spark, "quarantine")
    )


def ingest_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw posts into a date-partitioned table, then reload the latest day's partition."""
    source_path = dataset_path(data_dir, "raw_posts")
    table_path = scratch_path(spark, "posts")
    backfilled_posts = loading.backfill_posts(spark, source_path, table_path)
    latest_date = (
        load(spark, data_dir, "raw_posts")
        .agg(utc_date(F.max("received_at")))
        .first()[0]
    )
    return (
        loading.backfill_posts(spark, source_path, table_path, [latest_date])
        if latest_date
        else backfilled_posts
    )


def ingest_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of accepted posts and of posts rejected by each ingest rule."""
    return posts.compute_filter_funnel(load(spark, data_dir, "raw_posts"))


def ingest_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ingestion progress log: posts received and accepted per second, and the running total."""
    return posts.compute_batch_progress(load(spark, data_dir, "raw_posts"))


def latest_status_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest raw post, handling late and duplicate deliveries."""
    return posts.get_latest_statuses(load(spark, data_dir, "raw_posts"))
