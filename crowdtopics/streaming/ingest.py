"""Streaming ingestion of posts."""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.functions.ids import generate_ids_after
from crowdtopics.operators import feed
from crowdtopics.operators.followers import get_latest_follower_lists
from crowdtopics.operators.posts import (
    DEFAULT_RULES,
    IngestRules,
    filter_posts,
    flatten_posts,
)
from crowdtopics.operators.skew import lookup
from crowdtopics.sources import files
from crowdtopics.sources.schemas import REJECTED_LINES, STORED_POSTS
from crowdtopics.sources.scratch import measure, scratch_scope, stage
from crowdtopics.sources.stores import last_id
from crowdtopics.sources.streams import StreamSource
from crowdtopics.sources.tables import Table
from crowdtopics.streaming.batches import (
    checkpoint_path,
    count_rows_written,
    run_batches,
    run_streams,
)
from crowdtopics.streaming.sinks import (
    append_and_count,
    append_batches,
    create_file_sink,
    read_sink,
)
from crowdtopics.streaming.state import deduplicate_by_key

# Typical collection size: keeps the number of authors within the follower service's rate limit.
POST_LIMIT = 120

_log = logging.getLogger(__name__)


class IngestProgress(NamedTuple):
    """The number of posts stored by a batch, and the job's cumulative total across runs."""

    n_kept: int
    collected: int


def log_progress(progress: IngestProgress) -> None:
    """Log the batch and total post counts. This is the default progress callback."""
    _log.info("stored %d posts, %d in all", *progress)


class _CollectionLimit:
    """Tracks a collection's cutoff second. State is persisted as marker files in ``folder`` to survive restarts."""

    def __init__(
        self, spark: SparkSession, folder: str, n_posts: int, collected: int
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._n_posts = n_posts
        markers = files.list_matching_names(spark, folder, "second=*")
        self._closing_second = int(markers[0].partition("=")[2]) if markers else None
        self.is_passed = (
            files.exists(spark, f"{folder}/passed") if markers else collected >= n_posts
        )

    def admit(self, posts: DataFrame, collected: int) -> tuple[DataFrame, list[int]]:
        """Return the posts up to and including the second in which the limit is reached, and per-second counts.

        The counts are empty if the cutoff was already set.
        """
        received_second = F.unix_seconds("received_at")
        if self._closing_second is not None:
            return posts.where(received_second <= self._closing_second), []
        remaining = self._n_posts - collected
        per_second = (
            posts.groupBy(received_second.alias("second"))
            .count()
            .orderBy("second")
            .take(min(remaining, 2**31 - 1))
        )
        counts = [row["count"] for row in per_second]
        cutoff_index = bisect_left(list(accumulate(counts)), remaining)
        if cutoff_index == len(counts):
            return posts, counts
        self._closing_second = per_second[cutoff_index].second
        files.create_empty_file(
            self._spark, f"{self._folder}/second={self._closing_second}"
        )
        return (
            posts.where(received_second <= self._closing_second),
            counts[: cutoff_index + 1],
        )

    def note_stored(self, raw_posts: DataFrame) -> None:
        """Mark the cutoff second as complete once any later post arrives, even one that is filtered out."""
        cutoff = self._closing_second
        if (
            cutoff is not None
            and not raw_posts.where(F.unix_seconds("received_at") > cutoff).isEmpty()
        ):
            files.create_empty_file(self._spark, f"{self._folder}/passed")
            self.is_passed = True


def collect_posts(
    source: StreamSource,
    store: str,
    limit: int | None = None,
    rules: IngestRules = DEFAULT_RULES,
    report: Callable[[IngestProgress], None] = log_progress,
    last_doc_id: int | None = None,
) -> DataFrame:
    """Append the raw posts that pass ``rules`` to the post store, without followers, and return the store.

    With a ``limit``, the job stops after the arrival second in which its total reaches the limit. That second
    is stored in full, even if it spans files or restarts, so the job runs until it sees a later second.
    Other jobs may rewrite the store concurrently.

    New ids start after the store's ``last_id``, which is read once. A caller that has just read it can pass it
    as ``last_doc_id`` to skip that read.
    """
    job_name = "collect"
    table = Table(source.spark, store, STORED_POSTS)
    collected = count_rows_written(table, job_name)
    limiter = (
        None
        if limit is None
        else _CollectionLimit(
            source.spark, checkpoint_path(store, f"limit-{limit}"), limit, collected
        )
    )

    def is_finished() -> bool:
        return limiter is not None and limiter.is_passed

    def write_batch(batch: DataFrame, tag: str) -> None:
        nonlocal collected, last_doc_id
        if is_finished():
            return
        if tag not in table.parts:
            posts, counts = filter_posts(batch, rules), []
            if limiter:
                posts, counts = limiter.admit(posts, collected)
            if last_doc_id is None:
                last_doc_id = last_id(table, "doc_id")
            doc_id, followers = generate_ids_after(last_doc_id).alias("doc_id"), F.lit(
                None
            ).cast("string").alias("followers")
            rows, observation = measure(
                flatten_posts(posts, doc_id, followers), last_doc_id=F.max("doc_id")
            )
            part = table.append(rows, tag)
            if part.n_rows:
                last_doc_id = observation.get["last_doc_id"]
            for n_stored in counts or [part.n_rows]:
                collected += n_stored
                report(IngestProgress(n_stored, collected))
        if limiter:
            limiter.note_stored(batch)

    if not is_finished():
        run_batches(
            source,
            source.read() if limiter else filter_posts(source.read(), rules),
            table,
            job_name,
            write_batch,
            is_finished,
        )
    return Table(source.spark, store, STORED_POSTS).read()


def archive_posts(
    source: StreamSource,
    target: str,
    rules: IngestRules = DEFAULT_RULES,
    report: Callable[[IngestProgress], None] = log_progress,
) -> DataFrame:
    """Append every raw post that passes ``rules`` to an archive, with its id and arrival time."""
    posts = flatten_posts(filter_posts(source.read(), rules), "post_id", "received_at")
    collected = (
        read_sink(source.spark, target, posts.schema).count()
        if files.exists(source.spark, target)
        else 0
    )

    def update_progress(n_stored: int) -> None:
        nonlocal collected
        collected += n_stored
        report(IngestProgress(n_stored, collected))

    append_and_count(source, posts, target, "received_at", update_progress)
    return read_sink(source.spark, target, posts.schema)


def ingest_feed(
    source: StreamSource,
    target: str,
    quarantine: str,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse JSON feed lines, store the posts that pass ``rules``, and quarantine lines that are not valid posts.

    The source yields ``FEED_LINES`` rows, or bare ``WIRE_LINES`` rows, whose ``received_at`` is the processing time.
    """
    lines = source.read()
    if "received_at" not in lines.columns:
        lines = lines.withColumns(
            {
                "line_id": F.lit(None).cast("bigint"),
                "received_at": F.current_timestamp(),
            }
        )
    parsed = feed.parse_feed(lines)
    posts = flatten_posts(
        filter_posts(feed.get_valid_posts(parsed), rules),
        "line_id",
        "post_id",
        "received_at",
    )
    outputs = {target: posts, quarantine: feed.get_rejected_lines(parsed)}
    run_streams(
        source,
        [
            create_file_sink(stream, path, "received_at")
            for path, stream in outputs.items()
        ],
    )
    return read_sink(source.spark, target, posts.schema).drop("received_at")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines that ``ingest_feed`` has quarantined so far, each with its ``reason``."""
    return read_sink(spark, path, REJECTED_LINES)


def store_deduplicated_posts(source: StreamSource, target: str) -> DataFrame:
    """Deduplicate raw posts by id and store the earliest delivery of each, however late a duplicate arrives.

    The state store holds only the ids. Each batch's deliveries are matched against the ids first seen in it.
    """
    fields = ["received_at", "created_at", "userid", "text", "author.followers_count"]
    deliveries = source.read().select("post_id", F.struct(*fields).alias("delivery"))
    new_ids = deduplicate_by_key(deliveries, ["post_id"]).withColumn(
        "is_new", F.lit(True)
    )

    def get_first_deliveries(batch: DataFrame) -> DataFrame:
        posts = batch.groupBy("post_id").agg(
            F.min_by("delivery", "delivery.received_at").alias("delivery"),
            F.max("is_new").alias("is_new"),
        )
        return posts.where("is_new").select("post_id", "delivery.*")

    stream = deliveries.unionByName(new_ids, allowMissingColumns=True)
    append_batches(source, stream, target, "received_at", choose=get_first_deliveries)
    return read_sink(
        source.spark, target, deliveries.select("post_id", "delivery.*").schema
    )


def store_with_followers(
    source: StreamSource,
    follower_lists: DataFrame,
    target: str,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Store the raw posts that pass ``rules``, left-joined with their author's latest follower list."""
    posts = flatten_posts(filter_posts(source.read(), rules), "post_id", "received_at")
    with scratch_scope(source.spark):
        latest_lists = stage(
            get_latest_follower_lists(follower_lists).select("userid", "followers"),
            "current-lists",
        )
        join_followers = partial(lookup, table=latest_lists, on=["userid"], how="left")
        append_batches(source, posts, target, "received_at", complete=join_followers)
    return read_sink(
        source.spark,
        target,
        posts.withColumn("followers", F.lit(None).cast("array<bigint>")).schema,
    )
