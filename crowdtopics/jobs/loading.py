"""Jobs that load saved logs and convert the stores to other formats."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.functions.times import utc_date
from crowdtopics.operators import feed
from crowdtopics.operators.posts import (
    DEFAULT_RULES,
    IngestRules,
    filter_posts,
    flatten_posts,
    parse_packed_lists,
)
from crowdtopics.operators.profiles import from_documents, to_documents
from crowdtopics.sources import files, schemas
from crowdtopics.sources.readers import read_table
from crowdtopics.sources.tables import Table, publish

_LOAD_MANIFEST_SCHEMA = "day string, load string"


def backfill_posts(
    spark: SparkSession,
    log_path: str,
    target: str,
    days: Sequence[date] = (),
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill a date-partitioned table from a delivery log, optionally limited to the given UTC ``days``.

    Rows are appended to ``posts/received_date=<day>/load=<id>``. The ``loads`` manifest is then updated atomically
    to point each covered day at this load, so an interrupted run has no visible effect and a requested day with
    no qualifying rows becomes empty. Earlier loads are never deleted. Returns the result of ``read_backfill``.
    """
    raw_posts = read_table(spark, log_path, schemas.RAW_POSTS)
    deliveries = filter_posts(raw_posts, rules)
    day = utc_date("received_at")
    if days:
        # The timestamp range enables Parquet predicate pushdown, skipping the rest of the log.
        start, end = (
            datetime.combine(bound, time(), UTC)
            for bound in (min(days), max(days) + timedelta(1))
        )
        deliveries = deliveries.where(
            F.col("received_at").between(start, end) & day.isin(*days)
        )
    load_id = uuid.uuid4().hex
    posts = flatten_posts(
        deliveries, day.alias("received_date"), F.lit(load_id).alias("load")
    )
    posts.write.partitionBy("received_date", "load").mode("append").parquet(
        f"{target}/posts"
    )

    covered_days = (
        spark.range(1).select(F.explode(F.lit(list(days))))
        if days
        else raw_posts.select(day).distinct()
    )
    new_entries = covered_days.toDF("day").select(
        F.col("day").cast("string"), F.lit(load_id).alias("load")
    )
    manifest = Table(spark, f"{target}/loads", _LOAD_MANIFEST_SCHEMA)
    manifest.replace(
        manifest.read().join(new_entries, "day", "left_anti").union(new_entries)
    )
    return read_backfill(spark, target)


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from each day's latest committed load. The collected manifest is bounded by the log's time span."""
    loads = Table(spark, f"{path}/loads", _LOAD_MANIFEST_SCHEMA).read().collect()
    partition_paths = files.filter_existing_paths(
        spark,
        (f"{path}/posts/received_date={day}/load={load_id}" for day, load_id in loads),
    )
    reader = spark.read.schema(schemas.DAILY_POSTS).option("basePath", f"{path}/posts")
    return reader.parquet(*partition_paths).select(*schemas.DAILY_POSTS.names)


def quarantine_feed(spark: SparkSession, feed_lines: str, target: str) -> DataFrame:
    """Quarantine the lines of a saved JSON feed that are not valid posts, each with its rejection reason."""
    lines = read_table(spark, feed_lines, schemas.FEED_LINES)
    return publish(feed.get_rejected_lines(feed.parse_feed(lines)), target)


def convert_posts(spark: SparkSession, posts: str, target: str) -> DataFrame:
    """Publish the post store with its packed strings parsed into typed arrays."""
    return publish(
        parse_packed_lists(read_table(spark, posts, schemas.STORED_POSTS)),
        target,
        verify=True,
    )


def export_profiles(spark: SparkSession, profiles: str, target: str) -> DataFrame:
    """Publish the profile store as JSON lines and return the profiles parsed back from the export."""
    export_table = Table(spark, target, "document string", file_format="text")
    export_table.replace(
        to_documents(read_table(spark, profiles, schemas.PROFILES)), verify=True
    )
    return from_documents(export_table.read())
