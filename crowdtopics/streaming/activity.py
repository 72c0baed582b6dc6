"""Exact hourly counts of distinct posts and authors on the post stream.

A post produces two *observations* for each group it belongs to: its post ID and its author ID. Each batch
increments the counts by the number of new observations, so no single row or task holds a full set of IDs.

Files may arrive out of order, so hourly windows are never finalized. Observations are therefore stored in Parquet
partitioned by hour (under ``sightings``) instead of the state store, and a batch reads only the affected partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.functions.times import HOUR_SECONDS, utc_hour
from crowdtopics.operators.posts import DEFAULT_RULES, IngestRules, filter_posts
from crowdtopics.operators.skew import lookup
from crowdtopics.sources import files
from crowdtopics.sources.scratch import stage, stage_with_metrics
from crowdtopics.sources.streams import StreamSource
from crowdtopics.streaming.changes import ChangeLog

_log = logging.getLogger(__name__)
_HASHTAG_HOUR_KEYS = ["hour_start", "hashtag"]
_COMMUNITY_HOUR_KEYS = ["community", "hour_start"]
_COUNT_COLUMNS = ["n_posts", "n_authors"]


def count_hashtags(
    source: StreamSource,
    target_path: str,
    max_lateness_hours: int = 2,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Count distinct posts and authors per hashtag and UTC creation hour, then return ``read_hashtag_counts``.

    A post received more than ``max_lateness_hours`` after its creation only contributes to the late count.
    Lateness does not depend on processing time.
    """
    change_log = _open_hashtag_log(source.spark, target_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hashtags_df = (
            batch_df.where(~F.col("is_late"))
            .withColumn("hashtag", F.explode("tags"))
            .where(F.col("hashtag") != "")
        )
        late_df = batch_df.where("is_late").select(
            "hour_start", F.lit("n_late").alias("counter")
        )
        observations_df = _deduplicate_observations(
            hashtags_df, _HASHTAG_HOUR_KEYS, f"{target_path}/sightings", batch_id
        )
        events_df = observations_df.unionByName(late_df, allowMissingColumns=True)
        counts_df = _count_increments(
            events_df, _HASHTAG_HOUR_KEYS, [*_COUNT_COLUMNS, "n_late"]
        )
        counts_df, metrics = stage_with_metrics(
            counts_df, "increments", n_late=F.sum("n_late")
        )
        change_log.append(counts_df, batch_id)
        _log.info(
            "%d posts of this batch came too late to be counted", metrics["n_late"] or 0
        )

    is_late = (
        F.unix_micros("received_at") - F.unix_micros("created_at")
        > max_lateness_hours * HOUR_SECONDS * 10**6
    )
    tags = F.transform("hashtag_entities", lambda entity: F.lower(entity["text"]))
    change_log.follow(
        source,
        _read_filtered_posts(
            source, rules, is_late.alias("is_late"), tags.alias("tags")
        ),
        write_batch,
    )
    _log.info(
        "%d posts came too late in all", count_late_posts(source.spark, target_path)
    )
    return read_hashtag_counts(source.spark, target_path)


def read_hashtag_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the current ``(hour_start, hashtag, n_posts, n_authors)`` totals from ``count_hashtags``."""
    return _sum_increments(
        _open_hashtag_log(spark, path).read().where(F.col("hashtag").isNotNull()),
        _HASHTAG_HOUR_KEYS,
    )


def count_late_posts(spark: SparkSession, path: str) -> int:
    """Return the number of deliveries that ``count_hashtags`` excluded as late."""
    return _open_hashtag_log(spark, path).read().agg(F.sum("n_late")).first()[0] or 0


def count_community_posts(
    source: StreamSource,
    members_df: DataFrame,
    target_path: str,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Count distinct posts and authors per community and UTC creation hour, then return ``read_community_counts``.

    Late-arriving posts are always counted.
    """
    change_log = _open_community_log(source.spark, target_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations_df = _deduplicate_observations(
            lookup(batch_df, members_df, ["userid"]),
            _COMMUNITY_HOUR_KEYS,
            f"{target_path}/sightings",
            batch_id,
        )
        change_log.append(
            _count_increments(observations_df, _COMMUNITY_HOUR_KEYS, _COUNT_COLUMNS),
            batch_id,
        )

    change_log.follow(source, _read_filtered_posts(source, rules), write_batch)
    return read_community_counts(source.spark, target_path)


def read_community_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return the current ``(community, hour_start, n_posts, n_authors)`` totals from ``count_community_posts``."""
    return _sum_increments(
        _open_community_log(spark, path).read(), _COMMUNITY_HOUR_KEYS
    )


def _read_filtered_posts(
    source: StreamSource, rules: IngestRules, *extra_columns: Column
) -> DataFrame:
    hour_start = utc_hour("created_at").alias("hour_start")
    return filter_posts(source.read(), rules).select(
        "post_id", "userid", hour_start, *extra_columns
    )


def _deduplicate_observations(
    posts_df: DataFrame, group_keys: Sequence[str], state_path: str, batch_id: int
) -> DataFrame:
    """Return each group's ``(counter, id)`` observations not seen in other batches, and append them to ``state_path``.

    A retried batch ignores its own earlier output, so it returns the same rows. Storing them twice is harmless.
    """
    spark = posts_df.sparkSession
    stacked_ids = F.stack(
        F.lit(2), F.lit("n_posts"), "post_id", F.lit("n_authors"), "userid"
    )
    epoch_hour = F.expr(f"unix_seconds(hour_start) div {HOUR_SECONDS}")
    observations_df = posts_df.select(
        *group_keys, stacked_ids.alias("counter", "id")
    ).distinct()
    observations_df, metrics = stage_with_metrics(
        observations_df, "sightings", hours=F.collect_set(epoch_hour)
    )

    partition_paths = files.filter_existing_paths(
        spark, (f"{state_path}/hour={hour}" for hour in metrics["hours"])
    )
    seen_df = (
        spark.read.schema(f"{observations_df.schema.toDDL()}, batch bigint")
        .parquet(*partition_paths)
        .where(F.col("batch") != batch_id)
    )
    new_df = (
        stage(
            lookup(observations_df, seen_df, observations_df.columns, "left_anti"),
            "new-sightings",
        )
        if partition_paths
        else observations_df
    )
    output_df = new_df.withColumns(
        {"batch": F.lit(batch_id).cast("bigint"), "hour": epoch_hour}
    )
    output_df.hint("rebalance", "hour").write.partitionBy("hour").mode(
        "append"
    ).parquet(state_path)
    return new_df


def _count_increments(
    observations_df: DataFrame, group_keys: Sequence[str], counters: Sequence[str]
) -> DataFrame:
    return observations_df.groupBy(*group_keys).agg(
        *(F.count_if(F.col("counter") == name).alias(name) for name in counters)
    )


def _sum_increments(increments_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return increments_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _open_hashtag_log(spark: SparkSession, path: str) -> ChangeLog:
    """Open the change log of hashtag counts. Late posts are counted in rows with a null hashtag."""
    schema = "hour_start timestamp, hashtag string, n_posts bigint, n_authors bigint, n_late bigint"
    return ChangeLog(spark, f"{path}/counts", schema)


def _open_community_log(spark: SparkSession, path: str) -> ChangeLog:
    schema = "community bigint, hour_start timestamp, n_posts bigint, n_authors bigint"
    return ChangeLog(spark, f"{path}/counts", schema)
