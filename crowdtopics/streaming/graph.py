"""Incremental maintenance of the follower graph and its communities from a stream of follower lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.operators.followers import FETCH_ORDER, get_latest_follower_lists
from crowdtopics.operators.graph import upkeep
from crowdtopics.operators.graph.similarity import DEFAULT_THRESHOLD
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.readers import read_table
from crowdtopics.sources.schemas import FOLLOWER_LISTS, MEMBERS
from crowdtopics.sources.scratch import stage
from crowdtopics.sources.streams import StreamSource
from crowdtopics.sources.tables import Table
from crowdtopics.streaming.changes import ChangeLog

_EDGE_LOG_SCHEMA = "src bigint, dst bigint, fetched_at timestamp, fetch_id bigint"


def maintain_edges(source: StreamSource, target_path: str) -> DataFrame:
    """Maintain an edge table from each user's latest follower list, then return ``read_edges``.

    Each batch appends the edges of its latest list per user, plus a tombstone row with a null ``src`` that
    invalidates the edges from that user's older lists. No lookup of existing edges is needed.
    """
    edge_log = ChangeLog(source.spark, target_path, _EDGE_LOG_SCHEMA)
    followers = F.array_remove(F.array_distinct("followers"), F.col("userid"))
    src = F.explode(F.array_append(followers, F.lit(None).cast("bigint"))).alias("src")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        edge_log.append(
            get_latest_follower_lists(batch_df).select(
                src, F.col("userid").alias("dst"), *FETCH_ORDER
            ),
            batch_id,
        )

    edge_log.follow(source, source.read(), write_batch)
    return read_edges(source.spark, target_path)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Return the current ``(src, dst, fetched_at)`` edges written by ``maintain_edges``."""
    edges_df = ChangeLog(spark, path, _EDGE_LOG_SCHEMA).read()
    latest_fetches_df = (
        edges_df.groupBy("dst")
        .agg(F.max(F.struct(*FETCH_ORDER)).alias("fetch"))
        .select("dst", "fetch.*")
    )
    current_edges_df = lookup(
        edges_df.where(F.col("src").isNotNull()),
        latest_fetches_df,
        latest_fetches_df.columns,
        "left_semi",
    )
    return current_edges_df.select("src", "dst", "fetched_at").distinct()


def maintain_communities(
    source: StreamSource, target_path: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Update ``<target_path>/members`` after each batch of follower lists, then return it as ``read_members`` would.

    The labels always match a full reclustering of the current lists. Each batch writes only its updated lists
    and the resulting changes to edges, strong links and labels.
    """
    spark = source.spark
    follower_lists_log = ChangeLog(spark, f"{target_path}/lists", FOLLOWER_LISTS)
    graph_logs = [
        ChangeLog(spark, f"{target_path}/{name}", schema)
        for name, schema in upkeep.LOG_SCHEMAS.items()
    ]
    members_log = graph_logs[-1]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # After a failure some logs may already contain this batch, so read only earlier batches from each.
        updated_lists_df = stage(
            upkeep.get_updated_lists(
                follower_lists_log.read_before(batch_id), batch_df
            ),
            "newer-lists",
        )
        previous_state = upkeep.ChangeLogs(
            *(log.read_before(batch_id) for log in graph_logs)
        )
        changes = upkeep.update(
            previous_state, upkeep.compute_edge_changes(updated_lists_df), threshold
        )
        for log, changes_df in zip(
            [follower_lists_log, *graph_logs], [updated_lists_df, *changes]
        ):
            log.append(changes_df, batch_id)

    members_log.follow(source, source.read(), write_batch)
    return upkeep.get_current_rows(members_log.read())


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(userid, community)`` from a published table or the change log written by ``maintain_communities``."""
    table = Table(spark, path)
    members_df = table.read() if table.parts else spark.read.parquet(path)
    if "change" in members_df.columns:
        return upkeep.get_current_rows(members_df.select(*MEMBERS.names, "change"))
    return read_table(spark, path, MEMBERS)
