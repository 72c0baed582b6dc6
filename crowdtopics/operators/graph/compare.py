"""Compare clusterings between two graphs or across daily snapshots of one graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.functions.times import utc_date
from crowdtopics.operators.followers import FETCH_ORDER, get_first_pages
from crowdtopics.operators.graph import upkeep
from crowdtopics.operators.graph.clustering import find_structural_communities
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.graph.similarity import DEFAULT_THRESHOLD
from crowdtopics.operators.skew import get_latest_per_key
from crowdtopics.sources.scratch import scratch_path, scratch_scope, stage

_HISTORY_SCHEMA = "snapshot_date date, community bigint, n_members bigint, predecessor bigint, n_shared bigint"
_DAYS_PER_COMPACTION = 8


def compare_memberships(
    first: DataFrame, second: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster two edge sets in the same Spark jobs, returning ``first_community`` and ``second_community``.

    The result has one row per user assigned to a community in either graph; the other column may be null.
    """
    sides = [
        edges.select("src", "dst", F.lit(side).alias("side"))
        for side, edges in enumerate((first, second))
    ]
    members = find_structural_communities(
        LinkGraph(sides[0].unionByName(sides[1]), ["side"]), threshold
    )
    communities = (
        members.groupBy("userid").pivot("side", [0, 1]).agg(F.min("community"))
    )
    return communities.toDF("userid", "first_community", "second_community")


def build_community_history(
    follower_lists: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Snapshot the communities and their predecessors at the end of each UTC day with a fetch.

    The predecessor is the previous snapshot's community with the largest member overlap, ``n_shared``.
    Clustering is updated incrementally each day, rescoring only the links around changed follower lists.
    """
    spark = follower_lists.sparkSession
    fetches = follower_lists.withColumn("day", utc_date("fetched_at"))
    # Safe to collect: one row per calendar day, bounded by the log's time span.
    days = sorted(row.day for row in fetches.select("day").distinct().collect())
    snapshot_paths = [scratch_path(spark, "snapshot") for _ in days]

    with scratch_scope(spark):
        daily = get_latest_per_key(
            get_first_pages(fetches), ["userid", "day"], FETCH_ORDER
        )
        daily = daily.withColumn(
            "before",
            F.lag("followers").over(Window.partitionBy("userid").orderBy("day")),
        )
        daily.write.partitionBy("day").parquet(
            daily_path := scratch_path(spark, "daily-lists")
        )
        daily, logs = spark.read.schema(daily.schema).parquet(
            daily_path
        ), upkeep.ChangeLogs.empty(spark)
        for day_number, (day, path) in enumerate(zip(days, snapshot_paths), start=1):
            changes = upkeep.update(
                logs,
                upkeep.compute_edge_changes(daily.where(F.col("day") == day)),
                threshold,
            )
            previous, logs = logs.members, upkeep.ChangeLogs(
                *map(DataFrame.unionByName, logs, changes)
            )
            if day_number % _DAYS_PER_COMPACTION == 0:
                logs = upkeep.ChangeLogs(
                    *(stage(upkeep.compact_log(log), "log") for log in logs)
                )
            _with_predecessors(
                day,
                upkeep.get_current_rows(logs.members),
                upkeep.get_current_rows(previous),
            ).write.parquet(path)
    return spark.read.schema(_HISTORY_SCHEMA).parquet(*snapshot_paths)


def _with_predecessors(
    day: date, members: DataFrame, previous_members: DataFrame
) -> DataFrame:
    overlaps = (
        members.join(
            previous_members.withColumnRenamed("community", "predecessor"),
            "userid",
            "left",
        )
        .groupBy("community", "predecessor")
        .count()
        .withColumn(
            "n_shared",
            F.when(F.col("predecessor").isNotNull(), F.col("count")).otherwise(0),
        )
    )
    return overlaps.groupBy(F.lit(day).alias("snapshot_date"), "community").agg(
        F.sum("count").alias("n_members"),
        F.min_by("predecessor", F.struct(-F.col("n_shared"), "predecessor")).alias(
            "predecessor"
        ),
        F.max("n_shared").alias("n_shared"),
    )
