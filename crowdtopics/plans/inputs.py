"""Input DataFrames and stream sources shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtopics.operators.graph.clustering import find_structural_communities
from crowdtopics.operators.graph.edges import build_follower_edges
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.streams import FolderSource, ReplaySource

_GROWING_BATCH_ENDS = (10**4, 10**6, 10**8, 10**10)


def load_stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the follower-to-author edges from the post store."""
    return build_follower_edges(load(spark, data_dir, "stored_posts"))


def load_follower_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Load the follower graph from the post store."""
    return LinkGraph(load_stored_edges(spark, data_dir))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(userid, community)`` rows for the structural communities of the follower graph."""
    return find_structural_communities(load_follower_graph(spark, data_dir))


def create_backlog_source(
    spark: SparkSession, data_dir: str, name: str
) -> FolderSource:
    """Create a bounded stream over a table's existing files, for jobs that do not depend on row order."""
    return FolderSource(
        spark,
        dataset_path(data_dir, name),
        schemas.DATASET_SCHEMAS[name],
        interval=None,
    )


def replay_posts_in_arrival_order(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Create a source that replays the raw posts in arrival order over several micro-batches."""
    return ReplaySource(load(spark, data_dir, "raw_posts"), "received_at")


def replay_posts_in_growing_batches(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Replay the raw posts in batches of increasing size, so little data is copied if the job stops early."""
    raw_posts = load(spark, data_dir, "raw_posts")
    n_rows = raw_posts.count()
    return ReplaySource(
        raw_posts,
        "received_at",
        [end / n_rows for end in _GROWING_BATCH_ENDS if end < n_rows],
    )
