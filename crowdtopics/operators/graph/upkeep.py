"""Incremental maintenance of a structural clustering as follower lists change.

The graph and its clustering are stored as append-only *change logs*, where ``change`` is 1 for an insert and
-1 for a delete. Filters can be applied before ``compact_log`` sums the changes, so the logs are scanned in
full, but only the rows near a change are shuffled or written.

A link's similarity depends only on the neighbourhoods of its endpoints, so only the links of *changed* users
(those who gained or lost an edge) are rescored, and only communities that gained or lost a strong link are
relabelled. Rescoring any other user's links has no effect, so false positives are harmless and changed users
are selected with a ``UserBloomFilter``. This avoids shuffle joins on the logs when a batch is too large to broadcast.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.operators.followers import FETCH_ORDER, get_latest_follower_lists
from crowdtopics.operators.graph.components import connected_components
from crowdtopics.operators.graph.edges import explode_link_endpoints
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.graph.similarity import score_links
from crowdtopics.operators.graph.user_filter import UserBloomFilter
from crowdtopics.operators.skew import get_latest_per_key, lookup
from crowdtopics.sources.scratch import stage

_LINK_COLUMNS = ("user_a", "user_b")
_LINK_LOG_SCHEMA = "user_a bigint, user_b bigint, change bigint"
_MEMBER_LOG_SCHEMA = "userid bigint, community bigint, change bigint"
LOG_SCHEMAS = {
    "edges": _LINK_LOG_SCHEMA,
    "strong_links": _LINK_LOG_SCHEMA,
    "members": _MEMBER_LOG_SCHEMA,
}


class ChangeLogs(NamedTuple):
    """Change logs for edges (from follower ``user_a`` to ``user_b``), strong links and community members."""

    edges: DataFrame
    strong_links: DataFrame
    members: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> ChangeLogs:
        """Create the change logs for an empty graph."""
        return cls(
            **{
                name: spark.createDataFrame([], schema).limit(0)
                for name, schema in LOG_SCHEMAS.items()
            }
        )


class _ChangeLogGraph(LinkGraph):
    """A link graph aggregated from an edge change log in one shuffle. Direction is dropped, as scoring ignores it."""

    @cached_property
    def links(self) -> DataFrame:
        undirected = self._edges.select(
            F.least(*_LINK_COLUMNS), F.greatest(*_LINK_COLUMNS), "change"
        ).toDF(*_LINK_COLUMNS, "change")
        return stage(get_current_rows(undirected), "links")

    @cached_property
    def users(self) -> DataFrame:
        return stage(
            _get_endpoints(self.links)
            .groupBy("userid")
            .agg(F.count("*").alias("degree")),
            "degrees",
        )


def compact_log(log: DataFrame) -> DataFrame:
    """Sum the changes for each distinct row and drop rows whose net change is zero."""
    return (
        log.groupBy(*log.drop("change").columns)
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )


def get_current_rows(log: DataFrame) -> DataFrame:
    """Return the current snapshot of a change log: rows that were inserted and not deleted."""
    return compact_log(log).drop("change")


def get_updated_lists(stored_lists: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each user's latest list in ``fetches`` if newer than any stored, with the previous list in ``before``."""
    candidate_lists = UserBloomFilter(fetches.select("userid")).reaching(
        stored_lists, ["userid"]
    )
    previous_lists = get_latest_per_key(
        candidate_lists, ["userid"], FETCH_ORDER
    ).select(
        "userid",
        F.struct(*FETCH_ORDER).alias("old_fetch"),
        F.col("followers").alias("before"),
    )
    is_newer = F.col("old_fetch").isNull() | (
        F.struct(*FETCH_ORDER) > F.col("old_fetch")
    )
    return (
        get_latest_follower_lists(fetches)
        .join(previous_lists, "userid", "left")
        .where(is_newer)
        .drop("old_fetch")
    )


def compute_edge_changes(follower_lists: DataFrame) -> DataFrame:
    """Build an edge change log by diffing each user's ``followers`` against ``before``, which may be null."""
    before = F.coalesce("before", F.array())
    after = F.col("followers")
    ids_by_change = F.create_map(
        F.lit(1),
        F.array_except(after, before),
        F.lit(-1),
        F.array_except(before, after),
    )
    return (
        follower_lists.select("userid", F.explode(ids_by_change).alias("change", "ids"))
        .select(
            F.explode("ids").alias("user_a"),
            F.col("userid").alias("user_b"),
            F.col("change").cast("bigint"),
        )
        .where("user_a != user_b")
    )


def update(logs: ChangeLogs, changed_edges: DataFrame, threshold: float) -> ChangeLogs:
    """Return the rows to append to each log so that it matches a full reclustering of the updated graph."""
    changed_edges = stage(changed_edges, "edge-changes")
    changed_user_filter = UserBloomFilter(_get_endpoints(changed_edges))
    edges = logs.edges.unionByName(changed_edges)
    neighbourhood_filter = UserBloomFilter(
        _get_endpoints(changed_user_filter.reaching(edges, _LINK_COLUMNS))
    )
    # The subgraph contains the complete neighbourhoods of the changed users and of their neighbours.
    subgraph = _ChangeLogGraph(neighbourhood_filter.reaching(edges, _LINK_COLUMNS))
    rescored = changed_user_filter.reaching(
        score_links(subgraph, threshold).select(*_LINK_COLUMNS), _LINK_COLUMNS
    )
    changed_links = stage(
        _diff_against_log(
            changed_user_filter.reaching(logs.strong_links, _LINK_COLUMNS), rescored
        ),
        "link-changes",
    )

    changed_link_users = stage(
        _get_endpoints(changed_links).distinct(), "involved-users"
    )
    affected_communities = (
        get_current_rows(
            lookup(logs.members, changed_link_users, ["userid"], "left_semi")
        )
        .select("community")
        .distinct()
    )
    affected_members = stage(
        compact_log(
            lookup(logs.members, affected_communities, ["community"], "left_semi")
        ),
        "affected-members",
    )
    users_to_relabel = (
        affected_members.select("userid")
        .union(changed_link_users)
        .distinct()
        .toDF("user_a")
    )
    links = get_current_rows(
        lookup(
            logs.strong_links.unionByName(changed_links),
            users_to_relabel,
            ["user_a"],
            "left_semi",
        )
    )
    relabelled = connected_components(links).withColumnRenamed("component", "community")
    return ChangeLogs(
        changed_edges,
        changed_links,
        stage(_diff_against_log(affected_members, relabelled), "member-changes"),
    )


def _diff_against_log(log: DataFrame, target: DataFrame) -> DataFrame:
    """Return the inserts and deletes that turn the log's current snapshot into ``target``."""
    return compact_log(
        target.withColumn("change", F.lit(1)).unionByName(
            log.withColumn("change", -F.col("change"))
        )
    )


def _get_endpoints(links: DataFrame) -> DataFrame:
    return explode_link_endpoints(links).select("userid")
