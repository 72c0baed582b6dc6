"""Connected components by iterative graph contraction.

Each task first reduces its links to a spanning forest, without a shuffle. While the combined forests
are too large for one task, every vertex is merged into the neighbour with the smallest hash (Lacki et al.,
"Connected Components at Scale via Local Contractions", 2018). This takes a logarithmic number of
passes regardless of graph diameter, each on a smaller graph, and never collects a component or hub
into one task. A single final task resolves the remaining links once a count confirms that they fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.edges import explode_link_endpoints
from crowdtopics.operators.graph.links import join_on_endpoints
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import IterationState, stage

# Maximum number of links a task holds in memory at once (16 MB of ids).
LINKS_PER_TASK = 1_000_000
MAX_PASSES = 64


class NotConvergedError(RuntimeError):
    """Raised when the components do not converge within the maximum number of passes."""


def connected_components(
    links: DataFrame,
    by: Sequence[str] = (),
    task_links: int = LINKS_PER_TASK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Label each endpoint of the links ``(user_a, user_b)`` with ``component``, the smallest reachable id.

    Links with different values in the ``by`` columns belong to different graphs. Self-loops are ignored.
    """
    by, state = list(by), IterationState("forest")

    def build_spanning_forest(graph: DataFrame) -> tuple[DataFrame, int]:
        forest = _label_local_components(graph, by, task_links).toDF(
            *by, "user_a", "user_b"
        )
        forest, metrics = state.advance(
            forest.where(F.col("user_a") != F.col("user_b")), n_links=F.count("*")
        )
        return forest, metrics["n_links"]

    remaining_links, n_links = build_spanning_forest(links)
    merges: list[DataFrame] = []
    while n_links > task_links:
        if len(merges) == max_passes:
            raise NotConvergedError(
                f"{n_links} links are still unresolved after {max_passes} passes"
            )
        merges.append(
            stage(_choose_leaders(remaining_links, by, seed=len(merges)), "leaders")
        )
        contracted = join_on_endpoints(
            remaining_links, merges[-1], "leader", by
        ).select(*by, "leader_a", "leader_b")
        remaining_links, n_links = build_spanning_forest(
            contracted.toDF(*by, "user_a", "user_b")
        )

    labels = stage(
        _label_local_components(remaining_links.coalesce(1), by, task_links),
        "components",
    )
    if not merges:
        return labels
    for leaders in reversed(merges):
        resolved = lookup(
            leaders,
            labels.withColumnRenamed("userid", "leader"),
            [*by, "leader"],
            "left",
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = stage(resolved.select(*by, "userid", component), "components")
    min_ids = labels.groupBy(*by, "component").agg(F.min("userid").alias("name"))
    relabelled = lookup(labels, min_ids, [*by, "component"]).select(
        *by, "userid", F.col("name").alias("component")
    )
    return stage(relabelled, "components")


def _choose_leaders(links: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Assign each vertex a leader: the vertex with the smallest hash among itself and its neighbours."""
    user_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in ("userid", "neighbour")
    )
    candidate = F.when(neighbour_hash < user_hash, F.col("neighbour")).otherwise(
        F.col("userid")
    )
    leader = F.min_by(candidate, F.least(user_hash, neighbour_hash)).alias("leader")
    return explode_link_endpoints(links, *by).groupBy(*by, "userid").agg(leader)


def _label_local_components(
    links: DataFrame, by: list[str], task_links: int
) -> DataFrame:
    """Label components independently within each chunk of up to roughly ``task_links`` links."""

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches, task_links):
            for key, graph in chunk.groupby(by) if by else [((), chunk)]:
                users, components = union_find(
                    graph["user_a"].to_numpy(), graph["user_b"].to_numpy()
                )
                yield pd.DataFrame(
                    {**dict(zip(by, key)), "userid": users, "component": components}
                )

    links = links.select(*by, "user_a", "user_b").where(
        F.col("user_a") != F.col("user_b")
    )
    return links.mapInPandas(
        label_partition, links.toDF(*by, "userid", "component").schema
    )


def _chunks(batches: Iterator[pd.DataFrame], chunk_size: int) -> Iterator[pd.DataFrame]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= chunk_size:
            yield pd.concat(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pd.concat(buffer)


def union_find(
    endpoints_a: np.ndarray, endpoints_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised union-find, returning the distinct vertex ids and the smallest id reachable from each."""
    ids, indices = np.unique(
        np.concatenate([endpoints_a, endpoints_b]), return_inverse=True
    )
    a, b = np.split(indices, 2)
    parent = np.arange(len(ids))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        unmerged = a != b
        a, b = a[unmerged], b[unmerged]
    return ids, ids[parent]
