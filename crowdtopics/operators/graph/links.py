"""Undirected graph representation used by the clustering and ranking operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.graph.edges import compute_degrees, build_undirected_links
from crowdtopics.operators.skew import find_hot_keys, lookup
from crowdtopics.sources.scratch import stage


class LinkGraph:
    """A graph with lazily computed, cached links and vertex degrees. Edges must not contain self-loops.

    The ``by`` columns identify independent graphs, such as one per day. All graphs are processed in the
    same Spark jobs, and results retain these columns.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str] = ()) -> None:
        self._edges = edges
        self._hubs: pa.Table | None = None
        self.by = list(by)

    @cached_property
    def links(self) -> DataFrame:
        """Undirected links, one row per pair ``user_a < user_b``."""
        return stage(build_undirected_links(self._edges, self.by), "links")

    @cached_property
    def users(self) -> DataFrame:
        """One row per linked ``userid``, with its ``degree``, ``in_degree`` and ``out_degree``."""
        return stage(compute_degrees(self.links, self.by), "degrees")

    def hubs(self) -> pa.Table:
        """Return the hot keys to split in joins on a link endpoint, computed once from the vertex degrees."""
        if self._hubs is None:
            self._hubs = find_hot_keys(self.users, [*self.by, "userid"], "degree")
        return self._hubs

    def follows(self) -> DataFrame:
        """Return the distinct directed edges ``(src, dst)``."""
        directions = F.stack(
            F.lit(2), "user_a", "user_b", "n_a_to_b", "user_b", "user_a", "n_b_to_a"
        )
        return (
            self.links.select(*self.by, directions.alias("src", "dst", "n"))
            .where(F.col("n") > 0)
            .drop("n")
        )


def join_on_endpoints(
    links: DataFrame,
    user_attributes: DataFrame,
    column: str,
    by: Sequence[str] = (),
    how: str = "inner",
    hot: Callable[[], pa.Table] | None = None,
) -> DataFrame:
    """Join ``column`` from ``user_attributes`` onto both link endpoints, as ``<column>_a`` and ``<column>_b``."""
    joined = links
    for suffix in "ab":
        values = user_attributes.select(*by, "userid", column).toDF(
            *by, f"user_{suffix}", f"{column}_{suffix}"
        )
        joined = lookup(
            joined, values, [*by, f"user_{suffix}"], how, origin=links, hot=hot
        )
    return joined
