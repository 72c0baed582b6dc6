"""End-to-end pipeline: ingest the stream, attach followers, collect profiles, find communities and topics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crowdtopics.jobs.communities import publish_community_topics
from crowdtopics.jobs.enrichment import collect_profiles, enrich_posts
from crowdtopics.operators.graph.similarity import DEFAULT_THRESHOLD
from crowdtopics.operators.terms import COMMUNITY_TEXT_RULES, TextRules
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources import schemas
from crowdtopics.sources.readers import dataset_path, load, read_table
from crowdtopics.sources.stores import initialize_store
from crowdtopics.sources.streams import FolderSource
from crowdtopics.sources.tables import Table
from crowdtopics.streaming.ingest import collect_posts

_log = logging.getLogger(__name__)

# Stages in execution order, mapped to the inputs they read in addition to the two stores.
STAGES = {
    "ingest": ["raw_posts"],
    "followers": ["follower_lists"],
    "profiles": ["user_lookups"],
    "topics": ["stop_words"],
}


@dataclass(frozen=True)
class Pipeline:
    """End-to-end pipeline over the inputs in the dataset directory ``data_dir``.

    ``work_dir`` contains the ``posts`` and ``profiles`` stores, initialized from the dataset, and the
    ``communities`` output, in either layout supported by ``publish_community_topics``. Stages are
    idempotent, so an interrupted pipeline can safely be rerun.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    threshold: float = DEFAULT_THRESHOLD
    rules: TextRules = COMMUNITY_TEXT_RULES
    settings: LdaSettings = LdaSettings()
    as_rows: bool = False

    def run(self, stages: Sequence[str] = tuple(STAGES)) -> dict[str, dict[str, int]]:
        """Run the given stages in pipeline order and return the row counts for each."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; choose from {list(STAGES)}"
            )
        for name in [
            "stored_posts",
            "profiles",
            *(name for stage in stages for name in STAGES[stage]),
        ]:
            read_table(self.spark, self._input(name), schemas.DATASET_SCHEMAS[name])
        initialize_store(
            Table(self.spark, self._output("posts"), schemas.STORED_POSTS),
            self._input("stored_posts"),
        )
        initialize_store(
            Table(self.spark, self._output("profiles"), schemas.PROFILES),
            self._input("profiles"),
        )

        stage_fns = (
            self._ingest,
            self._attach_followers,
            self._collect_profiles,
            self._find_topics,
        )
        counts = {}
        for stage, stage_fn in zip(STAGES, stage_fns, strict=True):
            if stage in stages:
                counts[stage] = stage_fn()
                _log.info("stage %s: %s", stage, counts[stage])
        return counts

    def communities(self) -> DataFrame:
        """Read the last completed run's output: one row per community, or per member if ``as_rows`` is set."""
        return Table(
            self.spark,
            self._output("communities/members" if self.as_rows else "communities"),
        ).read()

    def _ingest(self) -> dict[str, int]:
        n_before = self._n_rows("posts")
        source = FolderSource(
            self.spark, self._input("raw_posts"), schemas.RAW_POSTS, interval=None
        )
        collect_posts(source, self._output("posts"))
        n_after = self._n_rows("posts")
        return {"appended": n_after - n_before, "total": n_after}

    def _attach_followers(self) -> dict[str, int]:
        return enrich_posts(
            self.spark, self._output("posts"), self._input("follower_lists")
        )

    def _collect_profiles(self) -> dict[str, int]:
        return collect_profiles(
            self.spark,
            self._output("posts"),
            self._output("profiles"),
            self._input("user_lookups"),
        )

    def _find_topics(self) -> dict[str, int]:
        publish_community_topics(
            self.spark,
            self._output("posts"),
            self._output("profiles"),
            load(self.spark, self.data_dir, "stop_words"),
            self._output("communities"),
            self.threshold,
            self.rules,
            self.settings,
            self.as_rows,
        )
        if self.as_rows:
            return {
                name: self._n_rows(f"communities/{name}")
                for name in ("members", "terms")
            }
        return {"communities": self._n_rows("communities")}

    def _input(self, name: str) -> str:
        return dataset_path(self.data_dir, name)

    def _output(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _n_rows(self, name: str) -> int:
        return sum(
            part.n_rows
            for part in Table(self.spark, self._output(name)).current_parts()
        )
