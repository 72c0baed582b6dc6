"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing a result that is used more than once cuts its lineage, lets it survive the loss of any
executor, and tells the planner its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crowdtopics.session import session_settings
from crowdtopics.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_run_dirs: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    path = f"{_get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"
    cleanup_paths = _scoped_paths.get()
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return path


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame backed by the written files."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, label))


def stage_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute the named aggregate metrics in the same pass."""
    observed_df, observation = measure(rows, **metrics)
    return stage(observed_df, label), observation.get


def stage_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Stage ``rows`` and count them in the same pass."""
    staged_df, metrics = stage_with_metrics(rows, label, n_rows=F.count("*"))
    return staged_df, metrics["n_rows"]


def stage_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of a multi-step computation and clean up its intermediate data.

    Each step's shuffle files are deleted once its table is written. Those tables are deleted at the end.
    """
    path = scratch_path(spark, label)
    with scratch_scope(spark), session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


class IterationState:
    """The state table of an iterative job. Disk usage does not grow with the number of iterations."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._made: str | None = None

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``stage_with_metrics``, but also delete the previous iteration's table, invalidating its DataFrame."""
        observed_df, observation = measure(rows, **metrics)
        path = scratch_path(rows.sparkSession, self._label)
        staged_df = _write_and_read(observed_df, path)
        if self._made:
            files.remove(rows.sparkSession, self._made)
        self._made = path
        return staged_df, observation.get


def measure(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an ``Observation`` that computes the named aggregates when the returned DataFrame is written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        observation,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    DataFrames backed by them become unreadable, so publish or collect results inside the block.
    """
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            files.remove(spark, path)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_run_dir(spark: SparkSession) -> str:
    """Return this run's directory under the shared scratch root, creating it on first use."""
    key = (spark.sparkContext.applicationId, _get_scratch_root(spark))
    if key not in _run_dirs:
        app_id, scratch_root = key
        _run_dirs[key] = f"{scratch_root}/crowdtopics-{app_id}-{uuid.uuid4().hex[:8]}"
        files.make_folder(spark, _run_dirs[key], temporary=True)
    return _run_dirs[key]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode all tasks run on this machine, so the local temp directory is sufficient.
    return f"file:{tempfile.gettempdir()}"
