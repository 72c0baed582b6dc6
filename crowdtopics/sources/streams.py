"""Streaming sources. Each provides a streaming DataFrame and controls how long the job runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crowdtopics.sources import files
from crowdtopics.sources.schemas import validate_schema
from crowdtopics.sources.scratch import scratch_path

LIVE_INTERVAL = "1 second"
MAX_BATCH_BYTES = 64 << 30
_POLL_SECONDS = 0.1
_EMPTY_SOURCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class StreamSource(Protocol):
    """Interface for the input of a streaming job."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return the streaming DataFrame."""

    def trigger(self) -> dict[str, Any]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""

    def wait(
        self, queries: Sequence[StreamingQuery], should_stop: Callable[[], bool]
    ) -> None:
        """Block until the queries have consumed all input or ``should_stop()`` returns true."""


@dataclass
class FolderSource:
    """Streams the Parquet, JSON or text files that a collector writes to a directory, oldest first.

    The job polls for new files every ``interval`` until it is stopped. With ``interval=None`` it
    terminates after processing the available files. A backlog is processed in micro-batches of
    approximately ``max_batch_bytes``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    interval: str | None = LIVE_INTERVAL
    max_batch_bytes: int = MAX_BATCH_BYTES
    file_format: str = "parquet"

    def check_schema(self) -> None:
        """Raise ``SchemaError`` if the existing Parquet files do not match the declared schema."""
        if self.file_format != "parquet":
            return
        try:
            actual_schema = (
                self.spark.read.option("recursiveFileLookup", True)
                .parquet(self.path)
                .schema
            )
        except AnalysisException as error:
            if error.getCondition() != _EMPTY_SOURCE_ERROR:
                raise
        else:
            validate_schema(actual_schema, self.schema, self.path)

    def read(self) -> DataFrame:
        path = self.path
        if files.is_file(self.spark, path):
            # Spark only streams from directories and globs, so convert a single file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        return reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes
        ).load(path)

    def trigger(self) -> dict[str, Any]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def wait(
        self, queries: Sequence[StreamingQuery], should_stop: Callable[[], bool]
    ) -> None:
        while active_queries := [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]:
            if should_stop() and not any(
                query.status["isTriggerActive"] for query in active_queries
            ):
                break


class ReplaySource:
    """Replays a saved log as a stream, in timestamp order.

    Batches are split at the approximate ``quantiles`` of ``time_column``; rows within the same second
    always stay in one batch. Each batch is generated only when the job is ready for it: it is written in
    parallel, then atomically moved into the watched directory. A job restarted with the same instance
    resumes where it stopped.
    """

    def __init__(
        self,
        log: DataFrame,
        time_column: str,
        quantiles: Sequence[float] = (1 / 3, 2 / 3),
    ) -> None:
        self.spark = log.sparkSession
        self._folder = scratch_path(self.spark, "replay")
        self._inbox = f"{self._folder}/inbox"
        self._schema = log.schema
        self._batches = enumerate(_split_by_time(log, time_column, quantiles))
        files.make_folder(self.spark, self._inbox)

    def read(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._inbox)

    def trigger(self) -> dict[str, Any]:
        return {"processingTime": "0 seconds"}

    def wait(
        self, queries: Sequence[StreamingQuery], should_stop: Callable[[], bool]
    ) -> None:
        while True:
            for query in queries:
                query.processAllAvailable()
            if should_stop() or not self._deliver_next():
                break

    def _deliver_next(self) -> bool:
        batch_index, batch_df = next(self._batches, (None, None))
        if batch_df is None:
            return False
        pending_path = f"{self._folder}/pending/{batch_index}"
        batch_df.write.parquet(pending_path)
        files.rename_atomically(
            self.spark, pending_path, f"{self._inbox}/{batch_index}"
        )
        return True


def _split_by_time(
    log: DataFrame, time_column: str, quantiles: Sequence[float]
) -> Iterator[DataFrame]:
    """Split a log at timestamp quantiles, using filters that can be pushed down to skip Parquet row groups."""
    timestamp = F.col(time_column)
    boundaries = (
        log.agg(
            F.percentile_approx(F.unix_seconds(timestamp), list(quantiles))
        ).first()[0]
        if quantiles
        else None
    )
    for start, end in pairwise([None, *sorted(set(boundaries or [])), None]):
        batch_df = (
            log
            if start is None
            else log.where(timestamp >= F.timestamp_seconds(F.lit(start)))
        )
        yield (
            batch_df
            if end is None
            else batch_df.where(timestamp < F.timestamp_seconds(F.lit(end)))
        )
