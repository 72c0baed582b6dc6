"""Sinks for append-only streams: plain Parquet partitioned by UTC day.

Each batch adds files to its day partitions without reading earlier batches, so these sinks can run indefinitely.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)
from pyspark.sql.types import StructType

from crowdtopics.functions.times import utc_date
from crowdtopics.sources import files
from crowdtopics.sources.scratch import stage_with_metrics
from crowdtopics.sources.streams import StreamSource
from crowdtopics.streaming.batches import (
    create_batch_writer,
    checkpoint_path,
    run_streams,
)

_FINAL_REPORT_TIMEOUT_SECONDS = 60


def create_file_sink(
    stream: DataFrame, target: str, time_column: Column | str
) -> DataStreamWriter:
    """Configure Spark's built-in exactly-once Parquet sink, partitioned by the UTC day of ``time_column``."""
    writer = (
        stream.withColumn("day", utc_date(time_column))
        .writeStream.format("parquet")
        .partitionBy("day")
    )
    return writer.options(path=target, checkpointLocation=checkpoint_path(target))


def read_sink(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """Read all rows appended so far, selecting the columns in ``schema``."""
    return (
        spark.read.schema(schema)
        .parquet(*files.filter_existing_paths(spark, [target]))
        .select(*schema.names)
    )


def append_and_count(
    source: StreamSource,
    stream: DataFrame,
    target: str,
    time_column: str,
    report: Callable[[int], None],
) -> None:
    """Write a stream using ``create_file_sink``, and call ``report`` with the row count after each batch."""
    with _register_count_listener(source.spark, report) as name:
        run_streams(
            source,
            [
                create_file_sink(
                    stream.observe(name, F.count("*")), target, time_column
                ).queryName(name)
            ],
        )


def append_batches(
    source: StreamSource,
    stream: DataFrame,
    target: str,
    time_column: str,
    choose: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append ``complete(choose(batch))`` per micro-batch, for transformations the built-in sink does not support.

    ``complete`` may only add columns. Rows are stored with their ``batch_id``. Only the first batch of a run
    can be a replay; any of its rows that were written before the restart are skipped.
    """
    may_be_replay = files.exists(source.spark, checkpoint_path(target))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        df = choose(batch)
        if may_be_replay:
            df, metrics = stage_with_metrics(
                df,
                "repeated-batch",
                days=F.collect_set(utc_date(time_column).cast("string")),
            )
            partition_paths = files.filter_existing_paths(
                source.spark, (f"{target}/day={day}" for day in metrics["days"])
            )
            existing_df = source.spark.read.schema(
                f"{df.schema.toDDL()}, batch_id bigint"
            ).parquet(*partition_paths)
            df = df.exceptAll(
                existing_df.where(F.col("batch_id") == batch_id).drop("batch_id")
            )
            may_be_replay = False
        output_df = complete(df).withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "day": utc_date(time_column)}
        )
        output_df.write.partitionBy("day").mode("append").parquet(target)

    run_streams(
        source, [create_batch_writer(stream, checkpoint_path(target), write_batch)]
    )


class _CountListener(StreamingQueryListener):
    """Reports a query's observed row count. ``name`` identifies both the query and its observed metric."""

    def __init__(self, report: Callable[[int], None]) -> None:
        self.name = f"rows_{uuid.uuid4().hex}"
        self.ended = threading.Event()
        self._report = report
        self._run: uuid.UUID | None = None

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            self._run = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if metrics := event.progress.observedMetrics.get(self.name):
            self._report(metrics[0])

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run:
            self.ended.set()


@contextmanager
def _register_count_listener(
    spark: SparkSession, report: Callable[[int], None]
) -> Iterator[str]:
    listener = _CountListener(report)
    spark.streams.addListener(listener)
    try:
        yield listener.name
        # Listener events are ordered but asynchronous, so wait for termination to get the final count.
        listener.ended.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
    finally:
        spark.streams.removeListener(listener)
