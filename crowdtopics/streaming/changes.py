"""Change logs for streaming jobs, stored as plain partitioned Parquet and aggregated on read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crowdtopics.sources import files
from crowdtopics.sources.streams import StreamSource
from crowdtopics.sources.tables import Table
from crowdtopics.streaming.batches import (
    create_batch_writer,
    checkpoint_path,
    run_streams,
)
from crowdtopics.streaming.sinks import read_sink

_BATCHES_PER_FOLDER = 1000


class ChangeLog:
    """An append-only log in which each row records the ``batch_id`` that wrote it."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        if Table(spark, path).parts:
            raise ValueError(
                f"{path} holds numbered writes, not plain changes; give the stream a new target"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._may_be_repeat = True

    def read(self) -> DataFrame:
        """Read all changes in the log."""
        return self._stored(self.path).drop("batch_id")

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the changes written by batches before ``batch_id``."""
        return (
            self._stored(self.path).where(F.col("batch_id") < batch_id).drop("batch_id")
        )

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, which must be identical if the batch is retried.

        Only the first batch of a run can be a retry. Any rows it wrote before the restart are skipped.
        """
        partition_path = f"{self.path}/batch_group={batch_id // _BATCHES_PER_FOLDER}"
        output_df = changes_df.select(*self.schema.names)
        if self._may_be_repeat and files.exists(self.spark, partition_path):
            output_df = output_df.exceptAll(
                self._stored(partition_path)
                .where(F.col("batch_id") == batch_id)
                .drop("batch_id")
            )
        output_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(partition_path)
        self._may_be_repeat = False

    def follow(
        self,
        source: StreamSource,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``write_batch(batch_df, batch_id)`` for each micro-batch, checkpointing inside this log's directory."""
        run_streams(
            source,
            [create_batch_writer(stream_df, checkpoint_path(self.path), write_batch)],
        )

    def _stored(self, directory: str) -> DataFrame:
        return read_sink(
            self.spark,
            directory,
            StructType([*self.schema, StructField("batch_id", LongType())]),
        )
