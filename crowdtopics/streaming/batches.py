"""Helpers for running streaming queries and writing tagged micro-batches to a table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crowdtopics.sources.scratch import scratch_scope
from crowdtopics.sources.streams import StreamSource
from crowdtopics.sources.tables import Table

# Defaults for options the session does not set. RocksDB keeps state on disk instead of the heap, and each batch
# checkpoints only a changelog. Row count tracking is disabled because it costs a read per write. No-data
# micro-batches are disabled, so expired state is evicted by the next batch with data.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_query_start_lock = threading.Lock()


def run_streams(
    source: StreamSource,
    writers: Sequence[DataStreamWriter],
    should_stop: Callable[[], bool] = lambda: False,
) -> None:
    """Run queries on one source concurrently until it is exhausted, a query fails, or ``should_stop()`` is true."""
    with ExitStack() as exit_stack:
        queries = []
        # A query copies the session config on start, so the defaults only need to apply during startup.
        with _query_start_lock, _use_state_store_conf(source.spark):
            for writer in writers:
                queries.append(writer.trigger(**source.trigger()).start())
                exit_stack.callback(queries[-1].stop)
        source.wait(queries, should_stop)


def create_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch(batch_df, batch_id)`` in a per-batch scratch scope."""

    def process_batch_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_in_scope)
        .option("checkpointLocation", checkpoint_dir)
    )


def checkpoint_path(table: str, stream_name: str = "stream") -> str:
    """Return a stream's checkpoint path, nested in its table so the two are always moved or reset together."""
    return f"{table}/_progress/{stream_name}"


def run_batches(
    source: StreamSource,
    stream_df: DataFrame,
    table: Table,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], object],
    should_stop: Callable[[], bool] = lambda: False,
) -> None:
    """Call ``write_batch(batch_df, tag)`` per micro-batch until the source is exhausted or ``should_stop()`` is true.

    ``write_batch`` must finish by writing to ``table`` with that tag. A batch retried after a failure has
    the same tag and the table commits each tag only once, which gives exactly-once semantics.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"{stream_name}.{batch_id}"
        if tag in table.parts:
            # The write will be skipped, but stateful operators must still execute to commit their state.
            batch_df.write.format("noop").mode("append").save()
        write_batch(batch_df, tag)

    run_streams(
        source,
        [
            create_batch_writer(
                stream_df, checkpoint_path(table.path, stream_name), process_batch
            )
        ],
        should_stop,
    )


def count_rows_written(table: Table, stream_name: str) -> int:
    """Return the number of rows the named stream has written to ``table`` across all runs."""
    return sum(
        part.n_rows
        for tag, part in table.parts.items()
        if tag.rpartition(".")[0] == stream_name
    )


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
