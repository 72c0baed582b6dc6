"""Deduplication across micro-batches using Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    stream: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with ``aggregates`` over its rows in that batch.

    Unlike ``dropDuplicates``, this pre-aggregates before the shuffle, so a hot key shuffles only one row
    per task, and the caller controls which of the first batch's rows is kept. It relies on
    ``current_timestamp()`` returning the batch timestamp, which is unchanged when a batch is replayed.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(*key_columns)
        .agg(is_new, *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )
