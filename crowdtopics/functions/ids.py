"""Surrogate key generation for rows added to a store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_MAX_PARTITIONS = 1 << 22


def generate_ids_after(last_id: int) -> Column:
    """Generate unique, non-consecutive ids greater than ``last_id`` without a shuffle or a count.

    Ids are interleaved across partitions, so the range consumed depends on the number of rows written
    and a store can support billions of small appends.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return position * _MAX_PARTITIONS + F.spark_partition_id() + (last_id + 1)
