"""Joins, rankings and running totals that stay parallel under heavy key skew.

Bots, celebrities and giant communities are normal in a social network, so the other operators
use these helpers instead of plain joins and windows over user or community ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.sources.scratch import stage

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 10_000
# Target size of each salt bucket, as a fraction of an average shuffle partition.
_SALT_BUCKET_FRACTION = 0.125
_RANKING_SALTS = 64


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` and everything that they are read from fit in ``spark.sql.autoBroadcastJoinThreshold``.

    The planner's estimate alone is no bound, because it overlooks the rows that ``explode`` adds.
    """
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    nodes = [plan, *map(leaves.apply, range(leaves.size()))]
    estimated_size, *input_sizes = (
        int(str(node.stats().sizeInBytes())) for node in nodes
    )
    return max(estimated_size, sum(input_sizes)) <= broadcast_threshold


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    origin: DataFrame | None = None,
    hot: Callable[[], pa.Table] | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    A small table is broadcast. If ``rows`` is small, as in a micro-batch, its join keys are broadcast
    to prefilter the table before the shuffle. Otherwise the hot keys are salted. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    When chaining lookups, pass the initial DataFrame as ``origin``; it must contain every join key in
    ``rows``. Its keys are inspected instead, to avoid recomputing earlier joins. If key counts are already
    available, pass ``hot``, a callable returning the result of ``find_hot_keys``, to skip sampling.
    """
    on = list(on)
    origin = rows if origin is None else origin
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    if fits_broadcast(origin):
        return rows.join(
            table.join(F.broadcast(origin.select(*on)), on, "left_semi"), on, how
        )
    return SaltedRows(rows, on, origin, hot and hot()).join(table, how)


class SaltedRows:
    """Rows salted so that shuffle joins distribute each hot key across several tasks.

    Each key gets salts in proportion to its fraction of the rows, and the other side is replicated once
    per salt. The fractions sum to one, so there are at most ``1 / _SALT_BUCKET_FRACTION`` hot keys per shuffle
    partition, which bounds the size of the hot key broadcast.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        origin: DataFrame | None = None,
        hot: pa.Table | None = None,
    ) -> None:
        self._on = self._join_on = list(on)
        self._rows = rows
        hot = (
            _estimate_hot_keys(rows if origin is None else origin, self._on)
            if hot is None
            else hot
        )
        self._hot = (
            F.broadcast(rows.sparkSession.createDataFrame(hot).toDF(*on, "_n_salts"))
            if len(hot)
            else None
        )
        if self._hot is not None:
            # The partition id spreads duplicate rows across salts. Unlike a random salt, it is stable on retry.
            salt_hash = (
                F.hash(*_get_hashable_columns(rows)).cast("bigint")
                + F.spark_partition_id()
            )
            self._rows = self._with_salt(rows, F.pmod(salt_hash, F.col("_n_salts")))
            self._join_on = [*on, "_salt"]

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted rows to ``table``, with the same semantics as ``lookup``."""
        if self._hot is not None:
            table = self._with_salt(
                table, F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
            )
        return self._rows.join(table, self._join_on, how).drop("_salt")

    @contextmanager
    def kept_in_join_order(self) -> Iterator[SaltedRows]:
        """Persist the rows, partitioned and sorted by join key, for all joins executed inside the block.

        This is only a cache: partitions on a lost executor are recomputed.
        """
        original_rows = self._rows
        self._rows = (
            original_rows.repartition(*self._join_on)
            .sortWithinPartitions(*self._join_on)
            .persist()
        )
        try:
            yield self
        finally:
            self._rows.unpersist()
            self._rows = original_rows

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(self._hot, self._on, "left").fillna(
            {"_n_salts": 1}
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_n_salts")


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a skew-aware inner join function for jobs that join the same ``rows`` to a new table each iteration."""
    if fits_broadcast(rows):
        yield lambda table: F.broadcast(rows).join(table, list(on))
    else:
        with SaltedRows(rows, on).kept_in_join_order() as salted:
            yield salted.join


def find_hot_keys(key_counts: DataFrame, on: Sequence[str], count_col: str) -> pa.Table:
    """Return the keys that need salting and their salt counts, given per-key row counts in ``count_col``."""
    n_buckets = (
        int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / _SALT_BUCKET_FRACTION
    )
    n_salts = F.ceil(
        F.col(count_col) * n_buckets / key_counts.agg(F.sum(count_col)).scalar()
    )
    frequent_keys = key_counts.where(F.col(count_col) >= _MIN_HOT_ROWS)
    return (
        frequent_keys.select(*on, n_salts.alias("_n_salts"))
        .where(F.col("_n_salts") > 1)
        .toArrow()
    )


def _estimate_hot_keys(rows: DataFrame, on: list[str]) -> pa.Table:
    sample = rows.select(*on).sample(fraction=_SAMPLE_FRACTION, seed=1)
    return find_hot_keys(
        sample.groupBy(*on).agg((F.count("*") / _SAMPLE_FRACTION).alias("_n")), on, "_n"
    )


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    """Return the quoted names of columns that can be hashed into a salt. Spark does not allow hashing maps."""
    return [
        f"`{name.replace('`', '``')}`"
        for name, dtype in rows.dtypes
        if "map<" not in dtype
    ]


def get_latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return rows.groupBy(*key_cols).agg(latest).select(*key_cols, "_latest.*")


def get_top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``group_cols`` is empty, with a 1-based ``rank``.

    No task sorts a whole group. For a small ``k``, Spark keeps only each task's local top rows before
    the shuffle; for a larger ``k``, each group is first ranked within salt buckets.
    """

    def select_top_k(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= k)

    if not group_cols:
        rows = rows.orderBy(*order_cols).limit(k)
    elif k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = select_top_k(
            rows,
            [
                *group_cols,
                F.pmod(F.xxhash64(*_get_hashable_columns(rows)), F.lit(_RANKING_SALTS)),
            ],
        )
    return select_top_k(rows, group_cols)


def with_running_total(
    rows: DataFrame, order_col: str, period: Column, value_col: str, total_col: str
) -> DataFrame:
    """Add ``total_col``, the running total of ``value_col`` ordered by the unique column ``order_col``.

    ``period`` must be non-decreasing in ``order_col`` and have a bounded number of rows per value, such as
    the date of a per-second timestamp. Periods are summed in parallel; only their totals go to a single task.
    """
    rows = stage(rows.withColumn("_period", period), "periods")
    prior_periods_window = Window.orderBy("_period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    period_offsets = (
        rows.groupBy("_period")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            "_period",
            F.coalesce(F.sum("_sum").over(prior_periods_window), F.lit(0)).alias(
                "_carried"
            ),
        )
    )
    running_window = (
        Window.partitionBy("_period")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(period_offsets, "_period")
        .withColumn(
            total_col, F.col("_carried") + F.sum(value_col).over(running_window)
        )
        .drop("_period", "_carried")
    )
