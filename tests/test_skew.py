"""Tests that skew-handling operators return correct results and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from crowdtopics.operators.skew import (
    fits_broadcast,
    get_latest_per_key,
    lookup,
    repeated_join,
    with_running_total,
    get_top_k_per_group,
)
from crowdtopics.session import session_settings
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows

N_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and some keys are null."""
    value = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    key = F.nullif(value % 500, F.lit(7))
    return spark.range(0, N_ROWS, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def names(spark):
    return spark.range(0, 500, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, names, no_broadcast, how):
    assert collect_sorted_rows(
        lookup(skewed, names, ["key"], how)
    ) == collect_sorted_rows(skewed.join(names, "key", how))


def test_salted_lookup_supports_map_columns_and_dotted_column_names(
    skewed, names, no_broadcast
):
    df = skewed.select(
        "*",
        F.create_map(F.lit("a"), "value").alias("notes"),
        F.lit(1).alias("odd.name"),
    )
    joined_df = lookup(df, names, ["key"], "left")
    assert (
        joined_df.columns == [*df.columns, "name"]
        and joined_df.where("notes.a = value").count() == N_ROWS
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, names, no_broadcast
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts_df = (
            lookup(skewed, names, ["key"], "left")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert max(row["count"] for row in partition_counts_df.collect()) < N_ROWS / 4


def test_chained_lookups_do_not_recompute_first_join(
    spark, skewed, names, no_broadcast
):
    n_joined = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_joined.add(len(batch))
            yield batch

    first_join_df = lookup(skewed, names, ["key"], "left")
    second_join_df = lookup(
        first_join_df.mapInArrow(count_rows, first_join_df.schema),
        names.toDF("value", "other"),
        ["value"],
        "left",
        skewed,
    )
    assert len(second_join_df.toArrow()) == n_joined.value == N_ROWS


def test_repeated_join_returns_same_rows_after_cache_eviction(
    spark, skewed, names, no_broadcast
):
    expected = collect_sorted_rows(skewed.join(names, "key"))
    with repeated_join(skewed, ["key"]) as join:
        assert collect_sorted_rows(join(names)) == expected
        spark.catalog.clearCache()
        assert collect_sorted_rows(join(names)) == expected


def test_fits_broadcast_rejects_small_estimate_derived_from_large_input(spark):
    exploded_df = (
        spark.range(10**9).limit(1).select(F.explode(F.sequence(F.lit(0), "id")))
    )
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(exploded_df)


def test_lookup_joins_small_input_to_large_table(spark):
    lookup_df = spark.range(2_000_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    keys_df = make_dataframe(spark, "key bigint", [(5,), (5,), (-1,), (None,)])
    assert collect_sorted_rows(lookup(keys_df, lookup_df, ["key"], "left")) == [
        (None, None),
        (-1, None),
        (5, -5),
        (5, -5),
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(6000).withColumn("group", F.least(F.col("id") % 100, F.lit(1)))
    ids_by_group = {
        group: [n for n in reversed(range(6000)) if min(n % 100, 1) == group]
        for group in (0, 1)
    }
    expected = [
        (group, rank, n)
        for group, ids in ids_by_group.items()
        for rank, n in enumerate(ids[:k], start=1)
    ]
    assert (
        collect_sorted_rows(
            get_top_k_per_group(df, ["group"], [F.desc("id")], k), "group", "rank", "id"
        )
        == expected
    )


def test_latest_per_key_preserves_null_values_and_ranks_null_sort_keys_lowest(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, None, "x"), (2, None, "y")]
    df = make_dataframe(spark, "key int, time int, value string", rows)
    assert collect_sorted_rows(get_latest_per_key(df, ["key"], ["time"])) == [
        (1, 2, None),
        (2, None, "y"),
    ]


def test_running_total_accumulates_across_periods(spark):
    totals_df = with_running_total(
        spark.range(50), "id", F.floor(F.col("id") / 7), "id", "total"
    )
    assert collect_sorted_rows(totals_df) == [(n, n * (n + 1) // 2) for n in range(50)]
