"""Tests that task failures and retries do not affect results or row counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from crowdtopics.functions.ids import generate_ids_after
from crowdtopics.operators.graph.components import connected_components
from crowdtopics.operators.skew import lookup
from crowdtopics.session import session_settings
from crowdtopics.sources.tables import Table
from tests import brute_force
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows


@pytest.fixture(autouse=True)
def small_arrow_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        yield


def fail_first_task_attempt(df):
    """Fail each task's first attempt after it emits its rows. Retries emit the batches in reverse order."""

    def inject_failure(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise RuntimeError("lost on purpose")
        yield from reversed(list(batches))

    return df.mapInArrow(inject_failure, df.schema)


def test_append_writes_rows_once_with_unique_ids_after_task_retry(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    part = table.append(
        fail_first_task_attempt(spark.range(0, 2000, numPartitions=4)).withColumn(
            "number", generate_ids_after(7)
        )
    )
    source_ids, generated_ids = zip(*collect_sorted_rows(table.read()), strict=True)
    assert source_ids == tuple(range(2000))
    assert part.n_rows == len(set(generated_ids)) == 2000 and min(generated_ids) > 7


def test_salted_join_preserves_rows_after_task_retry(spark, no_broadcast):
    skewed_df = spark.range(0, 45_000, numPartitions=4).withColumn(
        "key", F.greatest(F.col("id") % 30 - 10, F.lit(0))
    )
    names_df = spark.range(20).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert collect_sorted_rows(
        lookup(fail_first_task_attempt(skewed_df), names_df, ["key"])
    ) == collect_sorted_rows(skewed_df.join(names_df, "key"))


def test_connected_components_match_brute_force_after_task_retry(spark):
    edges = brute_force.generate_social_graph(seed=8, n_circles=40)[::3]
    flaky_edges_df = fail_first_task_attempt(
        make_dataframe(spark, "user_a bigint, user_b bigint", edges).repartition(2)
    )
    assert collect_sorted_rows(
        connected_components(flaky_edges_df, task_links=100)
    ) == brute_force.components(edges)
