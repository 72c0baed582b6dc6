"""Helper for comparing a corpus query's result with its reference SQL."""

from pyspark.sql import DataFrame

from tests.helpers import assert_matches_sql


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_matches_sql(df, sql, data_dir, tables=("documents", "benchmark"))
