"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from __future__ import annotations

import inspect
import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.sources.readers import dataset_path
from crowdtopics.sources.schemas import DATASET_SCHEMAS


def on_every_dataset(test: Callable[..., None]) -> Callable[..., None]:
    """Run a test with the sample data, odd rows and no rows as its ``any_dir``.

    Spark jobs this small mostly wait, so the three runs go side by side.
    """

    def wrapper(datasets: dict[str, str], **fixtures: Any) -> None:
        with ThreadPoolExecutor(len(datasets)) as pool:
            futures = {
                name: pool.submit(test, any_dir=folder, **fixtures)
                for name, folder in datasets.items()
            }
        for name, future in futures.items():
            if error := future.exception():
                error.add_note(f"failed on {name}")
                raise error

    parameters = dict(inspect.signature(test).parameters)
    parameters["any_dir"] = parameters["any_dir"].replace(name="datasets")
    wrapper.__signature__ = inspect.Signature(list(parameters.values()))
    return wrapper


def query_arrow_table(
    sql: str, data_dir: str, tables: Iterable[str] = DATASET_SCHEMAS
) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = dataset_path(data_dir, name)
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return connection.sql(sql).to_arrow_table()


def query_rows(sql: str, data_dir: str) -> list[dict[str, Any]]:
    return query_arrow_table(sql, data_dir).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sorted_rows(selected_df.toArrow())


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = DATASET_SCHEMAS
) -> None:
    expected = query_arrow_table(sql, data_dir, tables)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if isinstance(value, list | tuple):
            return (1, [sort_key(item) for item in value])
        return (
            (0, 0)
            if value is None
            else (1, value.timestamp() if isinstance(value, datetime) else value)
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)
