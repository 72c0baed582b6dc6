"""Helpers for the post and profile stores, which can be initialized from plain Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtopics.sources.readers import read_table
from crowdtopics.sources.tables import Table

IMPORT_TAG = "import"


def read_store_or_initial(
    store: Table, schema: StructType, initial_path: str | None = None
) -> DataFrame:
    """Read the store, falling back to the table at ``initial_path`` if the store has no commits."""
    if not store.parts and initial_path is None:
        raise FileNotFoundError(
            f"{store.path} is not a store yet; give a table to start it from"
        )
    return read_table(store.spark, store.path if store.parts else initial_path, schema)


def initialize_store(store: Table, initial_path: str | None) -> Table:
    """Copy the table at ``initial_path`` into the store if the store has no commits."""
    if initial_path is not None and not store.parts:
        store.replace(read_table(store.spark, initial_path, store.schema), IMPORT_TAG)
    return store


def last_id(store: Table, id_column: str) -> int:
    """Return the maximum ID, or 0 if empty. IDs increase with each write, so only the last non-empty part is read."""
    latest_parts = [part for part in store.current_parts() if part.n_rows][-1:]
    return (
        store.read_parts(latest_parts).agg(F.max(id_column)).first()[0]
        if latest_parts
        else 0
    )
