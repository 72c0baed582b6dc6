"""Batch readers. Inputs are read with a declared schema, never an inferred one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdtopics.sources import schemas
from crowdtopics.sources.tables import Table


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read plain Parquet or a ``Table`` after validating it against ``schema``.

    Without validation, Spark would read a missing column as nulls and the job would publish incorrect results.
    """
    table = Table(spark, path)
    data_paths = [table.folder(part) for part in table.current_parts()] or [path]
    schemas.validate_schema(spark.read.parquet(data_paths[0]).schema, schema, path)
    return spark.read.schema(schema).parquet(*data_paths).select(*schema.names)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in a dataset directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a dataset directory."""
    return spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def read_message_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read text files laid out as ``<path>/<board>/<message id>``, with one message row per file.

    If the file name without its extension is not numeric, a hash of the name is used as the message ID.
    """
    # Use binaryFile because the text reader skips empty files.
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    path_segments = F.split("path", "/")
    file_name = F.element_at(path_segments, -1)
    return files_df.select(
        F.coalesce(
            F.substring_index(file_name, ".", 1).try_cast("bigint"),
            F.xxhash64(file_name),
        ).alias("message_id"),
        F.element_at(path_segments, -2).alias("board"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )
