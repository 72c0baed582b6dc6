"""Streaming file I/O from tasks through Arrow's file systems, for formats that Spark cannot read or write.

Each task attempt writes to unique file names and emits them as rows. Spark commits the rows of only one
attempt, so the resulting manifest lists each completed file exactly once, even after executor failures.
Readers use the manifest and never see orphaned files from failed attempts.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from crowdtopics.sources import files


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that must not exist yet, and return its fully qualified URI for use in tasks."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    files.make_folder(spark, path)
    return files.qualify_path(spark, path)


def make_attempt_filename(stem: str, extension: str) -> str:
    """Return a file name that sorts by ``stem`` and is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex[:12]}.{extension}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for buffered writing."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def repartition_files(manifest: DataFrame) -> DataFrame:
    """Repartition a file manifest evenly. Its rows are so small that Spark would otherwise use a single task."""
    return manifest.repartition(
        int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
