"""File system utilities for any Hadoop-compatible file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist. Reading partitions by path avoids listing the whole table."""
    return [path for path in paths if exists(spark, path)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in ``directory`` that match a glob pattern, or ``[]`` if it is not a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def rename_atomically(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Atomically rename a fully written directory to ``target_path``, which must not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target_path)
    if fs.exists(hadoop_path):
        raise FileExistsError(target_path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source_path)[1], hadoop_path):
        raise OSError(f"could not rename {source_path} to {target_path}")


def make_folder(spark: SparkSession, path: str, temporary: bool = False) -> None:
    """Create a directory. If ``temporary`` is set, it is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path`` if it exists. Intended for directories created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
