"""Save and load a model's arrays as a small Parquet table, on any file system that Spark supports."""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Write a new table with one row per array, serialized in NumPy's ``.npy`` format."""
    buffers = [io.BytesIO() for _ in arrays]
    for buffer, values in zip(buffers, arrays.values()):
        np.save(buffer, values, allow_pickle=False)
    table = pa.table(
        {"name": list(arrays), "array": [buffer.getvalue() for buffer in buffers]}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``, keyed by name."""
    return {
        name: np.load(io.BytesIO(content))
        for name, content in spark.read.parquet(path).collect()
    }
