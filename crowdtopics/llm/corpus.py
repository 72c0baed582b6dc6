"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.sources.readers import dataset_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table from a dataset directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, so other columns are pruned and cannot collide with intermediate ones."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text()
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for classifier training, selected and ordered by the hash of ``key``.

    The sample is independent of partitioning, and a prefilter passes only about ``2 * max_rows`` rows to the sort.
    """
    key_hash = F.xxhash64(key)
    candidates = df.where(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(key_hash, *df.columns).limit(max_rows)
