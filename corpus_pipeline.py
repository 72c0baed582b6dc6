"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes the full
output of the previous stage. Results are materialized as Parquet and read back to avoid recomputation.

Every stage except the last preserves the columns of ``docs``. Rows with null or empty text are dropped by
the first stage; the other stages pass them through unchanged. Duplicate rows are removed by the second stage.
Rows with a null id are processed normally but never treated as duplicates. Text is never truncated, and
empty input produces empty output. See the operators for details.

    python corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.llm.corpus import read_corpus_table
from crowdtopics.llm.decontamination import drop_contaminated
from crowdtopics.llm.dedup.groups import drop_near_duplicates
from crowdtopics.llm.privacy.detection import redact_personal_data, train_tagger
from crowdtopics.llm.privacy.examples import generate_synthetic_examples
from crowdtopics.llm.quality.rules import drop_low_quality
from crowdtopics.llm.tokens.packing import pack_documents
from crowdtopics.session import build_session
from crowdtopics.sources.scratch import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and recompute ``n_chars`` if present. No documents are dropped."""
    redacted = redact_personal_data(
        docs, train_tagger(generate_synthetic_examples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into training sequences, each with its token ids and their CRC32 checksum."""
    sequences = pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    leading_cols = ["doc_id", "start", "length", "ids_crc32"]
    return sequences.select(*leading_cols, *sequences.drop(*leading_cols).columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's documents and return the training sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_result(spark, name, partial(stage_fn, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, with a subfolder per length"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.partitionBy("length").parquet(
        arguments.output
    )
