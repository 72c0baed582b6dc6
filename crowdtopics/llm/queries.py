"""Queries that run each operator with default settings on its full input table in a dataset directory.

Large outputs such as token ids and spans are reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.llm.corpus import read_corpus_table
from crowdtopics.llm.decontamination import find_contamination
from crowdtopics.llm.dedup.groups import find_near_duplicate_groups
from crowdtopics.llm.lm.model import score_documents, train_language_model
from crowdtopics.llm.privacy.detection import find_personal_data, train_tagger
from crowdtopics.llm.privacy.examples import generate_synthetic_examples
from crowdtopics.llm.quality.rules import assess_quality
from crowdtopics.llm.tokens.packing import pack_documents
from crowdtopics.llm.tokens.store import read_token_store, write_token_store
from crowdtopics.llm.webpages.extraction import extract_main_text, fit_block_classifier
from crowdtopics.sources.scratch import scratch_path


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return a summary row per document."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_corpus_table(spark, data_dir, "documents"), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model, holding out one seventh of the documents for evaluation, and score all documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = score_documents(
        documents, train_language_model(documents.where(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its training sequence id."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, the probability that it is good, and whether it is kept."""
    verdicts = assess_quality(read_corpus_table(spark, data_dir, "documents")).verdicts
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlaps = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the regex matches, plus all detected spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(
        documents, train_tagger(generate_synthetic_examples(documents))
    )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def serialize_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = map(count_base_spans, ("email", "ip", "card", "phone"))
    digest = F.sha2(serialize_spans("base_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, serialize_spans("spans").alias("spans")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
