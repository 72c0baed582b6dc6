"""Build stop lists, term statistics, vocabularies and count vectors from text.

``documents`` is any DataFrame with one row per text and a ``tokens`` column, as produced by ``with_tokens``.
``stop_list`` is a DataFrame with a single ``term`` column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.text import is_token, tokenize, trim_white_space
from crowdtopics.operators.skew import fits_broadcast, lookup, get_top_k_per_group
from crowdtopics.sources.stop_words import BASE_LIST

_SKETCH_GROUPS = 256


@dataclass(frozen=True)
class TextRules:
    """Text preprocessing settings for a topic modeling job.

    ``job`` selects the job-specific stop words. The vocabulary is the ``max_terms`` most frequent terms
    that appear in at least ``min_documents`` documents. ``drop_leading_block`` is meant for texts that
    start with a header; when it is set, a text without a blank line yields no terms.
    """

    job: str
    max_terms: int
    min_documents: int
    drop_leading_block: bool = True


COMMUNITY_TEXT_RULES = TextRules("community", max_terms=1000, min_documents=1)
GLOBAL_TEXT_RULES = TextRules("global", max_terms=10000, min_documents=5)


def build_stop_list(stop_words: DataFrame, job: str = BASE_LIST) -> DataFrame:
    """Return the base and ``job``-specific stop words, trimmed, lowercased and deduplicated."""
    return (
        stop_words.where(F.col("list_name").isin(BASE_LIST, job))
        .select(F.lower(trim_white_space("word")).alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


def describe_stop_list(stop_words: DataFrame, job: str) -> DataFrame:
    """Return a job's stop list, flagging the words that can match a token."""
    return build_stop_list(stop_words, job).select(
        F.lit(job).alias("job"),
        F.col("term").alias("word"),
        is_token("term").alias("can_match"),
    )


def with_tokens(
    df: DataFrame, text_col: str, drop_leading_block: bool = False
) -> DataFrame:
    """Tokenize ``text_col`` and replace it with a ``tokens`` column."""
    return df.withColumn("tokens", tokenize(text_col, drop_leading_block)).drop(
        text_col
    )


def remove_stop_words(
    documents: DataFrame, stop_list: DataFrame, key: str
) -> DataFrame:
    """Add a ``terms`` column of tokens without stop words, preserving order. ``key`` is the document ID column.

    Uses ``StopWordsRemover`` if the stop list is small enough to broadcast, and falls back to a join otherwise.
    """
    if fits_broadcast(stop_list):
        words = stop_list.toArrow()["term"].to_pylist()
        remover = StopWordsRemover(
            inputCol="tokens", outputCol="terms", stopWords=words, caseSensitive=True
        )
        return remover.transform(documents)
    tokens = documents.select(key, F.explode(F.array_distinct("tokens")).alias("term"))
    matches = (
        lookup(tokens, stop_list, ["term"])
        .groupBy(key)
        .agg(F.collect_list("term").alias("stopped"))
    )
    terms = F.filter(
        "tokens", lambda token: ~F.array_contains("stopped", token).eqNullSafe(True)
    )
    return (
        documents.join(matches, key, "left").withColumn("terms", terms).drop("stopped")
    )


def compute_term_frequencies(
    documents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's occurrence count ``n`` and document frequency ``df``, grouped by ``group_cols``.

    A term's first occurrence in a document is detected within the row, so both metrics are simple sums
    and no document IDs are shuffled.
    """
    occurrences = documents.select(
        *group_cols, F.sort_array("tokens").alias("tokens")
    ).select("*", F.posexplode_outer("tokens").alias("position", "term"))
    is_first = ~F.get("tokens", F.col("position") - 1).eqNullSafe(F.col("term"))
    return (
        occurrences.where(F.col("term").isNotNull())
        .groupBy(*group_cols, "term")
        .agg(F.count("*").alias("n"), F.count_if(is_first).alias("df"))
    )


def compute_term_statistics(documents: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Count occurrences, documents and distinct users for each token, and flag stop words."""
    return (
        compute_term_frequencies(documents, ["userid"])
        .groupBy("term")
        .agg(
            F.sum("n").alias("n"),
            F.sum("df").alias("df"),
            F.count("*").alias("n_users"),
        )
        .join(stop_list.withColumn("is_stop_word", F.lit(True)), "term", "left")
        .fillna({"is_stop_word": False})
    )


def compute_content_term_frequencies(
    documents: DataFrame, stop_list: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute term frequencies excluding stop words, which are cheaper to drop after aggregation."""
    return lookup(
        compute_term_frequencies(documents, group_cols),
        stop_list,
        ["term"],
        "left_anti",
    )


def vocabulary(
    documents: DataFrame,
    stop_words: DataFrame,
    rules: TextRules,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the vocabulary for the corpus, or for each group, indexed from 0 by descending frequency.

    Ties are broken by term, so the indexes do not depend on the input partitioning.
    """
    frequencies = compute_content_term_frequencies(
        documents, build_stop_list(stop_words, rules.job), group_cols
    )
    candidates = frequencies.where(F.col("df") >= rules.min_documents)
    ranked = get_top_k_per_group(
        candidates, group_cols, [F.desc("n"), F.asc("term")], rules.max_terms
    )
    return ranked.select(
        *group_cols, "term", (F.col("rank") - 1).alias("term_index"), "n", "df"
    )


def collect_vocabulary(
    documents: DataFrame, stop_words: DataFrame, rules: TextRules
) -> list[str]:
    """Collect the corpus vocabulary to the driver in index order (at most ``rules.max_terms`` terms)."""
    indexed_terms = vocabulary(documents, stop_words, rules).select(
        "term", "term_index"
    )
    return indexed_terms.toArrow().sort_by("term_index")["term"].to_pylist()


def with_features(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``tokens`` with ``features``, a sparse ML vector of token counts over the vocabulary ``terms``."""
    # CountVectorizerModel rejects an empty vocabulary. Tokens are never empty, so '' is a safe placeholder.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(terms) or [""], "tokens", "features"
    )
    return vectorizer.transform(documents).withMetadata("features", {}).drop("tokens")


def with_term_counts(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``tokens`` with ascending ``term_indexes`` into ``terms`` and their ``term_counts``."""
    vectors = with_features(documents, terms).withColumn(
        "features", F.unwrap_udt("features")
    )
    return vectors.withColumns(
        {
            "term_indexes": F.col("features.indices"),
            "term_counts": F.col("features.values").cast("array<int>"),
        }
    ).drop("features")


def approx_frequent_terms(
    documents: DataFrame, stop_list: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Estimate in a single pass which terms make up at least ``min_share`` of all ``n_total`` occurrences.

    Tasks shuffle fixed-size frequent-item sketches instead of their full vocabularies. A sketch with
    ``m`` counters has an error of at most ``3.5 / m`` of the total, here a quarter of ``min_share``, so
    every term that reaches ``min_share`` is returned and no term below half of it is.
    """
    n_counters = math.ceil(14 / min_share)
    tokens = documents.select(F.explode_outer("tokens").alias("term")).where(
        F.col("term").isNotNull()
    )
    # Merge the sketches in two stages so that no single task receives one from every input split.
    sketches = (
        lookup(tokens, stop_list, ["term"], "left_anti")
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("term"), F.lit(n_counters)
            ).alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Spark cannot merge zero sketches. Group by a constant so that empty input produces no group to merge.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(n_counters)
        ).alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return merged.select(
        F.inline(top_terms).alias("term", "approx_n"), "n_total"
    ).where(F.col("approx_n") >= 0.75 * min_share * F.col("n_total"))
