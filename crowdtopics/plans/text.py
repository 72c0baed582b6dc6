"""Queries on words and hashtags: stop lists, tokens, vocabularies and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtopics.functions import text
from crowdtopics.jobs.topics import build_status_corpus
from crowdtopics.operators import community_text, hashtags, terms
from crowdtopics.operators.graph import spread
from crowdtopics.operators.posts import filter_posts
from crowdtopics.operators.terms import COMMUNITY_TEXT_RULES, GLOBAL_TEXT_RULES
from crowdtopics.plans import inputs
from crowdtopics.sources.readers import load


def stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each topic job's stop list from the base and job-specific stop words."""
    stop_words = load(spark, data_dir, "stop_words")
    community_stop_list = terms.describe_stop_list(stop_words, COMMUNITY_TEXT_RULES.job)
    return community_stop_list.unionByName(
        terms.describe_stop_list(stop_words, GLOBAL_TEXT_RULES.job)
    )


def strip_leading_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the header block (everything up to the first blank line) from each forum message."""
    messages = load(spark, data_dir, "forum_messages")
    return messages.select(
        "message_id", text.strip_leading_block("content").alias("body")
    )


def status_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every status and remove the stop words."""
    return terms.remove_stop_words(
        *_load_tokenised_statuses(spark, data_dir), key="profile_id"
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, documents and users per token, for tuning stop lists and vocabulary limits."""
    return terms.compute_term_statistics(*_load_tokenised_statuses(spark, data_dir))


def global_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indexed vocabulary for the global topic model."""
    documents = build_status_corpus(load(spark, data_dir, "profiles")).documents()
    return terms.vocabulary(
        documents, load(spark, data_dir, "stop_words"), GLOBAL_TEXT_RULES
    )


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each status to a sparse vector of term counts over the global vocabulary."""
    documents = (
        build_status_corpus(load(spark, data_dir, "profiles"))
        .documents()
        .drop("userid")
    )
    vocabulary = terms.collect_vocabulary(
        documents, load(spark, data_dir, "stop_words"), GLOBAL_TEXT_RULES
    )
    return terms.with_term_counts(documents, vocabulary)


def community_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary for each community from its members' statuses."""
    documents = _load_community_documents(spark, data_dir)
    return terms.vocabulary(
        documents,
        load(spark, data_dir, "stop_words"),
        COMMUNITY_TEXT_RULES,
        ["community"],
    )


def community_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's five most distinctive terms: those frequent in it and rare in the others."""
    stop_list = terms.build_stop_list(
        load(spark, data_dir, "stop_words"), COMMUNITY_TEXT_RULES.job
    )
    return community_text.get_distinctive_terms(
        _load_community_documents(spark, data_dir), stop_list
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in the post stream, as stop word candidates."""
    documents = terms.with_tokens(
        load(spark, data_dir, "raw_posts").select("text"), "text"
    )
    return terms.approx_frequent_terms(
        documents, terms.build_stop_list(load(spark, data_dir, "stop_words"))
    )


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtag pairs that co-occur in stored posts, with post and author counts for each pair."""
    return hashtags.compute_cooccurrence(load(spark, data_dir, "stored_posts"))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct followers each hashtag could reach through its authors."""
    return hashtags.approx_reach(load(spark, data_dir, "stored_posts"))


def _load_tokenised_statuses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all profiles with their full status tokenised, along with the global stop list."""
    documents = terms.with_tokens(
        load(spark, data_dir, "profiles").drop("hashtags"), "status"
    )
    return documents, terms.build_stop_list(
        load(spark, data_dir, "stop_words"), GLOBAL_TEXT_RULES.job
    )


def _load_community_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_text.build_community_documents(
        inputs.members(spark, data_dir), load(spark, data_dir, "profiles")
    )


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace hashtag propagation, returning each user's possible source and the root user of the cascade."""
    return spread.trace_hashtag_spread(
        filter_posts(load(spark, data_dir, "raw_posts")),
        inputs.load_stored_edges(spark, data_dir),
    )
