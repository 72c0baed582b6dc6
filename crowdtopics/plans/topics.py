"""Queries that fit, apply and evaluate topic models. Topic terms and proportions depend on the random seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.jobs import topics
from crowdtopics.jobs.communities import publish_community_topics
from crowdtopics.operators import community_text
from crowdtopics.operators.terms import GLOBAL_TEXT_RULES, collect_vocabulary
from crowdtopics.operators.topics import drift, evaluation
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.plans import inputs
from crowdtopics.sources.readers import dataset_path, load
from crowdtopics.sources.scratch import scratch_path

# Hold out one in N users with all their statuses, so no text leaks between the training and holdout sets.
_HOLDOUT_MODULUS = 5


def community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the follower graph and fit ten topics to each community's statuses."""
    posts_path = dataset_path(data_dir, "stored_posts")
    profiles_path = dataset_path(data_dir, "profiles")
    stop_words = load(spark, data_dir, "stop_words")
    return publish_community_topics(
        spark, posts_path, profiles_path, stop_words, scratch_path(spark, "communities")
    )


def community_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per community, topic and term, with the term weight and topic proportion."""
    profiles = load(spark, data_dir, "profiles")
    stop_words = load(spark, data_dir, "stop_words")
    return community_text.fit_community_topic_terms(
        inputs.members(spark, data_dir), profiles, stop_words
    )


def global_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to all stored statuses and publish each topic's top five terms by weight."""
    model = topics.fit_topics(*_load_status_inputs(spark, data_dir))
    return topics.publish_topics(spark, model, scratch_path(spark, "topics"))


def forum_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics to the forum message bodies and publish each topic's top five terms by weight."""
    model = topics.fit_topics(*_load_forum_inputs(spark, data_dir))
    return topics.publish_topics(spark, model, scratch_path(spark, "topics"))


def profile_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the global topic mixture and dominant topic of each stored status."""
    return topics.publish_mixtures(
        *_load_status_inputs(spark, data_dir), scratch_path(spark, "topics")
    )


def community_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare communities on a shared set of topics by averaging their members' topic mixtures."""
    profiles = load(spark, data_dir, "profiles")
    stop_words = load(spark, data_dir, "stop_words")
    members = inputs.members(spark, data_dir)
    return topics.publish_community_mixtures(
        members, profiles, stop_words, scratch_path(spark, "topics")
    )


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the topic count (5, 10 or 20) by evaluating each model on the statuses of held-out users."""
    corpus, stop_words = _load_status_inputs(spark, data_dir)
    documents = corpus.documents()
    vocabulary = collect_vocabulary(documents, stop_words, GLOBAL_TEXT_RULES)
    is_held_out = F.col("userid") % _HOLDOUT_MODULUS == 0
    return evaluation.select_topic_count(
        documents, corpus.key, vocabulary, is_held_out, LdaSettings()
    )


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each global topic's coherence from the co-occurrence of its top terms."""
    corpus, stop_words = _load_status_inputs(spark, data_dir)
    return evaluation.compute_coherence(
        topics.fit_topics(corpus, stop_words), corpus.documents()
    )


def forum_topic_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate learned topics against board labels by counting messages per board and dominant topic."""
    corpus, stop_words = _load_forum_inputs(spark, data_dir)
    return evaluation.compute_board_agreement(
        topics.fit_topics(corpus, stop_words), corpus.documents()
    )


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics to each day's posts and match them across days to show which appear, persist, split or disappear."""
    daily_topics = drift.fit_daily_topics(
        load(spark, data_dir, "raw_posts"), load(spark, data_dir, "stop_words")
    )
    return drift.match_across_days(daily_topics)


def _load_status_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[topics.Corpus, DataFrame]:
    return topics.build_status_corpus(load(spark, data_dir, "profiles")), load(
        spark, data_dir, "stop_words"
    )


def _load_forum_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[topics.Corpus, DataFrame]:
    return topics.messages(load(spark, data_dir, "forum_messages")), load(
        spark, data_dir, "stop_words"
    )
