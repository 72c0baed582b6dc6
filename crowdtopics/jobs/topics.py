"""Jobs that fit a single topic model on an entire corpus.

Each job publishes ``<output>/model``, which the streaming jobs load, and ``<output>/topics``, the top
terms of the same model.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.operators import community_text
from crowdtopics.operators.terms import (
    GLOBAL_TEXT_RULES,
    TextRules,
    collect_vocabulary,
    with_tokens,
)
from crowdtopics.operators.topics.model import TopicModel, fit_model
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources.readers import read_table
from crowdtopics.sources.schemas import TOPIC_MODEL
from crowdtopics.sources.scratch import scratch_scope
from crowdtopics.sources.tables import publish


class Corpus(NamedTuple):
    """A DataFrame of documents with the names of its key and text columns."""

    rows: DataFrame
    key: str
    text: str

    def documents(self, rules: TextRules = GLOBAL_TEXT_RULES) -> DataFrame:
        """Return the rows with non-null text, replacing the text column with ``tokens``."""
        return with_tokens(
            self.rows.where(F.col(self.text).isNotNull()),
            self.text,
            rules.drop_leading_block,
        )


def build_status_corpus(profiles: DataFrame) -> Corpus:
    """Build a corpus from the statuses in the profile store."""
    return Corpus(
        profiles.select("profile_id", "userid", "status"), "profile_id", "status"
    )


def messages(forum_messages: DataFrame) -> Corpus:
    """Build a corpus with one document per message file."""
    return Corpus(forum_messages, "message_id", "content")


def fit_topics(
    corpus: Corpus,
    stop_words: DataFrame,
    rules: TextRules = GLOBAL_TEXT_RULES,
    settings: LdaSettings = LdaSettings(),
) -> TopicModel:
    """Build the corpus vocabulary and fit a topic model."""
    documents = corpus.documents(rules)
    with scratch_scope(documents.sparkSession):
        return fit_model(
            documents,
            corpus.key,
            collect_vocabulary(documents, stop_words, rules),
            settings,
        )


def publish_topics(spark: SparkSession, model: TopicModel, output: str) -> DataFrame:
    """Publish a model and each topic's top terms, and return the top terms."""
    publish(model.to_frame(spark), model_path(output))
    return publish(model.top_terms(spark), f"{output}/topics")


def publish_mixtures(
    corpus: Corpus,
    stop_words: DataFrame,
    output: str,
    rules: TextRules = GLOBAL_TEXT_RULES,
    settings: LdaSettings = LdaSettings(),
) -> DataFrame:
    """Fit and publish a model, then publish its training documents' topic mixtures to ``<output>/mixtures``."""
    model = fit_topics(corpus, stop_words, rules, settings)
    publish_topics(corpus.rows.sparkSession, model, output)
    return publish(model.with_mixtures(corpus.documents(rules)), f"{output}/mixtures")


def publish_community_mixtures(
    members: DataFrame,
    profiles: DataFrame,
    stop_words: DataFrame,
    output: str,
    rules: TextRules = GLOBAL_TEXT_RULES,
    settings: LdaSettings = LdaSettings(),
) -> DataFrame:
    """Fit a model on all statuses and publish it along with ``<output>/community_mixtures``."""
    model = fit_topics(build_status_corpus(profiles), stop_words, rules, settings)
    publish_topics(profiles.sparkSession, model, output)
    documents = community_text.build_community_documents(members, profiles, rules)
    return publish(
        community_text.compute_mean_topic_mixtures(documents, model),
        f"{output}/community_mixtures",
    )


def model_path(output: str) -> str:
    """Return the path where these jobs save the model."""
    return f"{output}/model"


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Load the model saved at ``path``."""
    return TopicModel.from_frame(read_table(spark, path, TOPIC_MODEL))
