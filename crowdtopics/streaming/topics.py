"""Streaming inference and online training for a saved topic model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from crowdtopics.operators.posts import DEFAULT_RULES, IngestRules, filter_posts
from crowdtopics.operators.terms import with_tokens
from crowdtopics.operators.topics.model import TopicModel
from crowdtopics.sources.schemas import TOPIC_MODEL
from crowdtopics.sources.stores import initialize_store
from crowdtopics.sources.streams import StreamSource
from crowdtopics.sources.tables import Table
from crowdtopics.streaming.batches import run_batches, run_streams
from crowdtopics.streaming.sinks import create_file_sink, read_sink


def score_posts(
    source: StreamSource,
    model_path: str,
    target: str,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Append the topic mixture of each post that passes ``rules`` to ``<target>/posts``.

    The first run copies the model at ``model_path`` to ``<target>/model`` and later runs use that copy, so
    topic ids stay consistent across rows even if the original model is retrained.
    """
    pinned_model = TopicModel.from_frame(
        _initialize_model_table(source.spark, model_path, f"{target}/model").read()
    )
    scored = pinned_model.with_mixtures(_read_tokenized_posts(source, rules))
    run_streams(source, [create_file_sink(scored, f"{target}/posts", "received_at")])
    return read_sink(source.spark, f"{target}/posts", scored.schema).drop("received_at")


def train_on_posts(
    source: StreamSource,
    model_path: str,
    target: str,
    half_life: float = math.inf,
    rules: IngestRules = DEFAULT_RULES,
) -> TopicModel:
    """Incrementally train a saved model on the posts that pass ``rules``, saving it to ``target`` after each batch.

    Posts are not deduplicated, so one that is delivered twice gets double weight; deduplication would require
    state for every post ever seen. The first run starts from ``model_path`` and later runs resume from ``target``.
    See ``TopicModel.trained_further`` for ``half_life``.
    """
    table = _initialize_model_table(source.spark, model_path, target)
    model = TopicModel.from_frame(table.read())

    def train_batch(batch: DataFrame, tag: str) -> None:
        nonlocal model
        if tag not in table.parts:
            model = model.trained_further(batch, half_life)
            table.replace(model.to_frame(source.spark), tag)

    run_batches(
        source,
        _read_tokenized_posts(source, rules).select("tokens"),
        table,
        "train",
        train_batch,
    )
    return model


def _initialize_model_table(
    spark: SparkSession, model_path: str, table_path: str
) -> Table:
    return initialize_store(Table(spark, table_path, TOPIC_MODEL), model_path)


def _read_tokenized_posts(source: StreamSource, rules: IngestRules) -> DataFrame:
    posts = filter_posts(source.read(), rules).select(
        "post_id", "userid", "received_at", "text"
    )
    return with_tokens(posts, "text")
