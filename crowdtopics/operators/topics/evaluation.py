"""Topic model evaluation: held-out perplexity, coherence, and agreement with known labels."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.topics.model import (
    TERMS_PER_TOPIC,
    TopicModel,
    build_count_vectors,
    fit_weights,
    partition_for_training,
)
from crowdtopics.operators.topics.perplexity import compute_log_perplexities
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources.scratch import stage_with_metrics

_SELECTION_SCHEMA = pa.schema(
    {
        "n_topics": pa.int32(),
        "n_train": pa.int64(),
        "n_held_out": pa.int64(),
        "n_held_out_terms": pa.int64(),
        "log_perplexity": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def select_topic_count(
    documents: DataFrame,
    key: str,
    terms: Sequence[str],
    held_out: Column,
    settings: LdaSettings,
    candidates: Sequence[int] = (5, 10, 20),
) -> DataFrame:
    """Fit a model per candidate topic count on the training split and score it on the ``held_out`` documents.

    The candidate with the lowest ``log_perplexity`` is flagged as ``chosen``. The result is empty if either
    split has no document containing a vocabulary term.
    """
    spark = documents.sparkSession
    is_held_out = F.col("is_held_out")
    n_terms = F.aggregate(
        F.unwrap_udt("features")["values"], F.lit(0.0), lambda acc, count: acc + count
    )
    vectors, metrics = stage_with_metrics(
        build_count_vectors(
            documents.select(key, "tokens", held_out.alias("is_held_out")), terms
        ),
        "vectors",
        n_train=F.count_if(~is_held_out),
        n_held_out=F.count_if(is_held_out),
        n_held_out_terms=F.sum(F.when(is_held_out, n_terms.cast("bigint"))),
    )

    rows = []
    if metrics["n_train"] and metrics["n_held_out"]:
        fitted_weights = fit_weights(
            vectors.where(~is_held_out), key, metrics["n_train"], settings, candidates
        )
        models = [
            TopicModel(terms, weights, metrics["n_train"]) for weights in fitted_weights
        ]
        held_out_vectors = partition_for_training(
            vectors.where(is_held_out), key, metrics["n_held_out"]
        )
        scores = list(
            zip(compute_log_perplexities(models, held_out_vectors), candidates)
        )
        rows = [
            {
                "n_topics": n_topics,
                **metrics,
                "log_perplexity": score,
                "chosen": (score, n_topics) == min(scores),
            }
            for score, n_topics in scores
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SELECTION_SCHEMA))


def compute_coherence(
    model: TopicModel, documents: DataFrame, k: int = TERMS_PER_TOPIC
) -> DataFrame:
    """Return each topic's top ``k`` ``terms`` and their UMass ``coherence`` (Mimno et al., EMNLP 2011).

    Coherence sums ``ln((D(a, b) + 1) / D(a))`` over pairs with ``a`` ranked above ``b``, where ``D`` is the
    number of documents containing the terms. There are few pairs, so they are broadcast-joined to the documents.
    """
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    topics = (
        model.top_terms(documents.sparkSession, k)
        .groupBy("topic")
        .agg(sorted_terms.alias("terms"))
    )
    pairs = topics.select("*", F.posexplode("terms").alias("position", "a")).select(
        "topic", "a", F.explode(F.slice("terms", F.col("position") + 2, k)).alias("b")
    )
    scores = (
        documents.select("tokens", F.explode(F.array_distinct("tokens")).alias("a"))
        .join(F.broadcast(pairs), "a")
        .groupBy("topic", "a", "b")
        .agg(
            F.ln(
                (F.count_if(F.array_contains("tokens", F.col("b"))) + 1) / F.count("*")
            ).alias("score")
        )
        .groupBy("topic")
        .agg(F.sum("score").alias("coherence"))
    )
    return topics.join(scores, "topic", "left").fillna({"coherence": 0.0})


def compute_board_agreement(model: TopicModel, messages: DataFrame) -> DataFrame:
    """Count tokenized messages by ``board`` and dominant ``topic``, and include each board's total."""
    counts = (
        model.with_mixtures(messages.select("board", "tokens"))
        .groupBy("board", "topic")
        .count()
    )
    topic_struct = F.when(
        F.col("topic").isNotNull(),
        F.struct("topic", F.col("count").alias("n_messages")),
    )
    return (
        counts.groupBy("board")
        .agg(
            F.collect_list(topic_struct).alias("topics"),
            F.sum(topic_struct["n_messages"]).alias("n_board"),
        )
        .select("board", F.inline("topics"), "n_board")
    )
