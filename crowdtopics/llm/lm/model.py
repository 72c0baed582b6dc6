"""Distributed language model training and document scoring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.llm.adam import Adam
from crowdtopics.llm.arrays import (
    MEGABYTE,
    split_batches,
    list_array,
    lengths_to_offsets,
)
from crowdtopics.llm.corpus import select_id_and_text
from crowdtopics.llm.lm.gru import Gru
from crowdtopics.llm.lm.vocabulary import (
    Vocabulary,
    build_vocabulary,
    count_tokens,
    tokenize_batch,
)
from crowdtopics.llm.saving import load_arrays, save_arrays
from crowdtopics.llm.sharing import share
from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage, stage_result

# Large batches hold enough documents to fill the other lanes alongside a long document.
_BATCH_BYTES = 20 * MEGABYTE
_PARTIAL_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, unlisted array<bigint>"


class TrainingPhase(NamedTuple):
    """A training phase: its number of document hash buckets (``parts``) and its learning rate."""

    parts: int
    rate: float


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    The top ``n_words`` words get dedicated symbols. Counts for the top ``n_listed`` words are broadcast and
    the rest are joined, so ``n_listed`` affects performance but not scores. Backpropagation is truncated to
    ``window`` tokens. Early phases are short because averaging works poorly once replicas have diverged.
    """

    n_words: int = 1000
    n_listed: int = 400_000
    n_classes: int = 24
    width: int = 16
    window: int = 24
    phases: tuple[TrainingPhase, ...] = (
        TrainingPhase(1, 0.02),
        TrainingPhase(3, 0.01),
        TrainingPhase(12, 0.004),
    )
    seed: int = 1


class LanguageModel(NamedTuple):
    """A trained network, its size-bounded vocabulary and the full training token counts."""

    network: Gru
    vocabulary: Vocabulary
    counts: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory. Until saved, its counts exist only in temporary scratch storage."""
        spark = self.counts.sparkSession
        self.counts.write.parquet(f"{path}/counts")
        save_arrays(spark, asdict(self.vocabulary), f"{path}/vocabulary")
        save_arrays(
            spark,
            self.network.weights | {"class_offsets": self.network.class_offsets},
            f"{path}/network",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        weights, vocabulary = (
            load_arrays(spark, f"{path}/{name}") for name in ("network", "vocabulary")
        )
        class_offsets = weights.pop("class_offsets")
        return cls(
            Gru(weights, class_offsets),
            Vocabulary(**vocabulary),
            spark.read.parquet(f"{path}/counts"),
        )


def train_language_model(
    documents: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a language model for one epoch over every token in the ``text`` column.

    Documents are assigned to phases by hash. In each phase, every task trains a replica of the network on
    its partition, and Spark averages the replicas, weighted by token count. No text is shuffled, and failed
    tasks are safe to retry. The counts are exact; the weights also depend on the input partitioning.

    Null or empty text contributes only the end token. Rows with null or duplicate ids are treated like any
    other, and other columns are ignored. Empty input leaves the distribution over symbols uniform.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    counts = stage_result(spark, "token-counts", lambda: count_tokens(texts))
    vocabulary = build_vocabulary(counts, settings.n_words, settings.n_listed)
    network = Gru.from_counts(
        vocabulary.symbol_counts, settings.width, settings.n_classes, settings.seed
    )

    vocab_bc = share(spark, vocabulary)
    bounds = [0, *accumulate(phase.parts for phase in settings.phases)]
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(bounds[-1]))
    for phase, (start, end) in zip(settings.phases, pairwise(bounds)):
        network = _train_replicas(
            texts.where(bucket.between(start, end - 1)),
            network,
            vocab_bc,
            settings.window,
            phase.rate,
        )
    return LanguageModel(network, vocabulary, counts)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``score`` is the model's log10 probability of the full text, including its end token. ``base_score`` is
    the baseline from an add-one smoothed unigram model on the same counts. ``n_known`` is the number of the
    document's tokens seen in training. Identical texts get identical scores, up to rounding.

    Null or empty text is scored as just the end token. Long texts are scored in full without resetting the
    hidden state. Rows with null or duplicate ids are scored separately. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    network, vocabulary, counts = model
    vocab_bc = share(documents.sparkSession, vocabulary)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            yield _score_batch(batch, network, vocab_bc.value)

    scored = select_id_and_text(documents).mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    matched = lookup(
        scored.select("row", F.explode("unlisted").alias("token")), counts, ["token"]
    )
    rare_stats = matched.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")
    )
    log_total = float(np.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1))
    return (
        scored.drop("unlisted")
        .join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "log_rare"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("n_rare")).alias("n_known"),
            F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            (
                F.col("log_counts") + F.col("log_rare") - F.col("n_tokens") * log_total
            ).alias("base_score"),
            (F.col("score") + F.col("log_rare")).alias("score"),
        )
    )


def _train_replicas(
    texts: DataFrame,
    network: Gru,
    vocab_bc: Broadcast[Vocabulary],
    window: int,
    lr: float,
) -> Gru:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = Gru(
            {name: values.copy() for name, values in network.weights.items()},
            network.class_offsets,
        )
        optimizer, n_tokens = Adam(replica.weights), 0
        for batch in split_batches(batches, _BATCH_BYTES):
            symbols = vocab_bc.value.symbols(tokenize_batch(batch)[0])
            n_tokens += len(symbols)
            for gradients in replica.window_gradients(symbols, window):
                optimizer.step(gradients, lr)
        if n_tokens:
            params = np.concatenate(
                [values.ravel() for values in replica.weights.values()]
            )
            yield pa.record_batch(
                {
                    "n_tokens": [n_tokens],
                    "weights": list_array(params, np.array([len(params)])),
                }
            )

    replicas = texts.select("text").mapInArrow(
        train_partition, "n_tokens bigint, weights array<float>"
    )
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("n_tokens")) / F.sum(
        "n_tokens"
    )
    exploded = replicas.select(
        "n_tokens", F.posexplode("weights").alias("place", "weight")
    )
    averaged = (
        exploded.groupBy("place")
        .agg(weighted_mean.cast("float").alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    if not len(averaged):
        return network
    chunks = np.split(
        averaged["weight"].to_numpy(),
        np.cumsum([values.size for values in network.weights.values()]),
    )
    weights = {
        name: chunk.reshape(values.shape)
        for (name, values), chunk in zip(network.weights.items(), chunks)
    }
    return Gru(weights, network.class_offsets)


def _score_batch(
    batch: pa.RecordBatch, network: Gru, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Compute partial scores, treating tokens missing from the broadcast vocabulary as unseen.

    A later join adds ``log10(n + 1)`` for those that did occur in training.
    """
    tokens, lengths = tokenize_batch(batch)
    symbols, counts = vocabulary.symbols_and_counts(tokens)
    starts = lengths_to_offsets(lengths)[:-1]
    is_unlisted = counts == 0

    log_counts = np.log10(counts + 1.0)
    log_totals = np.log10(np.maximum(vocabulary.shares, 1))
    in_group_log_probs = np.add.reduceat(
        (vocabulary.shares > 0)[symbols] * log_counts - log_totals[symbols], starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, starts),
            "log_counts": np.add.reduceat(log_counts, starts),
            "score": network.log_likelihoods(symbols, lengths) / np.log(10)
            + in_group_log_probs,
            "unlisted": list_array(
                tokens[is_unlisted], np.add.reduceat(is_unlisted, starts)
            ),
        }
    )
