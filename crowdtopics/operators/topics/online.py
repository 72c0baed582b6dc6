"""Online variational Bayes over a full corpus, training models with different topic counts in shared passes.

For a given seed the result matches Spark ML's online LDA, because the mini-batches, initial values and
convergence criterion are the same. Spark ML runs inference one document at a time, per model and per sample.
Here each task vectorises inference over thousands of documents and deduplicates repeatedly sampled ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callJavaFunc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.operators.topics.variational import TOLERANCE, Corpus, LdaSettings

# Shape of the gamma distribution that Spark ML uses to initialise each document's topic mixture.
GAMMA_SHAPE = 100.0
_SWEEPS_BEFORE_GIVING_UP = 1_000_000
# Inference runs on chunks of documents with about this many (term, topic) pairs.
_CELLS_PER_CHUNK = 400_000
# Dropping converged documents costs as much as an iteration, so wait until the active fraction is below this.
_MIN_ACTIVE_FRACTION = 0.75


def train(
    vectors: DataFrame, models: Sequence[np.ndarray], settings: LdaSettings
) -> list[np.ndarray]:
    """Train each of the initial ``models`` on the ``features`` column of ``vectors`` and return the weights.

    Batches are sampled per partition, so the result depends on how the vectors are partitioned and ordered.
    """
    spark = vectors.sparkSession
    features = F.unwrap_udt("features")
    with_ids = vectors.select(
        F.monotonically_increasing_id(), features["indices"], features["values"]
    )
    documents = with_ids.toDF("id", "terms", "counts").persist()
    try:
        n_documents = documents.count()
        n_partitions = documents.rdd.getNumPartitions()
        scale = n_documents / math.ceil(settings.batch_fraction * n_documents)
        rng, n_steps = spark._jvm.java.util.Random(settings.seed), 0
        # Skip the first seed, which was used to initialise the weights.
        rng.nextLong()
        for _ in range(settings.n_iterations):
            batch = documents.sample(
                True, float(settings.batch_fraction), rng.nextLong()
            )
            if batch.isEmpty():
                continue
            n_steps += 1
            init_mixtures = _sample_initial_mixtures(
                spark,
                rng.nextLong(),
                n_partitions,
                max(weights.shape[1] for weights in models),
            )
            learning_rate = settings.step_size(n_steps)
            models = [
                (1 - learning_rate) * weights
                + learning_rate * (scale * counts + 1 / weights.shape[1])
                for weights, counts in zip(
                    models,
                    _compute_batch_counts(batch, models, init_mixtures),
                    strict=True,
                )
            ]
    finally:
        documents.unpersist()
    return list(models)


def _sample_initial_mixtures(
    spark: SparkSession, seed: int, n_partitions: int, n_topics: int
) -> np.ndarray:
    """Sample one initial topic mixture per partition, using the same random generator as Spark ML."""
    jvm = spark._jvm
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    basis = distributions.RandBasis
    twister = jvm.org.apache.commons.math3.random.MersenneTwister
    double_tag = jvm.scala.reflect.ClassTag.Double()
    generators = (
        gamma(GAMMA_SHAPE, 1 / GAMMA_SHAPE, basis(twister(seed + i)))
        for i in range(n_partitions)
    )
    samples = (
        generator.samplesVector(n_topics, double_tag) for generator in generators
    )
    return np.array(
        [callJavaFunc(spark.sparkContext, sample.data) for sample in samples]
    )


def _compute_batch_counts(
    batch: DataFrame, models: Sequence[np.ndarray], init_mixtures: np.ndarray
) -> list[np.ndarray]:
    """Compute the batch's expected term-topic counts for each model."""
    weights = np.hstack(models)
    splits = np.cumsum([model.shape[1] for model in models])[:-1]
    topic_cols = [f"topic{i}" for i in range(weights.shape[1])]
    sc = batch.sparkSession.sparkContext
    affinity_bc = sc.broadcast(
        precise_exp_digamma(weights) / precise_exp_digamma(weights.sum(axis=0))
    )

    def compute_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        affinities = np.split(affinity_bc.value.T.copy(), splits)
        init_mixture = init_mixtures[TaskContext.get().partitionId()]
        counts = np.zeros(affinity_bc.value.T.shape)
        for records in record_batches:
            _, first_indices, n_draws = np.unique(
                records["id"].to_numpy(), return_index=True, return_counts=True
            )
            corpus = Corpus.from_lists(
                records["terms"].take(first_indices),
                records["counts"].take(first_indices),
            )
            counts += np.vstack(
                [
                    _compute_expected_counts(corpus, n_draws, affinity, init_mixture)
                    for affinity in affinities
                ]
            )
        term_ids = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [term_ids, *counts.take(term_ids, axis=1)], ["term_index", *topic_cols]
        )

    schema = ", ".join(
        ["term_index bigint", *(f"{name} double" for name in topic_cols)]
    )
    try:
        term_ids, *totals = (
            batch.mapInArrow(compute_counts, schema)
            .groupBy("term_index")
            .sum(*topic_cols)
            .toArrow()
            .columns
        )
    finally:
        affinity_bc.destroy()
    expected_counts = np.zeros_like(weights)
    expected_counts[term_ids.to_numpy()] = np.column_stack(
        [total.to_numpy() for total in totals]
    )
    return np.hsplit(expected_counts, splits)


def _compute_expected_counts(
    corpus: Corpus, n_draws: np.ndarray, affinity: np.ndarray, init_mixture: np.ndarray
) -> np.ndarray:
    """Compute expected (topic, term) counts, running inference on padded chunks of similar-length documents."""
    n_topics, n_terms = affinity.shape
    order = np.argsort(corpus.lengths, kind="stable")
    lengths = corpus.lengths[order]
    offsets = (np.cumsum(corpus.lengths) - corpus.lengths)[order]
    terms = np.append(corpus.terms, 0)
    counts = np.append(corpus.counts, 0.0)
    totals, end = np.zeros_like(affinity), len(order)
    while end:
        positions = np.arange(max(1, lengths[end - 1]))[:, None]
        chunk = slice(
            max(0, end - 1 - _CELLS_PER_CHUNK // (len(positions) * n_topics)), end
        )
        indices = np.where(positions < lengths[chunk], offsets[chunk] + positions, -1)
        chunk_terms = terms[indices]
        chunk_counts = counts[indices]
        chunk_affinity = affinity.take(chunk_terms, axis=1)
        topic_weights = precise_exp_digamma(
            _infer_mixtures(chunk_affinity, chunk_counts, init_mixture[:n_topics])
        )
        scaled_counts = (
            n_draws[order[chunk]]
            * chunk_counts
            / (np.einsum("kwd,kd->wd", chunk_affinity, topic_weights) + 1e-100)
        )
        for topic in range(n_topics):
            totals[topic] += np.bincount(
                chunk_terms.ravel(),
                (scaled_counts * topic_weights[topic]).ravel(),
                n_terms,
            )
        end = chunk.start
    return totals * affinity


def _infer_mixtures(
    affinity: np.ndarray, counts: np.ndarray, init_mixture: np.ndarray
) -> np.ndarray:
    """Run the E-step on (topic, term, document) arrays, returning each document's mixture at first convergence."""
    n_topics, _, n_documents = affinity.shape
    result, current = np.empty((n_topics, n_documents)), np.repeat(
        init_mixture[:, None], n_documents, axis=1
    )
    doc_indices, is_active = np.arange(n_documents), np.ones(n_documents, bool)
    for iteration in range(1, _SWEEPS_BEFORE_GIVING_UP + 1):
        previous = current
        topic_weights = precise_exp_digamma(current)
        normaliser = np.einsum("kwd,kd->wd", affinity, topic_weights) + 1e-100
        current = 1 / n_topics + topic_weights * np.einsum(
            "wd,kwd->kd", counts / normaliser, affinity
        )
        (converged,) = (
            is_active & (np.abs(current - previous).sum(axis=0) <= TOLERANCE * n_topics)
        ).nonzero()
        if len(converged):
            result[:, doc_indices[converged]], is_active[converged] = (
                current[:, converged],
                False,
            )
            (active,) = is_active.nonzero()
            if not len(active):
                return result
            if len(active) < _MIN_ACTIVE_FRACTION * len(doc_indices):
                doc_indices, is_active, current, affinity, counts = (
                    array.take(active, axis=-1)
                    for array in (doc_indices, is_active, current, affinity, counts)
                )
    raise ArithmeticError(
        f"the topics of {is_active.sum()} documents did not settle in {iteration} sweeps"
    )


def precise_exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to nine digits via a continued fraction at ``x + 6`` and downward recurrence."""
    y, pair_product = x + 5.5, x * (x + 5)
    shifted = y + 1 / (24 * y + 3.7 / (y + 0.39887 / (y + 0.95 / y)))
    return shifted * np.exp(
        (-5 - 2 * x)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )
