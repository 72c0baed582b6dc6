"""Training, inference and incremental updates for a corpus-wide topic model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtopics.operators.terms import with_features, with_term_counts
from crowdtopics.operators.topics.online import GAMMA_SHAPE, train
from crowdtopics.operators.topics.variational import (
    Corpus,
    LdaSettings,
    compute_affinities,
    compute_expected_counts,
)
from crowdtopics.sources.scratch import stage_with_count

TERMS_PER_TOPIC = 5
# Each training task returns a full topic matrix per iteration, which costs as much as processing this many documents.
_TASK_COST_IN_DOCUMENTS = 120
_MAX_TASK_DOCUMENTS = 500_000
# Up to this batch fraction, Spark ML uses gap sampling, which selects different batches than DataFrame sampling.
_MAX_SKIPPING_FRACTION = 0.4
# A fixed seed makes scoring reproducible.
_SCORING_SEED = 1


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An LDA model: its vocabulary, term-by-topic weight matrix and number of training documents.

    Its size is bounded by the vocabulary limit rather than the corpus size, so it is sent with every task.
    """

    terms: Sequence[str]
    weights: np.ndarray
    n_documents: int

    @property
    def n_topics(self) -> int:
        return self.weights.shape[1]

    @classmethod
    def from_frame(cls, df: DataFrame) -> TopicModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        table = df.toArrow().sort_by("term_index")
        if not len(table):
            return cls([], np.empty((0, 0)), 0)
        weights = (
            table["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        return cls(table["term"].to_pylist(), weights, table["n_documents"][0].as_py())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model and its vocabulary to a DataFrame with one row per term, for saving as a table."""
        columns = {
            "term_index": pa.array(range(len(self.terms)), pa.int32()),
            "term": pa.array(self.terms, pa.string()),
            "weights": matrix_to_list_array(self.weights),
            "n_documents": np.full(len(self.terms), self.n_documents),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def top_terms(self, spark: SparkSession, k: int = TERMS_PER_TOPIC) -> DataFrame:
        """Return ``(topic, rank, term, weight)`` for each topic's ``k`` most probable terms."""
        probabilities = (self.weights / self.weights.sum(axis=0)).T
        top_indexes = np.argsort(-probabilities, axis=1, kind="stable")[:, :k]
        topics, positions = np.indices(top_indexes.shape, dtype=np.int32)
        columns = {
            "topic": topics.ravel(),
            "rank": positions.ravel() + 1,
            "term": pa.array(self.terms, pa.string()).take(top_indexes.ravel()),
            "weight": probabilities[topics, top_indexes].ravel(),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)

    def with_mixtures(self, documents: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``n_terms``, the topic ``mixture`` and the dominant ``topic``.

        ``mixture`` and ``topic`` are null for documents with no vocabulary terms. Runs entirely in the JVM,
        requires no shuffle and supports streaming DataFrames.
        """
        n_terms = F.aggregate(
            F.unwrap_udt("features")["values"],
            F.lit(0.0),
            lambda acc, count: acc + count,
        )
        return (
            self.to_spark_ml(documents.sparkSession)
            .transform(with_features(documents, self.terms))
            .withColumn("n_terms", n_terms.cast("int"))
            .withColumn(
                "mixture",
                F.when(
                    F.col("n_terms") > 0, vector_to_array(F.col("topicDistribution"))
                ),
            )
            .withColumn("topic", dominant_topic("mixture"))
            .drop("features", "topicDistribution")
        )

    def to_spark_ml(self, spark: SparkSession) -> LocalLDAModel:
        """Convert to a Spark ML model, including incremental updates. Only the JVM API can build one from weights."""
        weights = self.weights if self.terms else np.ones((1, 2))
        n_terms, n_topics = weights.shape
        model_args = DenseMatrix(n_terms, n_topics, weights.ravel("F")), DenseVector(
            [1 / n_topics] * n_topics
        )
        jvm_spark = spark._jvm.org.apache.spark
        mllib_model = callJavaFunc(
            spark.sparkContext,
            jvm_spark.mllib.clustering.LocalLDAModel,
            *model_args,
            1 / n_topics,
            GAMMA_SHAPE,
        )
        java_model = jvm_spark.ml.clustering.LocalLDAModel(
            "topics", n_terms, mllib_model, spark._jsparkSession
        )
        return LocalLDAModel(java_model).setSeed(_SCORING_SEED)

    def trained_further(
        self, documents: DataFrame, half_life: float = math.inf
    ) -> TopicModel:
        """Return the model updated on ``documents`` using streaming variational Bayes (Broderick et al., 2013).

        Expected counts are added to the weights, so each document has the same influence regardless of
        batch size. Existing weights decay toward the prior with a half-life of ``half_life`` documents.
        The vocabulary and topic IDs are preserved.
        """
        if not self.terms:
            return self
        affinities = compute_affinities(self.weights)
        topic_cols = [f"topic{i}" for i in range(self.n_topics)]

        def sum_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts, n_documents = np.zeros_like(affinities), 0
            for batch in batches:
                corpus = Corpus.from_lists(batch["term_indexes"], batch["term_counts"])
                counts += compute_expected_counts(corpus, affinities)
                n_documents += np.count_nonzero(corpus.lengths)
            columns = [
                np.arange(len(counts)),
                np.full(len(counts), n_documents),
                *counts.T,
            ]
            yield pa.record_batch(columns, ["term_index", "n_documents", *topic_cols])

        schema = ", ".join(
            [
                "term_index bigint",
                "n_documents bigint",
                *(f"{name} double" for name in topic_cols),
            ]
        )
        totals = (
            with_term_counts(documents.select("tokens"), self.terms)
            .mapInArrow(sum_expected_counts, schema)
            .groupBy("term_index")
            .agg(*(F.sum(name).alias(name) for name in ["n_documents", *topic_cols]))
            .toArrow()
            .sort_by("term_index")
        )
        n_new_documents = totals["n_documents"][0].as_py() if len(totals) else 0
        if not n_new_documents:
            return self
        prior = 1 / self.n_topics
        decayed_weights = prior + (self.weights - prior) * 0.5 ** (
            n_new_documents / half_life
        )
        new_counts = np.column_stack([totals[name].to_numpy() for name in topic_cols])
        return TopicModel(
            self.terms, decayed_weights + new_counts, self.n_documents + n_new_documents
        )


def fit_model(
    documents: DataFrame, key: str, terms: Sequence[str], settings: LdaSettings
) -> TopicModel:
    """Fit a model over the vocabulary ``terms``. ``key`` is the document ID column."""
    vectors, n_documents = stage_with_count(
        build_count_vectors(documents.select(key, "tokens"), terms), "vectors"
    )
    if not n_documents:
        return TopicModel([], np.empty((0, settings.n_topics)), 0)
    (weights,) = fit_weights(vectors, key, n_documents, settings, [settings.n_topics])
    return TopicModel(list(terms), weights, n_documents)


def fit_weights(
    vectors: DataFrame,
    key: str,
    n_documents: int,
    settings: LdaSettings,
    topic_counts: Sequence[int],
) -> list[np.ndarray]:
    """Fit a weight matrix for each value in ``topic_counts``, matching the ``build_online_lda`` estimator."""
    partitioned = partition_for_training(vectors, key, n_documents)
    if settings.batch_fraction <= _MAX_SKIPPING_FRACTION:
        return [
            build_online_lda(replace(settings, n_topics=k))
            .fit(partitioned)
            .topicsMatrix()
            .toArray()
            for k in topic_counts
        ]
    # With zero iterations, Spark ML only reads the vocabulary size from its input and initializes the weights.
    first_row = vectors.limit(1)
    untrained = (
        build_online_lda(replace(settings, n_topics=k, n_iterations=0)).fit(first_row)
        for k in topic_counts
    )
    initial_weights = [model.topicsMatrix().toArray() for model in untrained]
    return train(partitioned, initial_weights, settings)


def build_online_lda(settings: LdaSettings) -> LDA:
    """Build a Spark ML online LDA estimator from ``settings``."""
    return LDA(
        k=settings.n_topics,
        maxIter=settings.n_iterations,
        optimizer="online",
        subsamplingRate=settings.batch_fraction,
        learningOffset=settings.learning_offset,
        learningDecay=settings.learning_decay,
        docConcentration=[settings.prior],
        topicConcentration=settings.prior,
        optimizeDocConcentration=False,
        seed=settings.seed,
    )


def build_count_vectors(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Replace ``tokens`` with ``features`` count vectors, dropping documents that contain none of ``terms``."""
    vectors = with_features(documents, terms)
    nonempty_features = F.filter(
        F.array("features"), lambda vector: F.size(F.unwrap_udt(vector)["indices"]) > 0
    )
    # A plain filter would be pushed down below the vectorizer, causing it to run twice.
    return vectors.withColumn("features", F.explode(nonempty_features))


def partition_for_training(vectors: DataFrame, key: str, n_documents: int) -> DataFrame:
    """Repartition and sort vectors deterministically, so a given seed produces the same model on any cluster.

    Spark ML samples per partition, so the partition count must depend only on the data. The square root
    balances the documents per task against the cost of collecting a topic matrix from every task.
    """
    n_partitions = math.ceil(
        max(
            math.sqrt(n_documents / _TASK_COST_IN_DOCUMENTS),
            n_documents / _MAX_TASK_DOCUMENTS,
        )
    )
    return vectors.repartition(n_partitions, key).sortWithinPartitions(key)


def dominant_topic(mixture_col: str) -> Column:
    """Return the zero-based index of the most probable topic, breaking ties by lowest index."""
    return (F.array_position(mixture_col, F.array_max(mixture_col)) - 1).cast("int")


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
