"""Held-out perplexity from the variational bound of Hoffman, Blei and Bach (NIPS 2010, equation 4).

The result matches Spark ML's ``logPerplexity``, which re-exponentiates the whole topic matrix for every
document. Here Spark infers the same mixtures, but the cost per document scales only with its own terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.operators.topics.model import TopicModel
from crowdtopics.operators.topics.online import precise_exp_digamma
from crowdtopics.operators.topics.variational import Corpus
from crowdtopics.sources.scratch import scratch_scope, stage


def compute_log_perplexities(
    models: Sequence[TopicModel], vectors: DataFrame
) -> list[float]:
    """Compute each model's negative log-likelihood bound per token. All ``features`` vectors must be non-empty."""
    with scratch_scope(vectors.sparkSession):
        documents = stage(
            vectors.select(F.monotonically_increasing_id().alias("id"), "features"),
            "held-out",
        )
        return [_compute_log_perplexity(model, documents) for model in models]


def _compute_log_perplexity(model: TopicModel, documents: DataFrame) -> float:
    prior = 1 / model.n_topics
    affinity, topics_bound = _compute_expectations_and_bound(model.weights.T, prior)

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            corpus = Corpus.from_lists(batch["terms"], batch["counts"])
            doc_indices = np.repeat(np.arange(len(batch)), corpus.lengths)
            mixtures = batch["mixture"].flatten().to_numpy().reshape(len(batch), -1)
            # A document's Dirichlet parameters sum to its token count, plus one for the priors.
            totals = np.bincount(doc_indices, corpus.counts) + 1
            topic_weights, mixtures_bound = _compute_expectations_and_bound(
                mixtures * totals[:, None], prior
            )
            normaliser = sum(
                row[corpus.terms] * column[doc_indices]
                for row, column in zip(affinity, topic_weights.T)
            )
            bound = mixtures_bound + np.sum(corpus.counts * np.log(normaliser))
            yield pa.record_batch({"bound": [bound], "n_terms": [corpus.counts.sum()]})

    batch_bounds = _with_mixtures(model, documents).mapInArrow(
        compute_bounds, "bound double, n_terms double"
    )
    documents_bound, n_tokens = batch_bounds.agg(
        F.sum("bound"), F.sum("n_terms")
    ).first()
    return -(documents_bound + topics_bound) / n_tokens


def _with_mixtures(model: TopicModel, documents: DataFrame) -> DataFrame:
    """Return each document's ``terms``, ``counts`` and inferred topic ``mixture``.

    Unlike ``transform``, MLlib's ``topicDistributions`` uses a separate random initialisation for each document.
    """
    spark = documents.sparkSession
    spark_package = spark._jvm.org.apache.spark
    encoders = spark_package.sql.Encoders
    pair_encoder = encoders.tuple(
        encoders.LONG(), encoders.udt(spark_package.mllib.linalg.VectorUDT())
    )
    pair_rdd = getattr(MLUtils.convertVectorColumnsFromML(documents)._jdf, "as")(
        pair_encoder
    ).rdd()
    mllib_model = model.to_spark_ml(spark)._call_java("oldLocalModel")
    inferred = spark._jsparkSession.createDataset(
        mllib_model.topicDistributions(pair_rdd), pair_encoder
    )
    mixtures = DataFrame(inferred.toDF(), spark).toDF("id", "mixture")
    features = F.unwrap_udt("features")
    joined = documents.join(mixtures, "id").withColumn(
        "mixture", vector_to_array(F.col("mixture"))
    )
    return joined.select(
        features["indices"].alias("terms"),
        features["values"].alias("counts"),
        "mixture",
    )


def _compute_expectations_and_bound(
    parameters: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Return ``exp(E[log p])`` per row of Dirichlet parameters and the negative total KL divergence from ``prior``."""
    totals, (n_rows, n_cols) = parameters.sum(axis=1, keepdims=True), parameters.shape
    expectations = precise_exp_digamma(parameters) / precise_exp_digamma(totals)
    log_beta = math.fsum(map(math.lgamma, parameters.flat)) - math.fsum(
        map(math.lgamma, totals.flat)
    )
    prior_log_beta = n_rows * (
        n_cols * math.lgamma(prior) - math.lgamma(n_cols * prior)
    )
    return expectations, float(
        np.sum((prior - parameters) * np.log(expectations)) + log_beta - prior_log_beta
    )
