"""Numerical routines for online variational Bayes LDA (Hoffman, Blei and Bach, NIPS 2010).

Spark ML fits one model at a time and cannot resume a fit. Jobs that fit a model per group, or train
incrementally, run these routines on the documents in each task. ``weights`` is a matrix of
Dirichlet parameters with a row per term and a column per topic.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A document has converged when the mean absolute change in its topic counts is below this.
TOLERANCE = 1e-3
# Each iteration increases a bounded objective, so all documents converge; the slowest take a few hundred iterations.
_SWEEPS_BEFORE_GIVING_UP = 1_000_000
_SWEEPS_PER_CHECK = 4
# Inference runs on chunks of documents with about this many terms, so that each chunk fits in the CPU cache.
_TERMS_PER_CHUNK = 16_384


@dataclass(frozen=True)
class LdaSettings:
    """LDA hyperparameters. Both Dirichlet priors are fixed at ``1 / n_topics``."""

    n_topics: int = 10
    n_iterations: int = 20
    batch_fraction: float = 0.8
    seed: int = 1
    learning_offset: float = 1024.0
    learning_decay: float = 0.51

    @property
    def prior(self) -> float:
        return 1 / self.n_topics

    def step_size(self, iteration: int) -> float:
        """Return the learning rate for the given 1-based iteration."""
        return (self.learning_offset + iteration) ** -self.learning_decay


class Corpus(NamedTuple):
    """Flattened sparse term counts: document ``i`` spans ``lengths[i]`` entries of ``terms`` and ``counts``."""

    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @staticmethod
    def from_lists(terms: pa.ListArray, counts: pa.ListArray) -> Corpus:
        """Build a corpus from two Arrow list columns."""
        return Corpus(
            terms.value_lengths().to_numpy(),
            terms.flatten().to_numpy(),
            counts.flatten().to_numpy(),
        )

    def where(self, chosen: np.ndarray) -> Corpus:
        """Filter documents by the boolean mask ``chosen``."""
        entry_mask = np.repeat(chosen, self.lengths)
        return Corpus(
            self.lengths[chosen], self.terms[entry_mask], self.counts[entry_mask]
        )


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to five digits via a rational function at ``x + 3`` and downward recurrence."""
    y = x + 2.5
    return (y + y / (24 * y * y + 3.52)) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def compute_affinities(
    weights: np.ndarray, vocabulary_sizes: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``exp(E[log p(term | topic)])``. Pass ``vocabulary_sizes`` if several models are stacked row-wise."""
    sizes = np.array([len(weights)]) if vocabulary_sizes is None else vocabulary_sizes
    totals = np.add.reduceat(weights, np.cumsum(sizes) - sizes)
    return exp_digamma(weights) / np.repeat(exp_digamma(totals), sizes, axis=0)


def infer(corpus: Corpus, affinity: np.ndarray) -> np.ndarray:
    """Infer each document's Dirichlet parameters over topics, independently of the other documents.

    Documents are bucketed by length, padded to the bucket's width and updated together.
    """
    mixtures = np.empty((len(corpus.lengths), affinity.shape[1]))
    offsets = np.cumsum(corpus.lengths) - corpus.lengths
    terms = np.append(corpus.terms, 0)
    counts = np.append(corpus.counts, 0.0)
    topic_affinity = np.ascontiguousarray(affinity.T)
    widths = 2 ** np.ceil(np.log2(np.maximum(corpus.lengths, 4))).astype(int)
    for width in np.unique(widths):
        bucket = np.flatnonzero(widths == width)
        positions = np.arange(width)[:, None]
        for chunk in np.array_split(
            bucket, min(len(bucket), 1 + len(bucket) * width // _TERMS_PER_CHUNK)
        ):
            indices = np.where(
                positions < corpus.lengths[chunk], offsets[chunk] + positions, -1
            )
            mixtures[chunk] = _iterate_until_converged(
                topic_affinity.take(terms[indices], axis=1), counts[indices]
            ).T
    return mixtures


def compute_expected_counts(corpus: Corpus, affinity: np.ndarray) -> np.ndarray:
    """Compute expected term-topic counts. The results are additive across partitions of a corpus."""
    topic_counts = affinity[corpus.terms] * np.repeat(
        exp_digamma(infer(corpus, affinity)), corpus.lengths, axis=0
    )
    topic_counts *= (corpus.counts / (topic_counts.sum(axis=1) + np.finfo(float).tiny))[
        :, None
    ]
    return np.column_stack(
        [np.bincount(corpus.terms, counts, len(affinity)) for counts in topic_counts.T]
    )


def _iterate_until_converged(affinity: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Run the E-step on (topic, term, document) arrays, dropping documents from the active set as they converge."""
    n_topics, _, n_documents = affinity.shape
    result = np.ones((n_topics, n_documents))
    active, current = np.arange(n_documents), result.copy()
    for iteration in range(1, _SWEEPS_BEFORE_GIVING_UP + 1):
        previous = current
        topic_weights = exp_digamma(current)
        normaliser = np.einsum("kwd,kd->wd", affinity, topic_weights) + 1e-100
        current = 1 / n_topics + topic_weights * np.einsum(
            "wd,kwd->kd", counts / normaliser, affinity
        )
        if iteration % _SWEEPS_PER_CHECK == 0:
            result[:, active] = current
            unconverged = np.flatnonzero(
                np.abs(current - previous).mean(axis=0) >= TOLERANCE
            )
            if not len(unconverged):
                return result
            if len(unconverged) < len(active):
                active, current, affinity, counts = (
                    array.take(unconverged, axis=-1)
                    for array in (active, current, affinity, counts)
                )
    raise ArithmeticError(
        f"the topics of {len(active)} documents did not settle in {iteration} sweeps"
    )
