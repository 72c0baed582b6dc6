"""Executor-side processing of document blocks for ``grouped.fit_per_group``.

Each block is one Arrow row with its ``documents`` and its group's ``lexicon``. After vectorization, it
holds the ``Corpus`` arrays and the document ``keys`` instead. Each model is a flat list of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql.pandas.types import from_arrow_type

from crowdtopics.operators.topics.variational import (
    Corpus,
    LdaSettings,
    compute_affinities,
    compute_expected_counts,
)

Batches = Iterator[pa.RecordBatch]

# Small blocks are fitted together, in chunks of roughly this many term counts.
_COUNTS_PER_CHUNK = 100_000
_BLOCK_SCALAR_COLUMNS = ("group_hash", "n_blocks", "block", "vocabulary_size")
_BLOCK_LIST_COLUMNS = ("keys", *Corpus._fields)
_TOPICS_TYPE = pa.list_(
    pa.struct(
        {
            "terms": pa.list_(pa.string()),
            "weights": pa.list_(pa.float64()),
            "share": pa.float64(),
        }
    )
)


class BlockTrainer:
    """LDA training functions for ``mapInArrow``, with their output schemas."""

    def __init__(
        self, settings: LdaSettings, terms_per_topic: int, group_type: str
    ) -> None:
        self.settings = settings
        self.terms_per_topic = terms_per_topic
        fields = [
            *(f"{name} bigint" for name in _BLOCK_SCALAR_COLUMNS),
            *(f"{name} array<bigint>" for name in _BLOCK_LIST_COLUMNS),
        ]
        self.counted_schema = f"group {group_type}, {', '.join(fields)}"
        self.step_schema = f"group {group_type}, n_blocks bigint, weights array<double>"
        topics_type = from_arrow_type(_TOPICS_TYPE).simpleString()
        self.ranked_schema = (
            f"group {group_type}, vocabulary_size int, topics {topics_type}"
        )

    def fit_whole_groups(self, batches: Batches) -> Batches:
        """Vectorize each single-block group, fit its model and yield the top terms per topic."""
        for blocks in _chunk_batches(map(_with_vocabulary_size, batches)):
            stack = _BlockStack(blocks, self.settings)
            weights = stack.starting_weights()
            for iteration in range(1, self.settings.n_iterations + 1):
                weights = stack.step(weights, iteration)
            yield self._ranked(
                blocks.append_column("weights", stack.per_block(weights))
            )

    def count(self, batches: Batches) -> Batches:
        """Vectorize blocks into the compact term-count format read by every iteration."""
        for blocks in batches:
            yield _with_vocabulary_size(blocks).select(
                ["group", *_BLOCK_SCALAR_COLUMNS, *_BLOCK_LIST_COLUMNS]
            )

    def step(self, batches: Batches) -> Batches:
        """Run one ``iteration`` and yield each vectorized block's contribution to its group's new weights."""
        for blocks in _chunk_batches(batches):
            stack = _BlockStack(blocks, self.settings)
            iteration = blocks["iteration"][0].as_py()
            if iteration == 1:
                weights = stack.starting_weights()
            else:
                weights = (
                    blocks["weights"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, self.settings.n_topics)
                )
            partial_weights = stack.per_block(stack.step(weights, iteration))
            yield blocks.select(["group", "n_blocks"]).append_column(
                "weights", partial_weights
            )

    def rank(self, batches: Batches) -> Batches:
        """Return the top terms per topic for each fitted model."""
        return map(self._ranked, batches)

    def _ranked(self, models: pa.RecordBatch) -> pa.RecordBatch:
        summaries = []
        for lexicon, model in zip(models["lexicon"], models["weights"], strict=True):
            weights = model.values.to_numpy().reshape(-1, self.settings.n_topics).T
            totals = weights.sum(axis=1)
            top_indexes = np.argsort(-weights, axis=1, kind="stable")[
                :, : self.terms_per_topic
            ]
            terms = lexicon.values.to_numpy(zero_copy_only=False)[top_indexes]
            probabilities = (
                np.take_along_axis(weights, top_indexes, axis=1) / totals[:, None]
            )
            summaries.append(
                list(
                    zip(
                        terms.tolist(),
                        probabilities.tolist(),
                        totals / totals.sum(),
                        strict=True,
                    )
                )
            )
        columns = [
            models["group"],
            models["lexicon"].value_lengths(),
            pa.array(summaries, _TOPICS_TYPE),
        ]
        return pa.record_batch(columns, ["group", "vocabulary_size", "topics"])


def _with_vocabulary_size(blocks: pa.RecordBatch) -> pa.RecordBatch:
    block_arrays = map(_count_terms, blocks["documents"], blocks["lexicon"])
    for name, values in zip(
        _BLOCK_LIST_COLUMNS, zip(*block_arrays, strict=True), strict=True
    ):
        blocks = blocks.append_column(name, pa.array(values, pa.list_(pa.int64())))
    return blocks.append_column(
        "vocabulary_size", blocks["lexicon"].value_lengths().cast(pa.int64())
    )


def _count_terms(
    block: pa.ListScalar, lexicon: pa.ListScalar
) -> tuple[np.ndarray, ...]:
    """Return the ``_BLOCK_LIST_COLUMNS`` arrays for documents containing a ``lexicon`` term, sorted by key."""
    keys, tokens = block.values.sort(by="key").flatten()
    term_indexes = (
        pc.index_in(tokens.flatten(), lexicon.values).fill_null(-1).to_numpy()
    )
    doc_indexes = np.repeat(np.arange(len(keys)), tokens.value_lengths().to_numpy())
    flat_indexes, counts = np.unique(
        (doc_indexes * len(lexicon) + term_indexes)[term_indexes >= 0],
        return_counts=True,
    )
    nonempty_doc_indexes, lengths = np.unique(
        flat_indexes // len(lexicon), return_counts=True
    )
    return (
        keys.to_numpy()[nonempty_doc_indexes],
        lengths,
        flat_indexes % len(lexicon),
        counts,
    )


def _chunk_batches(batches: Batches) -> Batches:
    for blocks in batches:
        chunk_ids = (
            np.cumsum(blocks["counts"].value_lengths().to_numpy()) // _COUNTS_PER_CHUNK
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(blocks.slice, starts, lengths)


class _BlockStack:
    """Vectorized blocks combined into one corpus over concatenated vocabularies, for batch processing in NumPy."""

    def __init__(self, blocks: pa.RecordBatch, settings: LdaSettings) -> None:
        self.settings = settings
        self.sizes = blocks["vocabulary_size"].to_numpy()
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.group_hashes = blocks["group_hash"].to_numpy().view(np.uint64)
        self.n_blocks = np.repeat(blocks["n_blocks"].to_numpy(), self.sizes)[:, None]

        keys, lengths, term_indexes, counts = (
            blocks[name].flatten().to_numpy() for name in _BLOCK_LIST_COLUMNS
        )
        term_offsets = np.repeat(
            self.offsets[:-1], blocks["terms"].value_lengths().to_numpy()
        )
        self.keys = keys.view(np.uint64)
        self.corpus = Corpus(lengths, term_offsets + term_indexes, counts)

    def starting_weights(self) -> np.ndarray:
        """Initialize weights near 1, with just enough noise to break the symmetry between topics."""
        return np.concatenate(
            [
                self._random(group_hash).gamma(
                    100, 0.01, (size, self.settings.n_topics)
                )
                for group_hash, size in zip(self.group_hashes, self.sizes, strict=True)
            ]
        )

    def step(self, weights: np.ndarray, iteration: int) -> np.ndarray:
        """Run one online update. Summing the results over a group's blocks gives its new weights."""
        settings = self.settings
        random_values = (
            hash_array(
                self.keys ^ self._random(iteration).integers(2**64, dtype=np.uint64)
            )
            / 2**64
        )
        batch = self.corpus.where(random_values <= settings.batch_fraction)
        counts = (
            compute_expected_counts(batch, compute_affinities(weights, self.sizes))
            / settings.batch_fraction
        )
        rate = settings.step_size(iteration)
        return (
            (1 - rate) * weights + rate * settings.prior
        ) / self.n_blocks + rate * counts

    def per_block(self, weights: np.ndarray) -> pa.ListArray:
        """Split the stacked weights into one flat list per block."""
        return pa.ListArray.from_arrays(
            self.offsets * self.settings.n_topics, weights.ravel()
        )

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed % 2**64, int(stream_id)])
