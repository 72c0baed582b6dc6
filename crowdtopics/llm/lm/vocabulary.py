"""Token counting and mapping of tokens to the network's reduced symbol set.

The most frequent words get dedicated symbols. All other words are grouped by their first two bytes.
The network predicts the group, whose probability is distributed over its words by corpus count.

A token is a 64-bit integer: a hash of the word, with its group in the lowest byte. Spark aggregates and
joins integers at less than half the cost of strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.llm.arrays import MEGABYTE, split_batches
from crowdtopics.llm.lm.gru import END_SYMBOL
from crowdtopics.llm.words import NON_WHITESPACE_MASK, split_words

_GROUP_BITS = 8
_N_GROUPS = 251
# The end token has its own group, numbered after the word groups.
_END_TOKEN = _N_GROUPS
_COUNT_BATCH_BYTES = 40 * MEGABYTE


def tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on ASCII whitespace and append an end token. Return all tokens and the count per text."""
    tokens, lengths = [], []
    # Use small chunks that fit in the CPU cache.
    for chunk in split_batches([batch], MEGABYTE // 4):
        words = split_words(chunk["text"], NON_WHITESPACE_MASK)
        keys = words.hashes() << _GROUP_BITS | words.prefixes(2) % _N_GROUPS
        tokens.append(
            np.insert(keys.view(np.int64), np.cumsum(words.counts), _END_TOKEN)
        )
        lengths.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(lengths)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return ``(token, n)`` counts for the ``text`` column, pre-aggregating each batch to one row per token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            yield pa.record_batch(
                list(np.unique(tokenize_batch(batch)[0], return_counts=True)),
                ["token", "n"],
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token bigint, n bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """A size-bounded summary of the token counts, broadcast to every task: the most frequent tokens and totals.

    ``symbol_counts`` holds the number of training tokens per symbol. For a group symbol, ``shares`` holds the
    add-one smoothing denominator, including one pseudocount for unseen words; for other symbols it is 0.
    """

    listed: np.ndarray
    listed_counts: np.ndarray
    word_symbols: np.ndarray
    group_symbols: np.ndarray
    symbol_counts: np.ndarray
    shares: np.ndarray
    n_distinct: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.symbol_counts.sum())

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Map each token to its symbol."""
        return self._symbols(tokens, self._word_index.get_indexer(tokens))

    def symbols_and_counts(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and training count. The count is 0 for tokens not in ``listed``."""
        indices = self._listed_index.get_indexer(tokens)
        return self._symbols(tokens, indices), np.append(self.listed_counts, 0)[indices]

    @cached_property
    def _word_index(self) -> pd.Index:
        return pd.Index(self.listed[: len(self.word_symbols)])

    @cached_property
    def _listed_index(self) -> pd.Index:
        return pd.Index(self.listed)

    def _symbols(self, tokens: np.ndarray, indices: np.ndarray) -> np.ndarray:
        fallback_symbols = self.group_symbols.take(
            tokens & 2**_GROUP_BITS - 1, mode="clip"
        )
        has_word_symbol = (indices >= 0) & (indices < len(self.word_symbols))
        return np.where(
            has_word_symbol,
            self.word_symbols.take(indices, mode="clip"),
            fallback_symbols,
        )


def build_vocabulary(counts: DataFrame, n_words: int, n_listed: int) -> Vocabulary:
    """Build a vocabulary of the ``n_listed`` most frequent words. The top ``n_words`` get dedicated symbols."""
    grouped = counts.withColumn("group", F.pmod("token", F.lit(2**_GROUP_BITS)))
    group_counts, n_distinct = np.zeros((2, _N_GROUPS + 1), np.int64)
    for group, *totals in (
        grouped.groupBy("group").agg(F.sum("n"), F.count("*")).collect()
    ):
        group_counts[group], n_distinct[group] = totals

    top_words = _get_most_frequent_words(
        grouped.where(F.col("token") != _END_TOKEN), max(n_listed, n_words)
    )
    word_counts, word_groups = (
        top_words[name].to_numpy()[:n_words] for name in ("n", "group")
    )
    n_end_tokens = group_counts[_N_GROUPS:]
    total_distinct = int(n_distinct.sum())
    np.subtract.at(group_counts, word_groups, word_counts)
    np.subtract.at(n_distinct, word_groups, 1)

    # END_SYMBOL keeps its id. The rest are numbered by descending frequency, as the softmax classes expect.
    frequencies = np.concatenate([n_end_tokens, word_counts, group_counts[:-1]])
    denominators = np.concatenate(
        [np.zeros(1 + len(word_counts), np.int64), (group_counts + n_distinct + 1)[:-1]]
    )
    order = np.insert(1 + np.argsort(-frequencies[1:], kind="stable"), END_SYMBOL, 0)
    word_symbols, group_symbols = np.split(
        np.argsort(order).astype(np.int32), [-_N_GROUPS]
    )
    return Vocabulary(
        listed=np.insert(top_words["token"].to_numpy(), 0, _END_TOKEN),
        listed_counts=np.concatenate([n_end_tokens, top_words["n"].to_numpy()]),
        word_symbols=word_symbols,
        group_symbols=group_symbols,
        symbol_counts=frequencies[order],
        shares=denominators[order],
        n_distinct=total_distinct,
    )


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words by count. A minimum-count filter avoids every task sending ``limit`` rows."""
    histogram = (
        word_counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
    )
    cutoff_index = np.searchsorted(np.cumsum(histogram["count"].to_numpy()), limit)
    min_count = (
        histogram["n"][cutoff_index].as_py() if cutoff_index < len(histogram) else 0
    )
    return (
        word_counts.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "token")
        .limit(limit)
        .toArrow()
    )
