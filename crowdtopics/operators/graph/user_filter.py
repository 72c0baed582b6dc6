"""A broadcast Bloom filter for filtering a large table by user id without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.sources.scratch import stage

# The broadcast is capped at 2**18 64-bit words, regardless of the number of users.
_WORD_BITS = 18
_BITS_PER_USER = 4


class UserBloomFilter:
    """A Bloom filter over the ids in the single-column DataFrame ``users``, which may contain duplicates.

    There are no false negatives. False positives are deterministic, at a rate of about 1 in 250 for a million
    users and higher beyond that. Use it where false positives add work but do not change the result.
    """

    def __init__(self, users: DataFrame) -> None:
        (user_col,) = users.columns
        word_index, mask = _get_word_index_and_mask(user_col)
        words = users.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(stage(words, "user-filter"))

    def reaching(self, df: DataFrame, user_cols: Sequence[str]) -> DataFrame:
        """Return the rows where the id in any of ``user_cols`` passes the Bloom filter."""
        joined, conditions = df, []
        for user_col in user_cols:
            word_index, mask = _get_word_index_and_mask(user_col)
            words = self._words.toDF(f"_word_{user_col}", f"_bits_{user_col}")
            joined = joined.join(
                words, word_index == F.col(f"_word_{user_col}"), "left"
            )
            conditions.append(F.col(f"_bits_{user_col}").bitwiseAND(mask) == mask)
        return joined.where(reduce(or_, conditions)).select(*df.columns)


def _get_word_index_and_mask(user_col: str) -> tuple[Column, Column]:
    """Hash a user id, taking the word index from the high bits and the bit mask from the lowest 6-bit groups."""
    hash_expr = f"xxhash64({user_col})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(_BITS_PER_USER)
    )
    return F.expr(f"shiftrightunsigned({hash_expr}, {64 - _WORD_BITS})"), F.expr(
        " | ".join(bit_exprs)
    )
