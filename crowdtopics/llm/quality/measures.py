"""Text quality metrics. All are computed per row, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regexes, \s matches exactly the space and U+0009 to U+000D.
_PATTERN_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_mark_runs": r"[!?#*$%&]{2,}+",
    "n_capital_runs": r"\p{Lu}{2,}+",
    "n_letterless_words": r"\s[^\s\p{L}]++(?!\S)",
    "n_short_words": r" \p{L}{1,3}+(?= )",
    "n_sentence_ends": r"[.!?](?<![.!?]{2})(?!\S)",
}
METRICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_PATTERN_COUNTS,
)

_REPEAT_WINDOW = 3
_POSITION_BITS = 31


def with_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with the ``METRICS`` columns.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Lines are
    delimited by line feeds, ignoring blank lines; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated trigram. The other metrics count symbols,
    punctuation runs like ``!!``, uppercase runs, words without a letter, words of up to three letters,
    and single sentence-ending punctuation marks.
    """
    words, lines = F.col("_words"), F.col("_lines")
    tokenized_df = df.withColumns(
        {
            "_words": F.array_remove(F.split("text", r"\s"), ""),
            "_lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    metric_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten("_repeated"))),
        **{
            name: F.regexp_count("text", F.lit(pattern))
            for name, pattern in _PATTERN_COUNTS.items()
        },
    }
    passthrough_cols = [name for name in df.columns if name != "text"]
    return _with_repeated_windows(tokenized_df, words).select(
        *passthrough_cols,
        *(metric_exprs[name].cast("bigint").alias(name) for name in METRICS),
    )


def _with_repeated_windows(df: DataFrame, words: Column) -> DataFrame:
    """Add ``_repeated``: the word positions of each n-gram that occurs more than once.

    Sorting makes duplicates adjacent. Integers sort much faster than strings, so n-grams are first sorted
    by hash, with the position packed into the low bits. Only those that share a hash are then sorted as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def pack_sort_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def resolve_ngram(sort_key: Column) -> Column:
        start = sort_key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    last_start = F.size(words) - _REPEAT_WINDOW
    starts = F.when(last_start > 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    candidates = _filter_adjacent_duplicates(
        F.col("_by_hash"), lambda sort_key: F.shiftright(sort_key, _POSITION_BITS)
    )
    repeated = _filter_adjacent_duplicates(
        F.col("_by_words"), lambda ngram: ngram["words"]
    )
    return (
        df.withColumn("_by_hash", F.sort_array(F.transform(starts, pack_sort_key)))
        .withColumn("_by_words", F.sort_array(F.transform(candidates, resolve_ngram)))
        .withColumn(
            "_repeated",
            F.transform(
                repeated["start"], lambda pos: F.sequence(pos, pos + _REPEAT_WINDOW - 1)
            ),
        )
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share a key with an adjacent element."""

    def has_adjacent_duplicate(element: Column, i: Column) -> Column:
        return (key(element) == key(F.get(sorted_array, i - 1))) | (
            key(element) == key(F.get(sorted_array, i + 1))
        )

    return F.filter(sorted_array, has_adjacent_duplicate)
