"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from functools import cache
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_dataframe

SHORT_WORDS = ["the", "of", "and", "to", "in", "a", "is", "it"]
LONG_WORDS = list(
    map("".join, product(("ber", "gal", "mon", "té"), "aeiou", "klmnprst"))
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "columns",
        "row",
        "start",
        "length",
        "ids",
        "task",
        "rank",
        "origin",
        "kept",
        "component",
        "other",
        "number",
    ),
    *(
        "n_words",
        "votes",
        "_words",
        "spans",
        "score",
        "n_tokens",
        "first",
        "level",
        "turn",
        "odd.name",
    ),
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        rng.choice(SHORT_WORDS if rng.random() < 0.35 else LONG_WORDS)
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "nul\x00byte no\xa0break line separator 😀 İ ẞ J̌ é it's 3.5, <|endoftext|>."),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(70)),
    (None, generate_text(8)),
    (None, None),
    (-(2**63), "x" * 30_000),
    (2**63 - 1, generate_text(9, 30_000)),
    (10, "again " * 3000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], n_parts: int = 3
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns whose names conflict with internal ones."""
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    ).repartition(n_parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    """Encode the full text with the ``tokenizers`` library and append the end-of-text token id."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
