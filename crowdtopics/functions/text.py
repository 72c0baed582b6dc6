"""Tokenization of statuses and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_LINE = "\n\n"
# A token is a run of at least four ASCII letters or digits; any other character is a delimiter.
TOKEN_PATTERN = "[a-z0-9]{4,}"
WHITE_SPACE = " \t\r\n"


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_body(text: Column | str) -> Column:
    """Check whether the text contains a blank line separating the leading block from the body."""
    return F.contains(text, F.lit(BLANK_LINE))


def strip_leading_block(text: Column | str) -> Column:
    """Drop everything up to the first blank line and join the remaining paragraphs with a space.

    Trailing blank lines are ignored. Returns ``''`` if there is no blank line, and null for null input.
    """
    paragraphs = F.split(text, BLANK_LINE)
    last_nonempty_idx = F.array_max(
        F.transform(paragraphs, lambda part, idx: F.when(part != "", idx).otherwise(0))
    )
    return F.array_join(F.slice(paragraphs, 2, last_nonempty_idx), " ")


def tokenize(text: Column | str, drop_leading_block: bool = False) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates. Returns an empty array for null input."""
    if drop_leading_block:
        # Newlines already delimit tokens, so there is no need to split and rejoin the paragraphs.
        body_start = F.instr(text, BLANK_LINE)
        text = F.when(body_start > 0, F.substr(text, body_start))
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def is_token(word: Column | str) -> Column:
    """Check whether the whole word matches the token pattern used by ``tokenize``."""
    return F.rlike(word, F.lit(rf"\A{TOKEN_PATTERN}\z"))
