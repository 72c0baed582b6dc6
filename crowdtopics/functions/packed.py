"""Helpers for packed lists: the space-delimited strings of ids or hashtags used in the stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whole token consisting of an optional sign followed by ASCII digits.
_INTEGER_TOKEN_PATTERN = r"(?<![^ ])[+-]?[0-9]+(?![^ ])"


def pack(values: Column) -> Column:
    """Join an array with single spaces. Null elements are skipped and a null array returns ``''``."""
    return F.concat_ws(" ", values.cast("array<string>"))


def split_packed(packed: Column | str) -> Column:
    """Split a packed list into non-empty tokens, preserving order. Returns null for null input."""
    return F.array_remove(F.split(packed, " "), "")


def extract_integer_tokens(packed: Column | str) -> Column:
    """Extract integer tokens as strings. Values may exceed the 64-bit range."""
    return F.regexp_extract_all(packed, F.lit(_INTEGER_TOKEN_PATTERN), 0)


def unpack_ids(packed: Column | str) -> Column:
    """Parse a packed list into 64-bit ids, preserving order and duplicates.

    Invalid tokens are dropped. Returns null for null input.
    """
    return F.array_compact(extract_integer_tokens(packed).try_cast("array<bigint>"))


def tag_set(packed: Column | str) -> Column:
    """Return the distinct lowercased hashtags in a packed list."""
    return F.array_distinct(split_packed(F.lower(packed)))
