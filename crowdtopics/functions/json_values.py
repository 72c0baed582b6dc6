"""Strict JSON parsing.

Spark's parsers ignore trailing content after the first value on a line, and its casts coerce between
``5`` and ``"5"``. These expressions reject both trailing content and type mismatches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Maps each SQL type to the schema_of_variant type name of the JSON values it accepts.
_VARIANT_TYPES = {
    "bigint": "BIGINT",
    "int": "BIGINT",
    "string": "STRING",
    "boolean": "BOOLEAN",
}


def parse_object(line: Column, keys: Sequence[str]) -> Column:
    """Parse a line into a struct with one VARIANT per key, or null if it is not exactly one JSON object.

    A missing key becomes SQL null, and a JSON null becomes a VARIANT null. The line is wrapped in an
    envelope that ends with its hash as a sentinel, which the parser only reaches after consuming the whole line.
    """
    line_hash = F.xxhash64(line)
    envelope = F.concat(
        F.lit('{"items":['),
        line,
        F.lit('],"seal":'),
        line_hash.cast("string"),
        F.lit("}"),
    )
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    parsed = F.from_json(
        envelope,
        f"items array<struct<{fields}>>, seal bigint, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_item(result: Column) -> Column:
        is_valid = (
            result["corrupt"].isNull()
            & (result["seal"] == line_hash)
            & (F.size(result["items"]) == 1)
        )
        return F.when(is_valid, F.get(result["items"], 0))

    # Transforming a one-element array binds the result to a lambda variable, so the line is parsed only once.
    return F.get(F.transform(F.array(parsed), extract_single_item), 0)


def extract_typed_value(
    value: Column, sql_type: str, path: str | None = None
) -> Column:
    """Cast a VARIANT, or its value at ``path``, to ``sql_type``; null if missing, mistyped or out of range."""
    variant = F.try_variant_get(value, path, "variant") if path else value
    return F.when(
        F.schema_of_variant(variant) == _VARIANT_TYPES[sql_type],
        variant.try_cast(sql_type),
    )


def extract_typed_entities(value: Column, key: str, sql_type: str) -> Column:
    """Convert a JSON array of objects to an array of structs with the single field ``key``; null for non-arrays."""
    return F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda entity: F.struct(
            extract_typed_value(entity, sql_type, f"$.{key}").alias(key)
        ),
    )
