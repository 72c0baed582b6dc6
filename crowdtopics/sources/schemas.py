"""Schema definitions and validation for the inputs and stores."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_INT = IntegerType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_HASHTAG_ENTITIES = ArrayType(_struct(text=_STRING))

# The live post stream, one row per delivery. A post may be delivered late or more than once.
RAW_POSTS = _struct(
    post_id=_ID,
    received_at=_TIMESTAMP,
    created_at=_TIMESTAMP,
    userid=_ID,
    text=_STRING,
    lang=_STRING,
    author=_struct(
        screen_name=_STRING,
        followers_count=_INT,
        friends_count=_INT,
        location=_STRING,
        is_protected=_BOOLEAN,
    ),
    hashtag_entities=_HASHTAG_ENTITIES,
    mention_entities=ArrayType(_struct(id=_ID)),
)

# A post stream as unparsed JSON lines.
FEED_LINES = _struct(line_id=_ID, received_at=_TIMESTAMP, payload=_STRING)

# The post store. Lists are serialized as strings. followers is null if not yet fetched, '' if there are none.
STORED_POSTS = _struct(
    doc_id=_ID,
    text=_STRING,
    userid=_ID,
    screen_name=_STRING,
    followers_count=_INT,
    friends_count=_INT,
    hashtags=_STRING,
    location=_STRING,
    mentionids=_STRING,
    followers=_STRING,
)

# Logged responses from the follower service. followers is null if the request failed.
FOLLOWER_LISTS = _struct(
    fetch_id=_ID, userid=_ID, fetched_at=_TIMESTAMP, followers=ArrayType(_ID)
)

# Logged responses from the user service.
USER_LOOKUPS = _struct(
    lookup_id=_ID,
    userid=_ID,
    fetched_at=_TIMESTAMP,
    error_code=_INT,
    is_protected=_BOOLEAN,
    status=_STRING,
    hashtag_entities=_HASHTAG_ENTITIES,
)

# Posts loaded from a saved log, by UTC arrival date.
_POST_FIELDS = [
    field for field in STORED_POSTS if field.name not in ("doc_id", "followers")
]
DAILY_POSTS = StructType([*_struct(received_date=DateType()), *_POST_FIELDS])

# The profile store: a user's latest post at the time of each stored lookup.
PROFILES = _struct(profile_id=_ID, userid=_ID, status=_STRING, hashtags=_STRING)

# Whole message files: header lines, a blank line, then paragraphs.
FORUM_MESSAGES = _struct(message_id=_ID, board=_STRING, content=_STRING)

# Raw stop-word lines. The 'base' list applies to every job; the others are named after their job.
STOP_WORDS = _struct(list_name=_STRING, word=_STRING)

# One line of a raw stream capture file.
WIRE_LINES = _struct(payload=_STRING)

# Feed lines that are not valid posts, with the rejection reason.
REJECTED_LINES = StructType([*FEED_LINES, *_struct(reason=_STRING)])

# Community membership, one row per member.
MEMBERS = _struct(userid=_ID, community=_ID)

# A saved topic model: one row per vocabulary term, with its topic weights and the training document count.
TOPIC_MODEL = _struct(
    term_index=_INT,
    term=_STRING,
    weights=ArrayType(DoubleType()),
    n_documents=LongType(),
)

DATASET_SCHEMAS = {
    "raw_posts": RAW_POSTS,
    "feed_lines": FEED_LINES,
    "stored_posts": STORED_POSTS,
    "follower_lists": FOLLOWER_LISTS,
    "user_lookups": USER_LOOKUPS,
    "profiles": PROFILES,
    "forum_messages": FORUM_MESSAGES,
    "stop_words": STOP_WORDS,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def validate_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise a ``SchemaError`` listing all mismatches, if any. Extra columns and column order are ignored."""
    mismatches = _find_mismatches(actual, expected, "")
    if mismatches:
        raise SchemaError(
            f"{table} does not match its declared schema: {'; '.join(mismatches)}"
        )


def _find_mismatches(
    actual: DataType | None, expected: DataType, column_path: str
) -> list[str]:
    if actual is None:
        return [f"column {column_path} ({expected.simpleString()}) is missing"]
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _find_mismatches(
            actual.elementType, expected.elementType, f"{column_path}[]"
        )
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        prefix = f"{column_path}." if column_path else ""
        return [
            mismatch
            for field in expected
            for mismatch in _find_mismatches(
                actual_types.get(field.name), field.dataType, prefix + field.name
            )
        ]
    if actual != expected:
        return [
            f"column {column_path} is {actual.simpleString()}, expected {expected.simpleString()}"
        ]
    return []
