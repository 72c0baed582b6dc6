"""Parse the JSON feed into posts and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.json_values import (
    parse_object,
    extract_typed_entities,
    extract_typed_value,
)
from crowdtopics.functions.text import trim_white_space
from crowdtopics.sources.schemas import FEED_LINES, RAW_POSTS

_POST_KEYS = (
    "id",
    "createdAt",
    "text",
    "lang",
    "user",
    "hashtagEntities",
    "userMentionEntities",
)
# These keys identify the feed's post-deletion and rate-limit notices.
_NOTICE_KEYS = ("delete", "limit")


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each feed line into the raw post columns and a rejection ``reason``, null for valid posts.

    Missing or wrongly typed fields become null. A valid post is a single complete JSON object with
    an id, an author id and text. Other lines are classified as ``blank``, ``malformed``, ``notice`` or
    ``incomplete``. Invalid input never fails the job.
    """
    # Using a generator (explode) stops the optimizer from inlining the parser into downstream filters and columns.
    document = F.explode(
        F.array(parse_object(F.col("payload"), _POST_KEYS + _NOTICE_KEYS))
    )
    json, user = F.col("json"), F.col("json.user")
    parsed = lines.withColumn("json", document).withColumns(
        {
            "post_id": extract_typed_value(json["id"], "bigint"),
            "created_at": extract_typed_value(json["createdAt"], "string").try_cast(
                "timestamp"
            ),
            "userid": extract_typed_value(user, "bigint", "$.id"),
            "text": extract_typed_value(json["text"], "string"),
            "lang": extract_typed_value(json["lang"], "string"),
            "author": F.struct(
                extract_typed_value(user, "string", "$.screenName").alias(
                    "screen_name"
                ),
                extract_typed_value(user, "int", "$.followersCount").alias(
                    "followers_count"
                ),
                extract_typed_value(user, "int", "$.friendsCount").alias(
                    "friends_count"
                ),
                extract_typed_value(user, "string", "$.location").alias("location"),
                extract_typed_value(user, "boolean", "$.isProtected").alias(
                    "is_protected"
                ),
            ),
            "hashtag_entities": extract_typed_entities(
                json["hashtagEntities"], "text", "string"
            ),
            "mention_entities": extract_typed_entities(
                json["userMentionEntities"], "id", "bigint"
            ),
        }
    )
    is_post = (
        F.col("post_id").isNotNull()
        & F.col("userid").isNotNull()
        & F.col("text").isNotNull()
    )
    reason = (
        F.when(is_post, F.lit(None))
        .when(F.coalesce(trim_white_space("payload"), F.lit("")) == "", "blank")
        .when(json.isNull(), "malformed")
        .when(F.coalesce(*(json[key] for key in _NOTICE_KEYS)).isNotNull(), "notice")
        .otherwise("incomplete")
    )
    return parsed.withColumn("reason", reason).drop("json")


def get_valid_posts(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as raw posts with their ``line_id``."""
    return parsed.where(F.col("reason").isNull()).select("line_id", *RAW_POSTS.names)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected feed lines unchanged, with their rejection reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*FEED_LINES.names, "reason")
