"""DuckDB reference SQL for the ingest queries."""

from crowdtopics.plans.inputs_sql import (
    FLAT_POST,
    PASSES_INGEST_RULES,
    utc_date_sql,
    utc_hour_sql,
)

_RECEIVED_SECOND = "to_timestamp(floor(epoch(received_at)))"

POSTS_UNTIL_LIMIT = f"""
SELECT {FLAT_POST}, CAST(NULL AS VARCHAR) AS followers
FROM raw_posts WHERE {PASSES_INGEST_RULES}
QUALIFY rank() OVER (ORDER BY {_RECEIVED_SECOND}) <= 120
"""

ARCHIVED_POSTS = f"SELECT {FLAT_POST} FROM raw_posts WHERE {PASSES_INGEST_RULES}"

COPIES_PER_DELIVERY = f"""
SELECT post_id, received_at, userid, text, count(*) AS copies
FROM raw_posts WHERE {PASSES_INGEST_RULES} GROUP BY ALL
"""

POSTS_BY_DAY = f"""
SELECT {utc_date_sql("received_at")} AS received_date, {FLAT_POST} FROM raw_posts WHERE {PASSES_INGEST_RULES}
"""

FILTER_FUNNEL = f"""
SELECT {utc_hour_sql("received_at")} AS hour_start,
    CASE
        WHEN lang IS DISTINCT FROM 'en' THEN 'not_english'
        WHEN coalesce(author.followers_count, 0) <= 3 THEN 'few_followers'
        WHEN coalesce(author.is_protected, true) THEN 'protected'
        WHEN NOT contains(coalesce(text, ''), '#') THEN 'no_hash_sign'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_rows, count(DISTINCT userid) AS n_authors
FROM raw_posts GROUP BY ALL
"""

BATCH_PROGRESS = f"""
WITH batches AS (
    SELECT {_RECEIVED_SECOND} AS batch_start, count(*) AS n_received, count(*) FILTER {PASSES_INGEST_RULES} AS n_kept
    FROM raw_posts GROUP BY ALL
)
SELECT *, CAST(sum(n_kept) OVER (ORDER BY batch_start) AS BIGINT) AS collected FROM batches
"""

LATEST_STATUSES = """
SELECT userid, post_id, created_at, text AS status, count(DISTINCT post_id) OVER (PARTITION BY userid) AS n_posts
FROM raw_posts WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY created_at DESC, post_id DESC, received_at DESC) = 1
"""


def _extract_json_field(path: str, sql_type: str, json_col: str = "json") -> str:
    json_types = (
        "'BIGINT', 'UBIGINT'" if sql_type in ("BIGINT", "INTEGER") else f"'{sql_type}'"
    )
    value_expr = f"TRY_CAST(json_extract_string({json_col}, '$.{path}') AS {sql_type})"
    return (
        f"IF(json_type({json_col}, '$.{path}') IN ({json_types}), {value_expr}, NULL)"
    )


_PARSED_FEED = f"""
documents AS MATERIALIZED (SELECT *, IF(json_valid(payload), payload, NULL) AS json FROM feed_lines),
parsed AS (
    SELECT *, {_extract_json_field("id", "BIGINT")} AS post_id, {_extract_json_field("user.id", "BIGINT")} AS userid,
        {_extract_json_field("text", "VARCHAR")} AS text, {_extract_json_field("lang", "VARCHAR")} AS lang,
        struct_pack(
            screen_name := {_extract_json_field("user.screenName", "VARCHAR")},
            followers_count := {_extract_json_field("user.followersCount", "INTEGER")},
            friends_count := {_extract_json_field("user.friendsCount", "INTEGER")},
            location := {_extract_json_field("user.location", "VARCHAR")},
            is_protected := {_extract_json_field("user.isProtected", "BOOLEAN")}
        ) AS author,
        [struct_pack(text := {_extract_json_field("text", "VARCHAR", "item")})
            FOR item IN json_extract(json, '$.hashtagEntities[*]')] AS hashtag_entities,
        [struct_pack(id := {_extract_json_field("id", "BIGINT", "item")})
            FOR item IN json_extract(json, '$.userMentionEntities[*]')] AS mention_entities
    FROM documents
)"""

FEED_POSTS = f"""
WITH {_PARSED_FEED}
SELECT line_id, post_id, {FLAT_POST}
FROM parsed WHERE post_id IS NOT NULL AND userid IS NOT NULL AND {PASSES_INGEST_RULES}
"""

REJECTED_LINES = f"""
WITH {_PARSED_FEED}
SELECT line_id, received_at, payload,
    CASE
        WHEN regexp_full_match(coalesce(payload, ''), '[ \\t\\r\\n]*') THEN 'blank'
        WHEN json_type(json) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN list_has_any(json_keys(json), ['delete', 'limit']) THEN 'notice'
        ELSE 'incomplete'
    END AS reason
FROM parsed WHERE post_id IS NULL OR userid IS NULL OR text IS NULL
"""
