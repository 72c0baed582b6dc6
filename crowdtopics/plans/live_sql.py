"""DuckDB reference SQL for the final output tables of the streaming queries."""

from crowdtopics.plans.ingest_sql import ARCHIVED_POSTS
from crowdtopics.plans.inputs_sql import (
    CURRENT_LISTS,
    PACKED_HASHTAGS,
    PASSES_INGEST_RULES,
    community_ctes,
    enriched_posts_ctes,
    utc_hour_sql,
    edges_sql,
)
from crowdtopics.plans.stores_sql import profile_lookup_ctes
from crowdtopics.plans.topics_sql import community_summaries_sql

COMMUNITY_SUMMARIES_AFTER_CHAIN = f"""
WITH RECURSIVE ingested AS (FROM stored_posts UNION ALL BY NAME {ARCHIVED_POSTS}),
{enriched_posts_ctes("ingested")}, {profile_lookup_ctes("enriched")}, {community_ctes(edges_sql("enriched"))},
{community_summaries_sql("collected")}
"""

INGESTED_AND_ENRICHED = f"""
WITH ingested AS (FROM stored_posts UNION ALL BY NAME {ARCHIVED_POSTS}), {enriched_posts_ctes("ingested")} FROM enriched
"""

FIRST_DELIVERIES = """
SELECT post_id, received_at, created_at, userid, text, author.followers_count AS followers_count
FROM raw_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
"""

LOWER_CASE_POSTS = f"SELECT post_id, userid, lower(text) AS text FROM raw_posts WHERE {PASSES_INGEST_RULES}"

POSTS_WITH_FOLLOWERS = f"""
WITH {CURRENT_LISTS}
SELECT post_id, userid, page AS followers
FROM raw_posts LEFT JOIN current_lists USING (userid) WHERE {PASSES_INGEST_RULES}
"""

LIVE_PROFILES = f"""
WITH posted AS (
    SELECT userid, post_id, lower(text) AS status, {PACKED_HASHTAGS} AS hashtags
    FROM raw_posts WHERE NOT author.is_protected AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY created_at DESC, post_id DESC, received_at DESC) = 1
)
SELECT * FROM posted
UNION ALL
SELECT userid, NULL, status, hashtags FROM profiles WHERE userid NOT IN (SELECT userid FROM posted)
QUALIFY profile_id = max(profile_id) OVER (PARTITION BY userid)
"""

QUEUED_AUTHORS = f"""
SELECT userid, received_at AS first_seen, post_id
FROM raw_posts WHERE {PASSES_INGEST_RULES} AND userid NOT IN (SELECT userid FROM profiles)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY received_at, post_id) = 1
"""

HASHTAG_TRENDS = f"""
SELECT hour_start, hashtag, count(DISTINCT post_id) AS n_posts, count(DISTINCT userid) AS n_authors
FROM (
    SELECT {utc_hour_sql("created_at")} AS hour_start, post_id, userid,
        unnest([lower(entity.text) FOR entity IN hashtag_entities]) AS hashtag
    FROM raw_posts WHERE {PASSES_INGEST_RULES} AND received_at <= created_at + INTERVAL 2 HOUR
)
WHERE hashtag <> '' GROUP BY ALL
"""

COMMUNITY_ACTIVITY = f"""
WITH RECURSIVE {community_ctes()}
SELECT community, {utc_hour_sql("created_at")} AS hour_start,
    count(DISTINCT post_id) AS n_posts, count(DISTINCT userid) AS n_authors
FROM raw_posts JOIN members USING (userid) WHERE {PASSES_INGEST_RULES} GROUP BY ALL
"""

CURRENT_EDGES = f"""
WITH {CURRENT_LISTS}
SELECT DISTINCT * FROM (SELECT unnest(page) AS src, userid AS dst, fetched_at FROM current_lists) WHERE src <> dst
"""

CURRENT_COMMUNITIES = f"""
WITH RECURSIVE {CURRENT_LISTS},
{community_ctes("SELECT 0 AS graph, unnest(page) AS src, userid AS dst FROM current_lists")}
SELECT userid, community FROM members
"""
