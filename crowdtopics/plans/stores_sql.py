"""DuckDB reference SQL for the store queries."""

from crowdtopics.plans.inputs_sql import (
    CURRENT_LISTS,
    PACKED_HASHTAGS,
    PASSES_CLEANING_RULES,
    enriched_posts_ctes,
    parse_ids_sql,
)

_AUDIT_CHECKS = [
    ("unfetched", "stored_posts", "followers IS NULL"),
    ("empty_followers", "stored_posts", "followers = ''"),
    (
        "junk_follower",
        "stored_posts",
        f"followers <> '' AND len({parse_ids_sql('followers')}) < len(string_split(followers, ' '))",
    ),
    (
        "self_follow",
        "stored_posts",
        f"list_contains({parse_ids_sql('followers')}, userid)",
    ),
    ("zero_followers", "stored_posts", "followers_count = 0"),
    ("no_hashtags", "stored_posts", "hashtags = ''"),
    ("null_status", "profiles", "status IS NULL"),
    ("repeated_user", "profiles", "count(*) OVER (PARTITION BY userid) > 1"),
    ("no_blank_line", "profiles", "NOT contains(status, chr(10) || chr(10))"),
]

STORE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) FILTER (flagged) AS n_rows,
        count(DISTINCT userid) FILTER (flagged) AS n_users, count(*) AS n_total
    FROM (SELECT userid, {condition} AS flagged FROM {table})
    """ for name, table, condition in _AUDIT_CHECKS)

TYPED_POSTS = f"""
WITH split AS (
    SELECT doc_id, userid, [tag FOR tag IN string_split(hashtags, ' ') IF tag <> ''] AS tags,
        {parse_ids_sql("mentionids")} AS mentioned, {parse_ids_sql("followers")} AS following,
        concat_ws(' ', mentionids, followers) AS both_lists
    FROM stored_posts
)
SELECT doc_id, userid, tags AS hashtags, mentioned AS mentionids, following AS followers,
    CAST(len(regexp_extract_all(both_lists, '[^ ]+')) - len({parse_ids_sql("both_lists")}) AS INTEGER) AS n_junk
FROM split
"""

CLEANED_POSTS = f"SELECT * FROM stored_posts WHERE {PASSES_CLEANING_RULES}"

CURRENT_PAGES = f"WITH {CURRENT_LISTS} SELECT userid, fetch_id, fetched_at, page AS followers FROM current_lists"

PENDING_REQUESTS = f"""
SELECT userid, first(screen_name ORDER BY doc_id DESC) FILTER (followers IS NULL) AS screen_name,
    count(*) - count(followers) AS n_pending, count(followers) > 0 AS has_stored_list
FROM stored_posts WHERE {PASSES_CLEANING_RULES}
GROUP BY userid HAVING n_pending > 0
"""

ENRICHED_POSTS = f"WITH {enriched_posts_ctes()} SELECT * FROM enriched"

FOLLOWER_CHANGES = """
WITH ends AS (
    SELECT userid, first(followers ORDER BY fetched_at, fetch_id) AS earliest,
        last(followers ORDER BY fetched_at, fetch_id) AS latest
    FROM follower_lists WHERE followers IS NOT NULL GROUP BY userid
),
sightings AS (
    SELECT userid, unnest(earliest) AS follower_id, 'lost' AS change FROM ends
    UNION SELECT userid, unnest(latest), 'gained' FROM ends
)
SELECT userid, follower_id, min(change) AS change_type
FROM sightings WHERE follower_id <> userid GROUP BY ALL HAVING count(*) = 1
"""


def _user_appearances_cte(posts_table: str) -> str:
    return f"""
users AS (
    SELECT userid, bool_or(wrote) AS is_author, count(*) AS n_appearances
    FROM (
        SELECT userid, true AS wrote FROM {posts_table}
        UNION ALL SELECT unnest({parse_ids_sql("followers")}), false FROM {posts_table}
    )
    GROUP BY userid
)"""


def _latest_lookups_cte(condition: str) -> str:
    return f"""
answers AS (
    SELECT userid, lookup_id, error_code, is_protected, lower(status) AS status, {PACKED_HASHTAGS} AS hashtags
    FROM user_lookups WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY fetched_at DESC, lookup_id DESC) = 1
)"""


def profile_lookup_ctes(posts_table: str = "stored_posts") -> str:
    """Return CTEs defining ``outcomes`` and ``collected``.

    ``outcomes`` holds the lookup outcome of each user in ``posts_table``. ``collected`` is the profile
    store with the new profiles appended.
    """
    return f"""{_user_appearances_cte(posts_table)}, {_latest_lookups_cte("true")},
outcomes AS (
    SELECT userid, is_author, status, hashtags,
        CASE
            WHEN userid IN (SELECT userid FROM profiles) THEN 'known'
            WHEN lookup_id IS NULL THEN 'no_answer'
            WHEN error_code IS NOT NULL THEN 'failed'
            WHEN coalesce(is_protected, true) THEN 'protected'
            WHEN status IS NULL THEN 'no_status'
            ELSE 'stored'
        END AS outcome
    FROM users LEFT JOIN answers USING (userid)
),
collected AS (
    SELECT userid, status, hashtags, false AS is_new FROM profiles
    UNION ALL SELECT userid, status, hashtags, true FROM outcomes WHERE outcome = 'stored'
)"""


USERS_IN_POSTS = f"WITH {_user_appearances_cte('stored_posts')} SELECT * FROM users"

LOOKUP_QUEUE = f"{USERS_IN_POSTS} ANTI JOIN profiles USING (userid)"

LOOKUP_OUTCOMES = f"""
WITH {profile_lookup_ctes()}
SELECT outcome, count(userid) AS n_users, count(userid) FILTER (is_author) AS n_authors
FROM (SELECT unnest(['known', 'no_answer', 'failed', 'protected', 'no_status', 'stored']) AS outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome
"""

COLLECTED_PROFILES = f"WITH {profile_lookup_ctes()} SELECT * FROM collected"

REFRESHED_PROFILES = f"""
WITH {_latest_lookups_cte("error_code IS NULL")},
usable AS (SELECT * FROM answers WHERE NOT is_protected AND status IS NOT NULL)
SELECT userid, status, hashtags, IF(userid IN (SELECT userid FROM profiles), 'updated', 'inserted') AS outcome
FROM usable
UNION ALL
SELECT userid, status, hashtags, 'kept' FROM profiles
WHERE userid NOT IN (SELECT userid FROM usable UNION SELECT userid FROM answers WHERE is_protected)
QUALIFY profile_id = max(profile_id) OVER (PARTITION BY userid)
"""


def _remove_protected_ids_sql(ids_col: str) -> str:
    is_protected = "regexp_full_match(piece, '[+-]?[0-9]+') AND list_contains(ids, TRY_CAST(piece AS BIGINT))"
    remaining_tokens = f"[piece FOR piece IN string_split({ids_col}, ' ') IF NOT coalesce({is_protected}, false)]"
    return f"IF({ids_col} IS NULL, NULL, coalesce(array_to_string({remaining_tokens}, ' '), '')) AS {ids_col}"


ROWS_AFTER_PURGE = f"""
WITH answers AS (
    FROM user_lookups WHERE error_code IS NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY fetched_at DESC, lookup_id DESC) = 1
),
protected AS (SELECT userid FROM answers WHERE is_protected)
SELECT 'posts' AS store, doc_id AS row_id, userid, {_remove_protected_ids_sql("followers")}, {_remove_protected_ids_sql("mentionids")}
FROM stored_posts ANTI JOIN protected USING (userid), (SELECT list(userid) AS ids FROM protected)
UNION ALL
SELECT 'profiles', profile_id, userid, NULL, NULL FROM profiles ANTI JOIN protected USING (userid)
"""
