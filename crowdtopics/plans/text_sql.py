"""DuckDB reference SQL for the text queries, including exact results for the approximate queries."""

from crowdtopics.plans.inputs_sql import (
    PASSES_INGEST_RULES,
    community_ctes,
    link_graph_ctes,
    edges_sql,
    stop_list_sql,
    tokenise_sql,
)

_STATUS_BODY = r"regexp_extract(status, '(?s)\n\n(.*)', 1)"


def vocabulary_ctes(
    documents_query: str, job: str, max_terms: int, min_documents: int
) -> str:
    """Return CTEs defining ``occurrences``, ``counted`` and ``vocabulary``.

    ``documents_query`` must select ``(community, document, status)``.
    """
    return f"""
occurrences AS MATERIALIZED (
    SELECT * FROM (SELECT community, document, unnest({tokenise_sql(_STATUS_BODY)}) AS term FROM ({documents_query}))
    WHERE term NOT IN {stop_list_sql(job)}
),
counted AS (SELECT community, term, count(*) AS n, count(DISTINCT document) AS df FROM occurrences GROUP BY ALL),
vocabulary AS (
    SELECT community, term,
        CAST(row_number() OVER (PARTITION BY community ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index, n, df
    FROM counted WHERE df >= {min_documents} QUALIFY term_index < {max_terms}
)"""


def community_vocabulary_ctes(profiles_table: str = "profiles") -> str:
    """Return ``vocabulary_ctes`` for the statuses of the users in ``members``."""
    documents_query = f"""
    SELECT community, row_number() OVER () AS document, status FROM members JOIN {profiles_table} USING (userid)"""
    return vocabulary_ctes(documents_query, "community", 1000, 1)


_GLOBAL_VOCABULARY_CTES = vocabulary_ctes(
    "SELECT 0 AS community, profile_id AS document, status FROM profiles",
    "global",
    10000,
    5,
)

STOP_LISTS = " UNION ALL ".join(f"""
    SELECT '{job}' AS job, word, regexp_full_match(word, '[a-z0-9]{{4,}}') AS can_match
    FROM {stop_list_sql(job)} WHERE word <> ''
    """ for job in ("community", "global"))

MESSAGE_BODIES = r"""
WITH trimmed AS (
    SELECT message_id, regexp_replace(content, '(^|[^\n])(\n\n)+$', '\1') AS content FROM forum_messages
)
SELECT message_id,
    IF(content IS NULL, NULL, coalesce(array_to_string(string_split(content, chr(10) || chr(10))[2:], ' '), ''))
        AS body
FROM trimmed
"""

STATUS_TERMS = f"""
SELECT profile_id, userid, tokens, [token FOR token IN tokens IF NOT list_contains(stopped, token)] AS terms
FROM (
    SELECT *, {tokenise_sql("status")} AS tokens,
        (SELECT coalesce(list(word), []) FROM {stop_list_sql("global")}) AS stopped
    FROM profiles
)
"""

TERM_STATISTICS = f"""
SELECT term, count(*) AS n, count(DISTINCT profile_id) AS df, count(DISTINCT userid) AS n_users,
    term IN {stop_list_sql("global")} AS is_stop_word
FROM (SELECT profile_id, userid, unnest({tokenise_sql("status")}) AS term FROM profiles) GROUP BY term
"""

GLOBAL_VOCABULARY = (
    f"WITH {_GLOBAL_VOCABULARY_CTES} SELECT * EXCLUDE (community) FROM vocabulary"
)

DOCUMENT_TERM_COUNTS = f"""
WITH {_GLOBAL_VOCABULARY_CTES},
vectors AS (
    SELECT document, list(term_index ORDER BY term_index) AS indexes, list(n ORDER BY term_index) AS counts
    FROM (
        SELECT document, term_index, CAST(count(*) AS INTEGER) AS n
        FROM occurrences JOIN vocabulary USING (term) GROUP BY ALL
    )
    GROUP BY document
)
SELECT profile_id, coalesce(indexes, []) AS term_indexes, coalesce(counts, []) AS term_counts
FROM profiles LEFT JOIN vectors ON document = profile_id WHERE status IS NOT NULL
"""

COMMUNITY_VOCABULARIES = f"WITH RECURSIVE {community_ctes()}, {community_vocabulary_ctes()} SELECT * FROM vocabulary"

DISTINCTIVE_TERMS = f"""
WITH RECURSIVE {community_ctes()}, {community_vocabulary_ctes()},
shares AS (SELECT *, CAST(sum(n) OVER (PARTITION BY term) AS BIGINT) AS n_all FROM counted)
SELECT community,
    CAST(row_number() OVER (PARTITION BY community ORDER BY n * n / n_all DESC, term) AS INTEGER) AS rank,
    term, n, n_all, n * n / n_all AS score
FROM shares QUALIFY rank <= 5
"""

_POST_TAGS = """
tags AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT doc_id, userid, unnest(string_split(lower(hashtags), ' ')) AS tag FROM stored_posts)
    WHERE tag <> ''
)"""

HASHTAG_PAIRS = f"""
WITH {_POST_TAGS}, uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts, count(DISTINCT a.userid) AS n_authors,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.doc_id = b.doc_id AND a.tag < b.tag GROUP BY a.tag, b.tag, a.n, b.n
"""

EXACT_HASHTAG_REACH = f"""
WITH {_POST_TAGS}, {link_graph_ctes()}
SELECT tag AS hashtag, count(DISTINCT userid) AS n_authors, count(DISTINCT src) AS reach
FROM (SELECT DISTINCT tag, userid FROM tags) LEFT JOIN (SELECT DISTINCT src, dst FROM edges) ON dst = userid
GROUP BY tag
"""

EXACT_STREAM_TERM_COUNTS = f"""
SELECT term, count(*) AS n FROM (SELECT unnest({tokenise_sql("text")}) AS term FROM raw_posts)
WHERE term NOT IN {stop_list_sql("base")} GROUP BY term
"""

HASHTAG_CHAINS = f"""
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT lower(entity.text) AS hashtag, userid, min(created_at) AS first_used
    FROM (SELECT unnest(hashtag_entities) AS entity, userid, created_at FROM raw_posts WHERE {PASSES_INGEST_RULES})
    WHERE entity.text <> '' GROUP BY ALL
),
sources AS MATERIALIZED (
    SELECT u.hashtag, u.userid, first(a.userid ORDER BY a.first_used DESC, a.userid) AS source_user
    FROM uses u
    JOIN (SELECT DISTINCT * FROM ({edges_sql()})) e ON e.src = u.userid
    JOIN uses a ON a.userid = e.dst AND a.hashtag = u.hashtag AND a.first_used < u.first_used
    GROUP BY ALL
),
chains AS (
    SELECT hashtag, userid, userid AS root_user, 0 AS depth FROM uses ANTI JOIN sources USING (hashtag, userid)
    UNION ALL
    SELECT s.hashtag, s.userid, root_user, depth + 1
    FROM chains c JOIN sources s ON s.hashtag = c.hashtag AND s.source_user = c.userid
)
FROM uses LEFT JOIN sources USING (hashtag, userid) JOIN chains USING (hashtag, userid)
"""
