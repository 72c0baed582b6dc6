"""DuckDB SQL shared by the other ``*_sql`` modules: predicates, expressions and common table expressions (CTEs).

This reference implementation favours clarity, follows the definitions directly and is independent of the Spark code.
"""

PASSES_INGEST_RULES = "(lang = 'en' AND author.followers_count > 3 AND NOT author.is_protected AND contains(text, '#'))"
PASSES_CLEANING_RULES = (
    "(followers_count IS DISTINCT FROM 0 AND hashtags IS DISTINCT FROM '')"
)
PACKED_HASHTAGS = (
    "coalesce(array_to_string([entity.text FOR entity IN hashtag_entities], ' '), '')"
)
FLAT_POST = f"""
    text, userid, author.screen_name AS screen_name, author.followers_count AS followers_count,
    author.friends_count AS friends_count, lower({PACKED_HASHTAGS}) AS hashtags, author.location AS location,
    coalesce(array_to_string([entity.id FOR entity IN mention_entities], ' '), '') AS mentionids"""
FIRST_PAGE = "[id FOR id IN followers IF id IS NOT NULL][1:5000]"

CURRENT_LISTS = f"""
current_lists AS (
    SELECT userid, fetch_id, fetched_at, {FIRST_PAGE} AS page FROM follower_lists WHERE followers IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""


def utc_hour_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the UTC hour, regardless of the connection's time zone."""
    return f"to_timestamp(floor(epoch({timestamp}) / 3600) * 3600)"


def utc_date_sql(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def parse_ids_sql(packed: str) -> str:
    """Return SQL that parses a space-delimited string into a list of ids, dropping invalid tokens."""
    is_valid_id = "regexp_full_match(piece, '[+-]?[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL"
    return f"[TRY_CAST(piece AS BIGINT) FOR piece IN string_split({packed}, ' ') IF {is_valid_id}]"


def tokenise_sql(text: str) -> str:
    """Return SQL that splits text into a list of lowercase tokens."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9]{{4,}}')"


def stop_list_sql(job: str) -> str:
    """Return a subquery that selects the base and job-specific stop words."""
    normalised_word = "lower(trim(word, ' ' || chr(9) || chr(13) || chr(10)))"
    return f"(SELECT DISTINCT {normalised_word} AS word FROM stop_words WHERE list_name IN ('base', '{job}'))"


def enriched_posts_ctes(posts_table: str = "stored_posts") -> str:
    """Return CTEs defining ``enriched``: the cleaned posts with missing follower lists backfilled."""
    return f"""{CURRENT_LISTS},
enriched AS (
    SELECT p.* REPLACE (
        coalesce(p.followers, IF(page IS NOT NULL, coalesce(array_to_string(page, ' '), ''), NULL)) AS followers
    )
    FROM {posts_table} p LEFT JOIN current_lists USING (userid) WHERE {PASSES_CLEANING_RULES}
)"""


def edges_sql(
    posts_table: str = "stored_posts", packed: str = "followers", graph: int = 0
) -> str:
    """Return a query for ``(graph, src, dst)`` edges from each id in the ``packed`` column to the post's author."""
    return f"SELECT {graph} AS graph, unnest({parse_ids_sql(packed)}) AS src, userid AS dst FROM {posts_table}"


def link_graph_ctes(edges_query: str = edges_sql()) -> str:
    """Return CTEs for each graph's ``edges``, ``links``, closed neighbourhoods (``around``) and their ``sizes``."""
    return f"""
edges AS MATERIALIZED (SELECT * FROM ({edges_query}) WHERE src <> dst),
links AS MATERIALIZED (
    SELECT DISTINCT graph, least(src, dst) AS user_a, greatest(src, dst) AS user_b FROM edges
),
around AS MATERIALIZED (
    SELECT DISTINCT graph, unnest([user_a, user_a, user_b, user_b]) AS userid,
        unnest([user_a, user_b, user_a, user_b]) AS neighbour
    FROM links
),
sizes AS MATERIALIZED (SELECT graph, userid, count(*) AS size FROM around GROUP BY ALL)"""


def similarity_ctes(edges_query: str = edges_sql()) -> str:
    """Return the link graph CTEs plus ``scored`` (each link's similarity) and ``strong`` (similarity >= 0.5)."""
    return f"""{link_graph_ctes(edges_query)},
sized AS MATERIALIZED (
    SELECT l.*, a.size AS size_a, b.size AS size_b,
        IF(a.size <= b.size, user_a, user_b) AS smaller, IF(a.size <= b.size, user_b, user_a) AS larger
    FROM links l
    JOIN sizes a ON a.graph = l.graph AND a.userid = user_a
    JOIN sizes b ON b.graph = l.graph AND b.userid = user_b
),
near_smaller AS MATERIALIZED (
    SELECT l.*, n.neighbour FROM sized l JOIN around n ON n.graph = l.graph AND n.userid = smaller
),
scored AS MATERIALIZED (
    SELECT l.graph, user_a, user_b, size_a, size_b, count(*) AS n_shared,
        count(*) / sqrt(size_a * size_b) AS similarity
    FROM near_smaller l JOIN around n ON n.graph = l.graph AND n.userid = larger AND n.neighbour = l.neighbour
    GROUP BY l.graph, user_a, user_b, size_a, size_b
),
strong AS MATERIALIZED (SELECT * FROM scored WHERE 4 * n_shared * n_shared >= size_a * size_b)"""


def connected_components_ctes(links_table: str) -> str:
    """Return CTEs defining ``members(graph, userid, community)``, the connected components of ``links_table``.

    Requires ``WITH RECURSIVE``.
    """
    return f"""
steps AS MATERIALIZED (
    SELECT graph, unnest([user_a, user_b]) AS here, unnest([user_b, user_a]) AS there FROM {links_table}
),
reached(graph, userid, community) USING KEY (graph, userid) AS (
    SELECT DISTINCT graph, here, here FROM steps
    UNION ALL
    SELECT s.graph, s.there, min(r.community)
    FROM reached r
    JOIN steps s ON s.graph = r.graph AND s.here = r.userid
    JOIN recurring.reached known ON known.graph = s.graph AND known.userid = s.there
    WHERE r.community < known.community
    GROUP BY s.graph, s.there
),
members AS MATERIALIZED (SELECT * FROM reached)"""


def community_ctes(edges_query: str = edges_sql()) -> str:
    """Return the link graph, similarity and component CTEs, with the structural communities in ``members``."""
    return f"{similarity_ctes(edges_query)}, {connected_components_ctes('strong')}"
