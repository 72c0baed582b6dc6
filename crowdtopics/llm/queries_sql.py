"""Brute-force DuckDB SQL reference implementations of the corpus queries that have an exact result."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_WORD_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
    ]) AS shingles
    FROM texts
),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORD_TOKENS} AS words FROM documents),
items AS MATERIALIZED (
    SELECT *, least(len(words), 10) AS width FROM (SELECT item_id, {_WORD_TOKENS} AS words FROM benchmark)
    WHERE len(words) > 0
),
passages AS (
    SELECT item_id, unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
        AS passage
    FROM items
),
windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS item_ids
    FROM (SELECT *, unnest(range(start, start + width)) AS place FROM windows JOIN passages USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
