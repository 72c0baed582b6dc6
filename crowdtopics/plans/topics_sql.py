"""DuckDB reference SQL for the parts of the topic query results that do not depend on the random seed."""

from crowdtopics.plans.inputs_sql import community_ctes
from crowdtopics.plans.text_sql import community_vocabulary_ctes, vocabulary_ctes


def community_summaries_sql(profiles_table: str) -> str:
    """Return SQL that selects each community's members, document count and full vocabulary.

    Must be appended to a ``WITH`` clause that defines ``members``.
    """
    return f"""{community_vocabulary_ctes(profiles_table)}
SELECT community, members, n_documents, coalesce(vocabulary, []) AS vocabulary
FROM (
    SELECT community, list_sort(list(DISTINCT m.userid)) AS members, count(p.userid) AS n_documents
    FROM members m LEFT JOIN {profiles_table} p ON p.userid = m.userid GROUP BY community
)
LEFT JOIN (SELECT community, list(term) AS vocabulary FROM vocabulary GROUP BY community) USING (community)
"""


COMMUNITY_SUMMARIES = (
    f"WITH RECURSIVE {community_ctes()}, {community_summaries_sql('profiles')}"
)

_FORUM_VOCABULARY_CTES = vocabulary_ctes(
    "SELECT 0 AS community, message_id AS document, content AS status FROM forum_messages",
    "global",
    10000,
    5,
)

FORUM_VOCABULARY = f"WITH {_FORUM_VOCABULARY_CTES} SELECT term FROM vocabulary"

MESSAGES_WITH_TERMS_PER_BOARD = f"""
WITH {_FORUM_VOCABULARY_CTES}
SELECT board, count(*) AS n_board FROM forum_messages
WHERE message_id IN (SELECT document FROM occurrences JOIN vocabulary USING (term)) GROUP BY board
"""
