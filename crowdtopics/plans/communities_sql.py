"""DuckDB reference SQL for the community queries."""

from crowdtopics.plans.inputs_sql import (
    FIRST_PAGE,
    community_ctes,
    connected_components_ctes,
    utc_date_sql,
    enriched_posts_ctes,
    link_graph_ctes,
    edges_sql,
    similarity_ctes,
)

COMMUNITY_LABELS = f"""
WITH RECURSIVE {community_ctes()}
SELECT *, count(*) OVER (PARTITION BY community) AS n_members
FROM (SELECT userid, coalesce(community, userid) AS community FROM sizes LEFT JOIN members USING (userid))
"""

MEMBER_LISTS = f"""
WITH RECURSIVE {community_ctes()}
SELECT community, list(userid ORDER BY userid) AS members, count(*) AS n_members FROM members GROUP BY community
"""

CORE_COMMUNITIES = f"""
WITH RECURSIVE {similarity_ctes()},
ends AS (SELECT graph, unnest([user_a, user_b]) AS userid, unnest([user_b, user_a]) AS neighbour FROM strong),
cores AS (SELECT userid FROM ends GROUP BY userid HAVING count(*) >= 3),
core_links AS (
    SELECT graph, user_a, user_b FROM strong WHERE user_a IN (FROM cores) AND user_b IN (FROM cores)
    UNION ALL SELECT 0, userid, userid FROM cores
), {connected_components_ctes("core_links")},
borders AS (
    SELECT e.userid, min(community) AS community FROM ends e JOIN members m ON m.userid = neighbour GROUP BY ALL
)
SELECT userid,
    CASE WHEN m.community IS NOT NULL THEN 'core' WHEN b.community IS NOT NULL THEN 'border' ELSE 'outside' END AS kind,
    coalesce(m.community, b.community) AS community
FROM sizes LEFT JOIN members m USING (userid) LEFT JOIN borders b USING (userid)
"""

_LABEL_PROPAGATION_CTES = ",".join(f"""
labels{iteration + 1} AS MATERIALIZED (
    SELECT a.userid, community FROM around a JOIN labels{iteration} l ON l.userid = neighbour
    GROUP BY a.userid, community
    QUALIFY row_number() OVER (PARTITION BY a.userid ORDER BY count(*) DESC, community) = 1
)""" for iteration in range(10))

PROPAGATED_LABELS = f"""
WITH {link_graph_ctes()}, labels0 AS (SELECT userid, userid AS community FROM sizes), {_LABEL_PROPAGATION_CTES}
SELECT *, count(*) OVER (PARTITION BY community) AS n_members FROM labels10
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {similarity_ctes()},
thresholds AS (SELECT unnest([30, 40, 50, 60, 70, 80]) AS threshold),
kept AS (
    SELECT threshold AS graph, user_a, user_b
    FROM scored JOIN thresholds ON 10000 * n_shared * n_shared >= threshold * threshold * size_a * size_b
), {connected_components_ctes("kept")},
communities AS (SELECT graph, community, count(*) AS size FROM members GROUP BY ALL)
SELECT threshold AS threshold_percent, (SELECT count(*) FROM kept WHERE kept.graph = threshold) AS n_links,
    count(community) AS n_communities, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_members,
    coalesce(max(size), 0) AS largest, (SELECT count(*) FROM sizes) - n_members AS n_alone
FROM thresholds LEFT JOIN communities ON graph = threshold GROUP BY threshold
"""

COMMUNITY_QUALITY = f"""
WITH RECURSIVE {community_ctes()},
counts AS (
    SELECT own.community, count(DISTINCT own.userid) AS n_members, count(*) AS volume,
        count(*) FILTER (own.community = other.community) // 2 AS n_inside, (SELECT count(*) FROM links) AS m
    FROM members own JOIN around USING (userid) LEFT JOIN members other ON other.userid = neighbour
    WHERE neighbour <> own.userid GROUP BY own.community
)
SELECT community, n_members, n_inside, volume - 2 * n_inside AS n_boundary,
    2 * n_inside / (n_members * (n_members - 1)) AS density, n_boundary / volume AS boundary_share,
    n_inside / m - pow(volume / (2 * m), 2) AS modularity
FROM counts
"""

HUBS_AND_OUTLIERS = f"""
WITH RECURSIVE {community_ctes()}
SELECT a.userid, count(*) - 1 AS degree, count(DISTINCT community) AS n_communities,
    IF(n_communities >= 2, 'hub', 'outlier') AS kind
FROM around a LEFT JOIN members m ON m.userid = neighbour
WHERE a.userid NOT IN (SELECT userid FROM members) GROUP BY a.userid
"""

_MEMBER_FOLLOWS = f"""{community_ctes()},
follows AS (
    SELECT DISTINCT src, dst, s.community AS src_community, d.community AS dst_community
    FROM edges JOIN members s ON s.userid = src JOIN members d ON d.userid = dst
)"""

COMMUNITY_LINKS = f"""
WITH RECURSIVE {_MEMBER_FOLLOWS}
SELECT src_community, dst_community, count(*) AS n_follows, count(DISTINCT src) AS n_followers
FROM follows WHERE src_community <> dst_community GROUP BY ALL
"""

COMMUNITY_LEADERS = f"""
WITH RECURSIVE {_MEMBER_FOLLOWS},
followed AS (
    SELECT dst_community AS community, dst AS userid, count(*) AS n
    FROM follows WHERE src_community = dst_community GROUP BY ALL
),
names AS (SELECT userid, first(screen_name ORDER BY doc_id DESC) AS screen_name FROM stored_posts GROUP BY userid)
SELECT community, CAST(row_number() OVER (PARTITION BY community ORDER BY n DESC, userid) AS INTEGER) AS rank,
    userid, screen_name, n AS n_inside_followers
FROM followed JOIN names USING (userid) QUALIFY rank <= 3
"""

COMMUNITY_CORPUS = f"""
WITH RECURSIVE {community_ctes()}
SELECT community, userid, profile_id, IF(profile_id IS NULL, NULL, coalesce(status, ' ')) AS status
FROM members LEFT JOIN profiles USING (userid)
"""

TOP_HASHTAGS = f"""
WITH RECURSIVE {community_ctes()},
counted AS (
    SELECT community, hashtag, count(DISTINCT userid) AS n_users
    FROM members JOIN (SELECT userid, unnest(string_split(lower(hashtags), ' ')) AS hashtag FROM profiles)
    USING (userid) WHERE hashtag <> '' GROUP BY ALL
)
SELECT community,
    CAST(row_number() OVER (PARTITION BY community ORDER BY n_users DESC, hashtag) AS INTEGER) AS rank,
    hashtag, n_users
FROM counted QUALIFY rank <= 5
"""

PROFILE_COVERAGE = f"""
WITH RECURSIVE {community_ctes()}
SELECT community, count(DISTINCT m.userid) AS n_members, count(DISTINCT p.userid) AS n_profiled,
    n_profiled / n_members AS coverage, count(profile_id) AS n_documents,
    count(*) FILTER (contains(status, chr(10) || chr(10))) AS n_with_body
FROM members m LEFT JOIN profiles p ON p.userid = m.userid GROUP BY community
"""

MENTION_COMMUNITIES = f"""
WITH RECURSIVE {community_ctes(f"{edges_sql()} UNION ALL {edges_sql(packed='mentionids', graph=1)}")}
SELECT m.userid, m.community AS mention_community, count(*) OVER (PARTITION BY m.community) AS n_members,
    f.community AS follower_community
FROM members m LEFT JOIN members f ON f.userid = m.userid AND f.graph = 0 WHERE m.graph = 1
"""

MOVES_AFTER_ENRICHMENT = f"""
WITH RECURSIVE {enriched_posts_ctes()}, {community_ctes(f"{edges_sql()} UNION ALL {edges_sql('enriched', graph=1)}")}
SELECT earlier.community AS old_community, later.community AS new_community, count(*) AS n_users
FROM (FROM members WHERE graph = 0) earlier FULL JOIN (FROM members WHERE graph = 1) later USING (userid)
GROUP BY ALL
"""

COMMUNITY_HISTORY = f"""
WITH RECURSIVE days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS graph
    FROM (SELECT DISTINCT {utc_date_sql("fetched_at")} AS snapshot_date FROM follower_lists)
),
lists AS (
    SELECT graph, userid, {FIRST_PAGE} AS page
    FROM follower_lists JOIN days ON {utc_date_sql("fetched_at")} <= snapshot_date WHERE followers IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY graph, userid ORDER BY fetched_at DESC, fetch_id DESC) = 1
), {community_ctes("SELECT graph, unnest(page) AS src, userid AS dst FROM lists")},
predecessors AS (
    SELECT m.graph, m.community, earlier.community AS predecessor, count(*) AS n_shared
    FROM members m JOIN members earlier ON earlier.userid = m.userid AND earlier.graph = m.graph - 1
    GROUP BY m.graph, m.community, earlier.community
    QUALIFY row_number() OVER (PARTITION BY m.graph, m.community ORDER BY count(*) DESC, predecessor) = 1
)
SELECT snapshot_date, community, n_members, predecessor, coalesce(n_shared, 0) AS n_shared
FROM (SELECT graph, community, count(*) AS n_members FROM members GROUP BY ALL)
JOIN days USING (graph) LEFT JOIN predecessors USING (graph, community)
"""
