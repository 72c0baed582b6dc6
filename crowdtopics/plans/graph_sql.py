"""DuckDB reference SQL for the graph queries."""

from crowdtopics.plans.inputs_sql import (
    connected_components_ctes,
    link_graph_ctes,
    similarity_ctes,
)

FOLLOWER_EDGES = f"WITH {link_graph_ctes()} SELECT src, dst, 1 AS weight FROM edges"

GRAPH_STATS = f"""
WITH {link_graph_ctes()}
SELECT count(*) AS n_edges, count(DISTINCT (src, dst)) AS n_distinct_edges,
    (SELECT count(*) FROM links) AS n_links, (SELECT count(*) FROM sizes) AS n_vertices
FROM edges
"""

USER_DEGREES = f"""
WITH {link_graph_ctes()},
follows AS (SELECT DISTINCT src, dst FROM edges)
SELECT userid, count(incoming.src) AS in_degree, count(outgoing.dst) AS out_degree,
    count(*) FILTER (incoming.src = outgoing.dst) AS n_mutual, count(*) AS neighbourhood_size
FROM around
LEFT JOIN follows incoming ON incoming.dst = userid AND incoming.src = neighbour
LEFT JOIN follows outgoing ON outgoing.src = userid AND outgoing.dst = neighbour
GROUP BY userid
"""

CLOSED_NEIGHBOURHOODS = f"WITH {link_graph_ctes()} SELECT userid, neighbour FROM around"

LINK_SIMILARITIES = f"WITH {similarity_ctes()} SELECT * EXCLUDE (graph) FROM scored"

STRONG_LINKS = f"WITH {similarity_ctes()} SELECT user_a, user_b, similarity FROM strong"

CLUSTERING_COEFFICIENTS = f"""
WITH {similarity_ctes()}
SELECT userid, count(*) AS degree, CAST(sum(n_shared - 2) // 2 AS BIGINT) AS n_triangles,
    IF(degree > 1, 2 * n_triangles / (degree * (degree - 1)), 0) AS coefficient
FROM (SELECT unnest([user_a, user_b]) AS userid, n_shared FROM scored) GROUP BY userid
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {link_graph_ctes()}, {connected_components_ctes("links")}
SELECT userid, community AS component, count(*) OVER (PARTITION BY community) AS n_members FROM members
"""

_PAGERANK_ITERATIONS = ",".join(f"""
scores{iteration + 1} AS MATERIALIZED (
    SELECT userid, n_followed, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(IF(n_followed = 0, score, 0)) OVER () / n) AS score
    FROM scores{iteration}
    LEFT JOIN (
        SELECT dst, sum(score / n_followed) AS inflow FROM follows JOIN scores{iteration} ON userid = src GROUP BY dst
    ) ON dst = userid
)""" for iteration in range(20))

PAGERANK = f"""
WITH {link_graph_ctes()},
follows AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges),
scores0 AS MATERIALIZED (
    SELECT userid, count(dst) AS n_followed, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM sizes LEFT JOIN follows ON src = userid GROUP BY userid
), {_PAGERANK_ITERATIONS}
SELECT userid, score FROM scores20
"""

SIMILAR_AUDIENCES = f"""
WITH {link_graph_ctes()},
follows AS (SELECT *, count(*) OVER (PARTITION BY dst) AS size FROM (SELECT DISTINCT src, dst FROM edges))
SELECT a.dst AS user_a, b.dst AS user_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM follows a JOIN follows b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.size, b.size HAVING n_shared >= 3 AND jaccard >= 0.5
"""
