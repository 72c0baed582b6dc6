"""Test the shuffle cost of link scoring and incremental clustering updates."""

from itertools import combinations

from crowdtopics.operators.graph import upkeep
from crowdtopics.operators.graph.links import LinkGraph
from crowdtopics.operators.graph.similarity import score_links
from crowdtopics.session import session_settings
from crowdtopics.sources import scratch
from tests import brute_force
from tests.builders import make_dataframe
from tests.helpers import collect_sorted_rows

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}


def find_shuffle_exchanges(df):
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            yield node


def make_edge_log(spark, added, removed=()):
    rows = [*((*edge, 1) for edge in added), *((*edge, -1) for edge in removed)]
    return scratch.stage(
        make_dataframe(spark, upkeep.LOG_SCHEMAS["edges"], rows), "edges"
    )


def test_dense_graph_is_scored_with_few_shuffled_rows_per_link(spark, no_broadcast):
    edges = [(a, b) for a, b in combinations(range(40), 2) if (a * b + a) % 7]
    with session_settings(spark, AQE_DISABLED_CONF):
        scored_df = score_links(
            LinkGraph(make_dataframe(spark, "src bigint, dst bigint", edges))
        ).drop("similarity")
        assert sorted(map(tuple, scored_df.collect())) == brute_force.scored_links(
            edges
        )
    assert sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_shuffle_exchanges(scored_df)
    ) < 3 * len(edges)


def test_update_detects_changes_without_shuffling_the_edge_log(
    spark, no_broadcast, monkeypatch
):
    logs = upkeep.ChangeLogs.empty(spark)._replace(
        edges=make_edge_log(spark, [(1, 2), (2, 3)])
    )
    log_files = set(logs.edges.inputFiles())
    original_write = scratch._write_and_read
    exchanges = []

    def record_shuffles_and_write(df, path):
        if log_files & set(df.inputFiles()):
            exchanges.extend(find_shuffle_exchanges(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_and_read", record_shuffles_and_write)
    with session_settings(spark, AQE_DISABLED_CONF):
        changes = upkeep.update(logs, make_edge_log(spark, [(3, 1)]), 0.5)
    assert collect_sorted_rows(upkeep.get_current_rows(changes.members)) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    # One shuffle finds the neighbouring users, and one aggregates their links.
    assert len(exchanges) == 2


def test_saturated_user_filter_false_positives_do_not_change_labels(spark, monkeypatch):
    monkeypatch.setattr("crowdtopics.operators.graph.user_filter._WORD_BITS", 1)
    monkeypatch.setattr("crowdtopics.operators.graph.user_filter._BITS_PER_USER", 1)
    edges = sorted(
        {
            edge
            for edge in brute_force.generate_social_graph(seed=3, n_circles=60)
            if 7 not in edge
        }
    )
    removed = [edge for edge in edges if edges[0][0] in edge]
    added = [(1, 2), (2, 1)]
    logs = upkeep.update(
        upkeep.ChangeLogs.empty(spark), make_edge_log(spark, edges), 0.5
    )
    changes = upkeep.update(logs, make_edge_log(spark, added, removed), 0.5)
    members_df = upkeep.get_current_rows(logs.members.unionByName(changes.members))
    assert collect_sorted_rows(members_df) == brute_force.communities(
        {*edges, *added} - set(removed)
    )
