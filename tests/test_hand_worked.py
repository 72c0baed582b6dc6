"""Test reports on a small synthetic network, using hand-computed results instead of reference SQL.

Users 1 to 4 and 11 to 14 form two cliques. User 5 has one link to the first, user 20 follows a member of each,
and user 30 follows only user 20, whose degree is too high for any link to meet the similarity threshold.
"""

from collections import Counter
from itertools import combinations

import pytest

from crowdtopics.operators.graph.compare import build_community_history
from crowdtopics.plans import communities, stores, text
from crowdtopics.sources.schemas import FOLLOWER_LISTS
from tests import brute_force
from tests.builders import (
    DAY,
    timestamp_at,
    make_follower_list,
    make_dataframe,
    raw_post,
    write_dataset,
)
from tests.helpers import collect_sorted_rows

FOLLOWERS = {
    1: "2 3 4 20 2 1",
    2: "1 3 4 junk",
    3: "4 13",
    4: "5",
    11: "12 13 14 20",
    12: "13 14",
    13: "14",
    20: " ".join(map(str, range(30, 38))),
}
FIRST, SECOND = [1, 2, 3, 4, 5], [11, 12, 13, 14]


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    posts = [
        {"doc_id": user, "userid": user, "followers": packed_ids}
        for user, packed_ids in FOLLOWERS.items()
    ]
    posts += [
        {
            "doc_id": 101,
            "userid": 1,
            "screen_name": "latest",
            "hashtags": "a B b",
            "mentionids": "11 1",
        },
        {
            "doc_id": 102,
            "userid": 5,
            "followers": "",
            "followers_count": 0,
            "hashtags": "a b c",
        },
        {"doc_id": 103, "userid": 5, "hashtags": "b a"},
        {"doc_id": 104, "userid": 99, "hashtags": "", "mentionids": "98"},
    ]
    profiles = [
        (1, 1, "head\n\nbody", "X y"),
        (2, 1, None, "x"),
        (3, 2, "no body", "Y x"),
        (4, 3, "", None),
    ]
    hashtag_uses = [(1, 0), (2, 5), (3, 5), (4, 9), (5, 10), (20, 0)]
    return write_dataset(
        tmp_path_factory.mktemp("network"),
        stored_posts=posts,
        profiles=profiles,
        follower_lists=[
            make_follower_list(1, 1, [2, 3, 1]),
            make_follower_list(2, 1, [9]),
            make_follower_list(3, 1, [3, 4, 4, None]),
            make_follower_list(4, 1, None),
        ],
        raw_posts=[
            raw_post(user, DAY, created, user, tags=["Tag", None, ""])
            for user, created in hashtag_uses
        ],
    )


def test_community_quality(spark, network):
    n_links = 7 + 6 + 1 + 2 + 8
    assert collect_sorted_rows(communities.community_quality(spark, network)) == [
        pytest.approx(
            (1, 5, 7, 2, 7 / 10, 2 / 16, 7 / n_links - (16 / (2 * n_links)) ** 2)
        ),
        pytest.approx(
            (11, 4, 6, 2, 1.0, 2 / 14, 6 / n_links - (14 / (2 * n_links)) ** 2)
        ),
    ]


def test_hubs_and_outliers(spark, network):
    outliers = [(user, 1, 0, "outlier") for user in range(30, 38)]
    assert collect_sorted_rows(communities.hubs_and_outliers(spark, network)) == [
        (20, 10, 2, "hub"),
        *outliers,
    ]


def test_links_between_communities(spark, network):
    assert collect_sorted_rows(communities.community_links(spark, network)) == [
        (11, 1, 1, 1)
    ]


def test_community_leaders_break_ties_by_id_and_allow_null_names(spark, network):
    assert collect_sorted_rows(communities.community_leaders(spark, network)) == [
        *((1, 1, 1, "latest", 3), (1, 2, 2, None, 3), (1, 3, 3, None, 1)),
        *((11, 1, 11, None, 3), (11, 2, 12, None, 2), (11, 3, 13, None, 1)),
    ]


def test_classifies_users_as_core_border_or_outside(spark, network):
    expected = (
        {user: ("core", 1) for user in FIRST}
        | {user: ("core", 11) for user in SECOND}
        | {5: ("border", 1)}
    )
    actual = {
        user: tuple(rest)
        for user, *rest in collect_sorted_rows(
            communities.core_communities(spark, network)
        )
    }
    assert actual == dict.fromkeys([20, *range(30, 38)], ("outside", None)) | expected


def test_label_propagation_matches_brute_force(spark, network):
    edges = [
        (int(follower), user)
        for user, packed_ids in FOLLOWERS.items()
        for follower in packed_ids.split()
        if follower.isdigit()
    ]
    neighbourhoods = brute_force.build_neighbourhoods(edges)
    labels = {user: user for user in neighbourhoods}
    for _ in range(10):
        labels = {
            user: Counter(sorted(map(labels.get, neighbours))).most_common(1)[0][0]
            for user, neighbours in neighbourhoods.items()
        }
    result_df = communities.label_propagation_communities(spark, network)
    assert collect_sorted_rows(result_df, "userid", "community") == sorted(
        labels.items()
    )


def test_mention_communities_include_follower_community_labels(spark, network):
    actual = collect_sorted_rows(communities.mention_communities(spark, network))
    assert actual == [
        (1, 1, 2, 1),
        (11, 1, 2, 11),
        (98, 98, 2, None),
        (99, 98, 2, None),
    ]


def test_top_hashtags_and_profile_coverage(spark, network):
    assert collect_sorted_rows(communities.community_top_hashtags(spark, network)) == [
        (1, 1, "x", 2),
        (1, 2, "y", 2),
    ]
    coverage = collect_sorted_rows(
        communities.community_profile_coverage(spark, network)
    )
    assert coverage == [(1, 5, 3, 0.6, 4, 1), (11, 4, 0, 0.0, 0, 0)]


def test_store_audit(spark, network):
    assert {
        name: tuple(counts)
        for name, *counts in collect_sorted_rows(stores.store_audit(spark, network))
    } == {
        "unfetched": (3, 3, 12),
        **dict.fromkeys(
            ["empty_followers", "junk_follower", "self_follow", "zero_followers"],
            (1, 1, 12),
        ),
        "no_hashtags": (1, 1, 12),
        "null_status": (1, 1, 4),
        "no_blank_line": (2, 2, 4),
        "repeated_user": (2, 1, 4),
    }


def test_follower_changes_ignore_intermediate_and_failed_fetches(spark, network):
    assert collect_sorted_rows(stores.follower_changes(spark, network)) == [
        (1, 2, "lost"),
        (1, 4, "gained"),
    ]


def test_hashtag_cooccurrence(spark, network):
    pair_metrics = [(3, 2, 1.0), (1, 1, 1 / 3), (1, 1, 1 / 3)]
    expected = [
        (*pair, *metrics) for pair, metrics in zip(combinations("abc", 2), pair_metrics)
    ]
    assert collect_sorted_rows(text.hashtag_cooccurrence(spark, network)) == expected


def test_hashtag_spread_source_is_the_latest_strictly_earlier_author(spark, network):
    actual = collect_sorted_rows(
        text.hashtag_spread(spark, network),
        "userid",
        "source_user",
        "root_user",
        "depth",
    )
    assert actual == [
        (1, None, 1, 0),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 2, 1, 2),
        (5, 4, 1, 3),
        (20, None, 20, 0),
    ]


def test_community_history_tracks_merge_failed_fetch_and_split(spark, monkeypatch):
    monkeypatch.setattr("crowdtopics.operators.graph.compare._DAYS_PER_COMPACTION", 2)
    daily_follower_lists = [{1: [2], 3: [4]}, {2: [3]}, {1: None}, {2: [], 3: [4, 5]}]
    fetches = [
        make_follower_list(day, *entry, fetched=day * DAY)
        for day, follower_lists in enumerate(daily_follower_lists)
        for entry in follower_lists.items()
    ]
    assert collect_sorted_rows(
        build_community_history(make_dataframe(spark, FOLLOWER_LISTS, fetches))
    ) == [
        (timestamp_at(day * DAY).date(), *row)
        for day, *row in [
            *((0, 1, 2, None, 0), (0, 3, 2, None, 0)),
            *((1, 1, 4, 1, 2), (2, 1, 4, 1, 4)),
            *((3, 1, 2, 1, 2), (3, 3, 3, 1, 2)),
        ]
    ]
