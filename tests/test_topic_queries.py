"""The topic queries: what does not depend on the seed equals its SQL, and the topics make sense."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from crowdtopics.plans import live, live_sql, text_sql, topics, topics_sql
from tests.builders import DAY, generate_topic_documents, raw_post, write_dataset
from tests.helpers import on_every_dataset, collect_sorted_rows, query_rows


def load_global_vocabulary(data_dir):
    return {
        row["term_index"]: row["term"]
        for row in query_rows(text_sql.GLOBAL_VOCABULARY, data_dir)
    }


def term_counts(data_dir):
    """Each status's vocabulary terms with their counts, by profile id."""
    terms = load_global_vocabulary(data_dir)
    return {
        row["profile_id"]: dict(
            zip(map(terms.get, row["term_indexes"]), row["term_counts"], strict=True)
        )
        for row in query_rows(text_sql.DOCUMENT_TERM_COUNTS, data_dir)
    }


def build_inverted_index(data_dir):
    """The statuses that hold each vocabulary term."""
    found = defaultdict(set)
    for profile_id, counts in term_counts(data_dir).items():
        for term in counts:
            found[term].add(profile_id)
    return found


def assert_ranked_terms(rows, vocabulary):
    """Check the ``(topic, rank, term, weight)`` rows of one model and return each topic's terms."""
    ranks = range(1, min(5, len(vocabulary)) + 1)
    assert [row[:2] for row in rows] == [
        (topic, rank) for topic in range(10) for rank in ranks
    ]
    listed = defaultdict(dict)
    for topic, _, term, weight in rows:
        listed[topic][term] = weight
    for weights in listed.values():
        assert len(weights) == len(ranks) and set(weights) <= set(vocabulary)
        assert list(weights.values()) == sorted(weights.values(), reverse=True)
        assert min(weights.values()) > 0 and sum(weights.values()) <= 1 + 1e-9
    return [list(weights) for weights in listed.values()]


def assert_mixture(mixture, topic, has_terms=True):
    if has_terms:
        assert (
            len(mixture) == 10
            and min(mixture) >= 0
            and sum(mixture) == pytest.approx(1)
        )
        assert topic == mixture.index(max(mixture))
    else:
        assert mixture is None and topic is None


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (topics.community_topics, topics_sql.COMMUNITY_SUMMARIES),
        (live.stream_to_community_topics, live_sql.COMMUNITY_SUMMARIES_AFTER_CHAIN),
    ],
    ids=["stores", "chain"],
)
@on_every_dataset
def test_community_topics(spark, any_dir, query, sql):
    expected = sorted(tuple(row.values()) for row in query_rows(sql, any_dir))
    found = collect_sorted_rows(query(spark, any_dir))
    assert [row[:4] for row in found] == [(*row[:3], len(row[3])) for row in expected]
    for (*_, terms), (*_, vocabulary) in zip(found, expected, strict=True):
        width = min(5, len(vocabulary))
        assert len(terms) == 10 * width and set(terms) <= set(vocabulary)
        assert all(
            len(set(terms[topic * width : (topic + 1) * width])) == width
            for topic in range(10)
        )


@on_every_dataset
def test_community_topic_terms(spark, any_dir):
    vocabularies = {
        row["community"]: row["vocabulary"]
        for row in query_rows(topics_sql.COMMUNITY_SUMMARIES, any_dir)
    }
    found = collect_sorted_rows(topics.community_topic_terms(spark, any_dir))
    assert {row[0] for row in found} <= set(vocabularies)
    for community, vocabulary in vocabularies.items():
        assert_ranked_terms(
            [row[1:5] for row in found if row[0] == community], vocabulary
        )


@on_every_dataset
def test_global_topics_list_terms_that_occur_together(spark, any_dir):
    holding = build_inverted_index(any_dir)
    listed = assert_ranked_terms(
        collect_sorted_rows(topics.global_topics(spark, any_dir)), holding
    )
    if len(holding) >= 100:
        within = [
            len(holding[a] & holding[b])
            for terms in listed
            for a, b in combinations(terms, 2)
        ]
        anywhere = [
            len(holding[a] & holding[b])
            for a, b in combinations(set().union(*listed), 2)
        ]
        assert mean(within) > mean(anywhere)


@on_every_dataset
def test_forum_topics(spark, any_dir):
    vocabulary = [
        row["term"] for row in query_rows(topics_sql.FORUM_VOCABULARY, any_dir)
    ]
    assert_ranked_terms(
        collect_sorted_rows(topics.forum_topics(spark, any_dir)), vocabulary
    )


@on_every_dataset
def test_forum_topics_follow_the_boards(spark, any_dir):
    expected = {
        row["board"]: row["n_board"]
        for row in query_rows(topics_sql.MESSAGES_WITH_TERMS_PER_BOARD, any_dir)
    }
    per_board, largest = Counter(), Counter()
    for board, topic, n_messages, n_board in collect_sorted_rows(
        topics.forum_topic_agreement(spark, any_dir)
    ):
        assert n_board == expected[board]
        per_board[board] += n_messages
        largest[topic] = max(largest[topic], n_messages)
    assert per_board == expected
    if len(query_rows(topics_sql.FORUM_VOCABULARY, any_dir)) >= 100:
        assert largest.total() > max(expected.values())


@on_every_dataset
def test_statuses_of_one_topic_share_more_terms(spark, any_dir):
    counts = term_counts(any_dir)
    found = collect_sorted_rows(topics.profile_topic_mixtures(spark, any_dir))
    assert {row[0]: row[2] for row in found} == {
        key: sum(terms.values()) for key, terms in counts.items()
    }
    for _, _, n_terms, mixture, topic in found:
        assert_mixture(mixture, topic, n_terms > 0)
    if len(load_global_vocabulary(any_dir)) >= 100:
        shared = defaultdict(list)
        for a, b in combinations([row for row in found if row[2]], 2):
            shared[a[4] == b[4]].append(len(counts[a[0]].keys() & counts[b[0]].keys()))
        assert mean(shared[True]) > mean(shared[False])


def test_community_mixture_is_the_mean_of_its_members(spark, odd_dir):
    communities = query_rows(topics_sql.COMMUNITY_SUMMARIES, odd_dir)
    statuses = collect_sorted_rows(
        topics.profile_topic_mixtures(spark, odd_dir).dropna(), "userid", "mixture"
    )
    own = {
        row["community"]: [
            shares for user, shares in statuses if user in row["members"]
        ]
        for row in communities
    }
    found = collect_sorted_rows(topics.community_topic_mix(spark, odd_dir))
    assert {row[0]: row[1] for row in found} == {
        name: len(mixtures) for name, mixtures in own.items() if mixtures
    }
    for community, _, mixture, topic in found:
        assert_mixture(mixture, topic)
        assert mixture == pytest.approx(
            [mean(shares) for shares in zip(*own[community], strict=True)], abs=1e-4
        )


@on_every_dataset
def test_coherence_follows_from_the_listed_terms(spark, any_dir):
    holding = build_inverted_index(any_dir)
    found = collect_sorted_rows(topics.topic_coherence(spark, any_dir))
    assert [row[0] for row in found] == list(range(10 if holding else 0))
    for _, terms, coherence in found:
        scores = [
            math.log((len(holding[a] & holding[b]) + 1) / len(holding[a]))
            for a, b in combinations(terms, 2)
        ]
        assert len(set(terms)) == 5 and coherence == pytest.approx(sum(scores))


@on_every_dataset
def test_topic_count_selection(spark, any_dir):
    users = {
        row["profile_id"]: row["userid"] for row in query_rows("FROM profiles", any_dir)
    }
    sizes = {
        key: sum(terms.values()) for key, terms in term_counts(any_dir).items() if terms
    }
    held_out = [size for key, size in sizes.items() if users[key] % 5 == 0]
    found = collect_sorted_rows(topics.topic_count_selection(spark, any_dir))
    expected = [
        (n_topics, len(sizes) - len(held_out), len(held_out), sum(held_out))
        for n_topics in (5, 10, 20)
    ]
    assert [row[:4] for row in found] == (expected if sizes else [])
    assert all(0 < row[4] < math.inf for row in found)
    assert [row for row in found if row[5]] == sorted(found, key=lambda row: row[4])[:1]


@on_every_dataset
def test_streamed_posts_are_scored(spark, any_dir):
    vocabulary = set(load_global_vocabulary(any_dir).values())
    expected = [
        (
            post["post_id"],
            post["userid"],
            sum(run in vocabulary for run in re.findall("[a-z0-9]+", post["text"])),
        )
        for post in query_rows(live_sql.LOWER_CASE_POSTS, any_dir)
    ]
    found = collect_sorted_rows(live.stream_topic_scoring(spark, any_dir))
    assert [row[:3] for row in found] == sorted(expected)
    for _, _, n_terms, mixture, topic in found:
        assert_mixture(mixture, topic, n_terms > 0)


@on_every_dataset
def test_model_learns_from_every_streamed_post_with_a_known_term(spark, any_dir):
    vocabulary = set(load_global_vocabulary(any_dir).values())
    texts = [post["text"] for post in query_rows(live_sql.LOWER_CASE_POSTS, any_dir)]
    n_posts = sum(
        not vocabulary.isdisjoint(re.findall("[a-z0-9]+", text)) for text in texts
    )
    found = collect_sorted_rows(live.stream_topic_model_update(spark, any_dir))
    assert_ranked_terms([row[:4] for row in found], vocabulary)
    assert all(weight != before and n == n_posts for *_, weight, _, before, n in found)


@on_every_dataset
def test_drift_has_ten_topics_per_day(spark, any_dir):
    found = collect_sorted_rows(
        topics.topic_drift(spark, any_dir), "day", "topic", "origin"
    )
    days = sorted({day for day, *_ in found})
    assert [row[:2] for row in found] == [
        (day, topic) for day in days for topic in range(10)
    ]
    assert all((origin == "initial") == (day == days[0]) for day, _, origin in found)
    assert bool(days) == bool(query_rows("FROM raw_posts LIMIT 1", any_dir))


def test_drift_finds_the_subject_that_came_and_the_one_that_went(spark, tmp_path):
    subjects = ["ab", "bc"]
    texts = [
        (day, tokens)
        for day in (0, 1)
        for _, tokens in generate_topic_documents(day, 600, subjects[day])
    ]
    posts = [
        raw_post(number, day * DAY, text=" ".join(tokens))
        for number, (day, tokens) in enumerate(texts)
    ]
    found = (
        topics.topic_drift(spark, write_dataset(tmp_path, raw_posts=posts))
        .where("share > 0.1")
        .collect()
    )
    assert {row.terms[0][0] for row in found if row.fate == "fades"} == {"a"}
    assert {row.terms[0][0] for row in found if row.origin == "appeared"} == {"c"}
    assert {
        row.terms[0][0] for row in found if row.origin in ("persisted", "split")
    } == {"b"}
