"""Tests for ingest rules and JSON feed parsing, using hand-written cases."""

import json

from crowdtopics.operators import feed
from crowdtopics.operators.posts import (
    DEFAULT_RULES,
    IngestRules,
    filter_posts,
    flatten_posts,
)
from crowdtopics.sources.schemas import FEED_LINES, RAW_POSTS
from tests.builders import timestamp_at, make_dataframe, raw_post
from tests.helpers import collect_sorted_rows

POST = {"id": 1, "text": "", "user": {"id": 2}}


def parse_payloads(spark, payloads):
    return feed.parse_feed(
        make_dataframe(
            spark,
            FEED_LINES,
            [(n, timestamp_at(n), payload) for n, payload in enumerate(payloads)],
        )
    )


def test_first_failed_rule_determines_outcome(spark):
    cases = [
        ({"followers_count": 4}, "kept"),
        ({"text": "# alone", "tags": []}, "kept"),
        ({"lang": "EN", "followers_count": 0}, "not_english"),
        ({"lang": None}, "not_english"),
        ({"followers_count": 3}, "few_followers"),
        ({"author": None}, "few_followers"),
        ({"is_protected": True}, "protected"),
        ({"is_protected": None}, "protected"),
        ({"text": "no sign"}, "no_hash_sign"),
        ({"text": None}, "no_hash_sign"),
    ]
    posts_df = make_dataframe(
        spark,
        RAW_POSTS,
        [raw_post(post_id, **fields) for post_id, (fields, _) in enumerate(cases)],
    )
    outcomes = collect_sorted_rows(posts_df.select("post_id", DEFAULT_RULES.outcome()))
    assert [outcome for _, outcome in outcomes] == [outcome for _, outcome in cases]
    assert collect_sorted_rows(filter_posts(posts_df), "post_id") == [(0,), (1,)]
    assert collect_sorted_rows(
        filter_posts(posts_df, IngestRules("EN", followers_above=-1)), "post_id"
    ) == [(2,)]


def test_flatten_posts_concatenates_entities_in_order(spark):
    mentions = [{"id": 2**53 + 1}, None, {"id": None}, {"id": 5}, {"id": 5}]
    tagged_post = raw_post(1, tags=["ΟΔΟΣ", None, "B", "b"], mention_entities=mentions)
    flattened_df = flatten_posts(
        make_dataframe(
            spark, RAW_POSTS, [tagged_post, raw_post(2, hashtag_entities=None)]
        )
    )
    assert collect_sorted_rows(flattened_df, "hashtags", "mentionids") == [
        ("", ""),
        ("οδος b b", "9007199254740993 5 5"),
    ]


def test_parse_feed_assigns_rejection_reasons(spark):
    # These payloads are synthetic, and most are intentionally invalid.
    post_json = json.dumps(POST)
    expected_reasons = {
        post_json: None,
        f" {post_json}\r\n": None,
        json.dumps(POST | {"delete": 1, "lang": 5, "hashtagEntities": "x"}): None,
        post_json[:-1] + ', "extra": {"a": 1, "a": 2}}': None,
        None: "blank",
        " \t\r\n": "blank",
        " ": "malformed",
        post_json[:-1]: "malformed",
        post_json + "x": "malformed",
        post_json + post_json: "malformed",
        f"{post_json},{post_json}": "malformed",
        post_json + '],"seal":0}': "malformed",
        f"[{post_json}]": "malformed",
        post_json.replace('"', "'"): "malformed",
        post_json[:-1] + ', "lang": tru}': "malformed",
        post_json[:-1] + ', "extra": NaN}': "malformed",
        "460": "malformed",
        "null": "malformed",
        '""': "malformed",
        '{"delete": {"id": 1}}': "notice",
        '{"limit": null}': "notice",
        '{"Delete": 1, "user": {"limit": 1}}': "incomplete",
        "{}": "incomplete",
        post_json.replace('"id": 1', '"ID": 1'): "incomplete",
        **{
            json.dumps(POST | {"id": value}): "incomplete"
            for value in ("1", 1.0, 1e30, 2**63, True, None)
        },
        **{
            json.dumps(POST | {"text": value}): "incomplete"
            for value in (5, ["a"], {"a": 1}, None)
        },
        **{
            json.dumps(POST | {"user": value}): "incomplete"
            for value in (2, [{"id": 2}], {"id": "2"})
        },
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_payloads(spark, expected_reasons), "payload", "reason"
            )
        )
        == expected_reasons
    )


def test_parse_feed_nulls_only_fields_with_type_mismatches(spark):
    user = {
        "id": 2,
        "screenName": 7,
        "followersCount": 2**31,
        "friendsCount": -1,
        "isProtected": "false",
    }
    entities = [{"text": "é"}, {"text": 1}, "x", None]
    payload = json.dumps(
        POST
        | {
            "text": '🙂"\n',
            "user": user,
            "hashtagEntities": entities,
            "userMentionEntities": {},
        }
    )
    (post,) = feed.get_valid_posts(parse_payloads(spark, [payload])).collect()
    assert post.text == '🙂"\n'
    assert tuple(post.author) == (None, None, -1, None, None)
    assert [entity.text for entity in post.hashtag_entities] == ["é", None, None, None]
    assert post.mention_entities is None
