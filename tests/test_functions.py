"""Test column expressions against hand-computed results."""

from datetime import UTC, date, datetime
from itertools import product

from pyspark.sql import functions as F

from crowdtopics.functions.ids import generate_ids_after
from crowdtopics.functions.packed import pack, tag_set, unpack_ids
from crowdtopics.functions.text import is_token, strip_leading_block, tokenize
from crowdtopics.functions.times import utc_date, utc_hour, whole_second
from tests.builders import make_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_unpack_ids_accepts_only_valid_64_bit_integers(spark):
    cases = {
        "1 2 3": [1, 2, 3],
        " 1  x 1 ": [1, 1],
        "": [],
        None: None,
        "+5 -5 007": [5, -5, 7],
        f"{2**63 - 1} {2**63} {-(2**63)} {-(2**63) - 1}": [2**63 - 1, -(2**63)],
        "0" * 30 + "9": [9],
        "1.0 1e3 77,78 null - 4\n \t5 6 7 ٣ 8L": [],
    }
    assert_expression_results(spark, unpack_ids, cases)


def test_pack_skips_nulls(spark):
    assert evaluate_expression(
        spark, pack, [[1, None, 1], [None], [], None], "array<bigint>"
    ) == ["1 1", "", "", ""]


def test_tag_set_splits_on_spaces_only(spark):
    assert_expression_results(
        spark,
        tag_set,
        {"ÉTÉ  été ete a\tb": ["été", "ete", "a\tb"], " ": [], None: None},
    )


def test_tokens_are_ascii_alphanumeric_with_minimum_length(spark):
    cases = {
        "Été_déjà FOObar foo_barbaz http://x.co/abcd": [
            "foobar",
            "barbaz",
            "http",
            "abcd",
        ],
        "didn't 2024 2024": ["didn", "2024", "2024"],
        "\N{KELVIN SIGN}ilo": ["kilo"],
        "": [],
        None: [],
    }
    assert_expression_results(spark, tokenize, cases)
    assert_expression_results(
        spark, is_token, {"word": True, "abc": False, "it's": False, "word\n": False}
    )


def test_leading_block_ends_at_the_first_blank_line(spark):
    cases = {
        "h\n\nb1\n\nb2": "b1 b2",
        "\n\nx": "x",
        "h\n\n\nb\n\n": "\nb",
        "h\n\n\n\nb\n\n\n": " b \n",
        "h\r\n\r\nb\n \nc": "",
        "\n\n\n\n": "",
        "": "",
        None: None,
    }
    assert_expression_results(spark, strip_leading_block, cases)


def test_drop_leading_block_matches_strip_then_tokenize(spark):
    texts = ["".join(parts) for parts in product(["word", "ab", "\n", "\r"], repeat=5)]
    actual = evaluate_expression(
        spark, lambda text: tokenize(text, drop_leading_block=True), texts
    )
    assert actual == evaluate_expression(
        spark, lambda text: tokenize(strip_leading_block(text)), texts
    )


def test_time_buckets_are_utc_and_round_down_before_1970(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    assert_expression_results(
        spark, whole_second, {timestamp: timestamp.replace(microsecond=0)}, "timestamp"
    )
    assert_expression_results(
        spark,
        utc_hour,
        {timestamp: datetime(1969, 12, 31, 23, tzinfo=UTC)},
        "timestamp",
    )
    assert_expression_results(
        spark, utc_date, {timestamp: date(1969, 12, 31)}, "timestamp"
    )


def test_generated_ids_are_unique_and_greater_than_last_id(spark):
    ids = (
        spark.range(0, 1000, numPartitions=7)
        .select(generate_ids_after(2**53))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert len(set(ids)) == 1000
    assert min(ids) == 2**53 + 1
