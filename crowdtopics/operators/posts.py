"""Filtering, flattening and cleaning posts. Streaming and batch ingestion share these rules."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import pack, split_packed, unpack_ids
from crowdtopics.functions.times import utc_date, utc_hour, whole_second
from crowdtopics.operators.skew import get_latest_per_key, with_running_total


@dataclass(frozen=True)
class IngestRules:
    """Ingest filters that select tagged posts by public authors with enough followers to fetch."""

    language: str = "en"
    followers_above: int = 3
    required_text: str = "#"

    def tests(self) -> dict[str, Column]:
        """Return the predicates in evaluation order, keyed by rejection reason. Null counts as a failure."""
        return {
            "not_english": F.col("lang") == self.language,
            "few_followers": F.col("author.followers_count") > self.followers_above,
            "protected": ~F.col("author.is_protected"),
            "no_hash_sign": F.col("text").contains(self.required_text),
        }

    def kept(self) -> Column:
        """Return a predicate for raw posts that pass every rule."""
        return reduce(operator.and_, self.tests().values())

    def outcome(self) -> Column:
        """Return a raw post's first rejection reason, or ``kept`` if it passes every rule."""
        rejection_reasons = [
            F.when(~predicate.eqNullSafe(True), reason)
            for reason, predicate in self.tests().items()
        ]
        return F.coalesce(*rejection_reasons, F.lit("kept"))


DEFAULT_RULES = IngestRules()


def filter_posts(raw_posts: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw posts that pass the ingest rules."""
    return raw_posts.where(rules.kept())


def flatten_posts(raw_posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten raw posts into the stored columns, preceded by any ``extra_cols``. Hashtags are lowercased."""
    return raw_posts.select(
        *extra_cols,
        "text",
        "userid",
        "author.screen_name",
        "author.followers_count",
        "author.friends_count",
        F.lower(pack(F.col("hashtag_entities.text"))).alias("hashtags"),
        "author.location",
        pack(F.col("mention_entities.id")).alias("mentionids"),
    )


def passes_cleaning_rules() -> Column:
    """Return a predicate that rejects stored posts with no followers or no hashtags. Nulls pass."""
    return ~F.col("followers_count").eqNullSafe(0) & ~F.col("hashtags").eqNullSafe("")


def clean_posts(posts: DataFrame) -> DataFrame:
    """Return the stored posts that pass the cleaning rules for the graph and topic jobs."""
    return posts.where(passes_cleaning_rules())


def parse_packed_lists(posts: DataFrame) -> DataFrame:
    """Parse the packed columns of stored posts into arrays; ``n_junk`` counts tokens that are not valid ids."""
    id_list_cols = ("mentionids", "followers")

    def sum_array_sizes(array_cols: list[Column | str]) -> Column:
        return reduce(
            operator.add,
            (F.coalesce(F.array_size(col), F.lit(0)) for col in array_cols),
        )

    unpacked = posts.withColumns(
        {
            "hashtags": split_packed("hashtags"),
            **{name: unpack_ids(name) for name in id_list_cols},
            "n_pieces": sum_array_sizes([split_packed(name) for name in id_list_cols]),
        }
    )
    return unpacked.withColumn(
        "n_junk", F.col("n_pieces") - sum_array_sizes(list(id_list_cols))
    ).drop("n_pieces")


def compute_filter_funnel(
    raw_posts: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Count received rows and distinct authors by arrival hour and ingest outcome."""
    return raw_posts.groupBy(
        utc_hour("received_at").alias("hour_start"), rules.outcome().alias("outcome")
    ).agg(F.count("*").alias("n_rows"), F.count_distinct("userid").alias("n_authors"))


def compute_batch_progress(
    raw_posts: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Count posts received and kept per arrival second, with a running total of kept posts in ``collected``."""
    counts_per_second = raw_posts.groupBy(
        whole_second("received_at").alias("batch_start")
    ).agg(F.count("*").alias("n_received"), F.count_if(rules.kept()).alias("n_kept"))
    return with_running_total(
        counts_per_second, "batch_start", utc_date("batch_start"), "n_kept", "collected"
    )


def get_latest_statuses(raw_posts: DataFrame) -> DataFrame:
    """Return each author's most recently created post and distinct post count, ignoring posts with null text.

    The count is aggregated separately so that each task shuffles one text per author instead of one per post.
    """
    posts_with_text = raw_posts.where(F.col("text").isNotNull()).select(
        "userid", "post_id", "created_at", "received_at", F.col("text").alias("status")
    )
    latest_posts = get_latest_per_key(
        posts_with_text, ["userid"], ["created_at", "post_id", "received_at"]
    )
    post_counts = posts_with_text.groupBy("userid").agg(
        F.count_distinct("post_id").alias("n_posts")
    )
    return latest_posts.drop("received_at").join(post_counts, "userid")
