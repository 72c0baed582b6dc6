"""Track topic drift by fitting one model per day and matching topics across adjacent days."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.functions.times import utc_date
from crowdtopics.operators.skew import get_latest_per_key
from crowdtopics.operators.terms import (
    GLOBAL_TEXT_RULES,
    TextRules,
    compute_term_frequencies,
    vocabulary,
    with_tokens,
)
from crowdtopics.operators.topics.grouped import fit_per_group
from crowdtopics.operators.topics.model import TERMS_PER_TOPIC
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources.scratch import stage

# Posts have no header to drop.
DAILY_TEXT_RULES = replace(GLOBAL_TEXT_RULES, drop_leading_block=False)
# Separately fitted models are only comparable after convergence, so start with a high learning rate.
DAILY_LDA_SETTINGS = LdaSettings(learning_offset=1.0)


def fit_daily_topics(
    raw_posts: DataFrame,
    stop_words: DataFrame,
    rules: TextRules = DAILY_TEXT_RULES,
    settings: LdaSettings = DAILY_LDA_SETTINGS,
) -> DataFrame:
    """Fit one model per UTC creation date on deduplicated posts and return ``(day, topic, terms, weights, share)``.

    All days share one vocabulary. Each topic lists every vocabulary term seen that day, by descending weight.
    """
    text_posts = raw_posts.where(F.col("text").isNotNull()).select(
        "post_id", "received_at", "created_at", "text"
    )
    posts = get_latest_per_key(text_posts, ["post_id"], ["received_at"])
    posts = posts.select("post_id", utc_date("created_at").alias("day"), "text")
    documents = stage(
        with_tokens(posts, "text", rules.drop_leading_block), "daily-documents"
    )
    # rules.max_terms caps the size of the broadcast vocabulary, and therefore of each day's window partition.
    daily_terms = compute_term_frequencies(documents, ["day"]).join(
        F.broadcast(vocabulary(documents, stop_words, rules)), "term"
    )
    daily_term_index = (
        F.row_number().over(Window.partitionBy("day").orderBy("term_index")) - 1
    )
    vocabularies = daily_terms.select(
        "day", "term", daily_term_index.alias("term_index")
    )
    models = fit_per_group(
        documents,
        vocabularies,
        "day",
        "post_id",
        settings,
        terms_per_topic=rules.max_terms,
    )
    return models.select("day", F.posexplode("topics").alias("topic", "found")).select(
        "day", "topic", "found.*"
    )


def match_across_days(topics: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Match topics across adjacent days and classify their transitions.

    Similarity is the Bhattacharyya coefficient of two topics' full term distributions.
    ``previous_topic`` is the previous day's best match, if its ``similarity`` is at least ``min_similarity``.

    * ``origin``: ``initial`` on the first day, ``appeared`` if there is no previous topic, ``split`` if
      several topics share the same previous topic, otherwise ``persisted``.
    * ``fate``: ``continues`` if it is the best match for one next-day topic, ``splits`` if for several,
      ``merges`` if it has matches but is never the best one, otherwise ``fades``. Null on the last day.
    """
    # The DataFrames below are small: their size depends on the number of days, not the number of posts.
    total_weight = F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight)
    indexed = topics.withColumns(
        {"step": F.dense_rank().over(Window.orderBy("day")), "total": total_weight}
    )
    topics = stage(
        indexed.withColumn("last_step", F.max("step").over(Window.partitionBy())),
        "daily-topics",
    )

    terms = topics.select(
        "step", "topic", "total", F.inline(F.arrays_zip("terms", "weights"))
    ).select(
        "step",
        "topic",
        F.col("terms").alias("term"),
        F.sqrt(F.col("weights") / F.col("total")).alias("root"),
    )
    previous_terms = terms.withColumn("step", F.col("step") + 1).toDF(
        "step", "previous_topic", "term", "previous_root"
    )
    matches = (
        terms.join(previous_terms, ["step", "term"])
        .groupBy("step", "topic", "previous_topic")
        .agg(F.sum(F.col("root") * F.col("previous_root")).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
    )
    similarity_window = Window.partitionBy("step", "topic").orderBy(
        F.desc("similarity"), "previous_topic"
    )
    matches = matches.withColumn(
        "descends", F.row_number().over(similarity_window) == 1
    ).withColumn(
        "n_heirs",
        F.count_if("descends").over(Window.partitionBy("step", "previous_topic")),
    )
    origins = matches.where("descends").withColumn(
        "origin", F.when(F.col("n_heirs") > 1, "split").otherwise("persisted")
    )
    outcome = (
        F.when(F.col("n_heirs") > 1, "splits")
        .when(F.col("n_heirs") == 1, "continues")
        .otherwise("merges")
    )
    outcomes = (
        matches.select(F.col("step") - 1, "previous_topic", outcome)
        .toDF("step", "topic", "fate")
        .distinct()
    )
    return (
        topics.join(origins, ["step", "topic"], "left")
        .join(outcomes, ["step", "topic"], "left")
        .select(
            "day",
            "topic",
            F.slice("terms", 1, TERMS_PER_TOPIC).alias("terms"),
            "share",
            F.coalesce(
                "origin", F.when(F.col("step") == 1, "initial").otherwise("appeared")
            ).alias("origin"),
            "previous_topic",
            "similarity",
            F.coalesce(
                "fate", F.when(F.col("step") < F.col("last_step"), "fades")
            ).alias("fate"),
        )
    )
