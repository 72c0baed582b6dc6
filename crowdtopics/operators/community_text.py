"""Text analysis and topic modelling per community. ``members`` has one ``(userid, community)`` row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtopics.functions.packed import tag_set
from crowdtopics.functions.text import has_body
from crowdtopics.operators import terms
from crowdtopics.operators.graph.clustering import collect_member_lists
from crowdtopics.operators.skew import lookup, get_top_k_per_group
from crowdtopics.operators.terms import COMMUNITY_TEXT_RULES, TextRules
from crowdtopics.operators.topics.grouped import fit_per_group
from crowdtopics.operators.topics.model import TopicModel, dominant_topic
from crowdtopics.operators.topics.variational import LdaSettings
from crowdtopics.sources.scratch import stage


def build_community_corpus(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per member and stored profile.

    A null status is replaced with a space. Members without a profile get one row with null profile columns.
    """
    statuses = profiles.select(
        "userid", "profile_id", F.coalesce("status", F.lit(" ")).alias("status")
    )
    unmatched_members = members.join(
        profiles.select("userid").distinct(), "userid", "left_anti"
    )
    # Avoid a single outer join, because Spark cannot split a skewed key on its nullable side.
    corpus = lookup(statuses, members, ["userid"]).unionByName(
        unmatched_members, allowMissingColumns=True
    )
    return corpus.select("community", "userid", "profile_id", "status")


def build_community_documents(
    members: DataFrame, profiles: DataFrame, rules: TextRules = COMMUNITY_TEXT_RULES
) -> DataFrame:
    """Return ``(community, profile_id, tokens)`` for every stored profile of each member."""
    statuses = lookup(
        profiles.select("userid", "profile_id", "status"), members, ["userid"]
    )
    return terms.with_tokens(
        statuses.drop("userid"), "status", rules.drop_leading_block
    )


def fit_community_topics(
    members: DataFrame,
    profiles: DataFrame,
    stop_words: DataFrame,
    rules: TextRules = COMMUNITY_TEXT_RULES,
    settings: LdaSettings = LdaSettings(),
) -> DataFrame:
    """Fit a topic model per community and return its members and top ``terms``, concatenated in topic order."""
    documents = stage(
        build_community_documents(members, profiles, rules), "community-documents"
    )
    return (
        collect_member_lists(members)
        .join(documents.groupBy("community").count(), "community", "left")
        .join(
            _fit_community_models(documents, stop_words, rules, settings),
            "community",
            "left",
        )
        .select(
            "community",
            "members",
            F.zeroifnull("count").alias("n_documents"),
            F.zeroifnull("vocabulary_size").alias("vocabulary_size"),
            F.coalesce(F.flatten("topics.terms"), F.array()).alias("terms"),
        )
    )


def fit_community_topic_terms(
    members: DataFrame,
    profiles: DataFrame,
    stop_words: DataFrame,
    rules: TextRules = COMMUNITY_TEXT_RULES,
    settings: LdaSettings = LdaSettings(),
) -> DataFrame:
    """Fit the same models as ``fit_community_topics``, returning one row per term with its weight and topic share.

    Row size is independent of community size.
    """
    documents = stage(
        build_community_documents(members, profiles, rules), "community-documents"
    )
    topics = _fit_community_models(documents, stop_words, rules, settings).select(
        "community", F.posexplode("topics").alias("topic", "found")
    )
    return topics.select(
        "*", F.posexplode("found.terms").alias("position", "term")
    ).select(
        "community",
        "topic",
        (F.col("position") + 1).alias("rank"),
        "term",
        F.get("found.weights", "position").alias("weight"),
        F.col("found.share").alias("topic_share"),
    )


def _fit_community_models(
    documents: DataFrame, stop_words: DataFrame, rules: TextRules, settings: LdaSettings
) -> DataFrame:
    vocabularies = terms.vocabulary(documents, stop_words, rules, ["community"])
    return fit_per_group(documents, vocabularies, "community", "profile_id", settings)


def get_top_hashtags(members: DataFrame, profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` profile hashtags per community, ranked by the number of distinct members using them."""
    user_tags = profiles.select(
        "userid", F.explode(tag_set("hashtags")).alias("hashtag")
    ).distinct()
    counts = (
        lookup(user_tags, members, ["userid"])
        .groupBy("community", "hashtag")
        .agg(F.count("*").alias("n_users"))
    )
    ranked = get_top_k_per_group(
        counts, ["community"], [F.desc("n_users"), F.asc("hashtag")], k
    )
    return ranked.select("community", "rank", "hashtag", "n_users")


def get_distinctive_terms(
    documents: DataFrame, stop_list: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` terms per community, scored by term count times the community's share of that term."""
    counts = stage(
        terms.compute_content_term_frequencies(
            documents, stop_list, ["community"]
        ).drop("df"),
        "terms",
    )
    totals = counts.groupBy("term").agg(F.sum("n").alias("n_all"))
    score = F.col("n").cast("double") * F.col("n") / F.col("n_all")
    scored = lookup(counts, totals, ["term"]).withColumn("score", score)
    ranked = get_top_k_per_group(
        scored, ["community"], [F.desc("score"), F.asc("term")], k
    )
    return ranked.select("community", "rank", "term", "n", "n_all", "score")


def compute_profile_coverage(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each community's members with a profile and the documents available for topic modelling."""
    user_counts = profiles.groupBy("userid").agg(
        F.count("*").alias("n_documents"),
        F.count_if(has_body("status")).alias("n_with_body"),
    )
    return (
        members.join(user_counts, "userid", "left")
        .groupBy("community")
        .agg(
            F.count("*").alias("n_members"),
            F.count("n_documents").alias("n_profiled"),
            (F.count("n_documents") / F.count("*")).alias("coverage"),
            F.zeroifnull(F.sum("n_documents")).alias("n_documents"),
            F.zeroifnull(F.sum("n_with_body")).alias("n_with_body"),
        )
    )


def compute_mean_topic_mixtures(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Compute each community's mean topic ``mixture`` under a shared model, ignoring documents without terms."""
    means = F.array(
        *(F.avg(F.get("mixture", topic)) for topic in range(model.n_topics))
    )
    return (
        model.with_mixtures(documents)
        .groupBy("community")
        .agg(
            F.count("mixture").alias("n_documents"),
            means.cast("array<double>").alias("mixture"),
        )
        .where(F.col("n_documents") > 0)
        .withColumn("topic", dominant_topic("mixture"))
    )
