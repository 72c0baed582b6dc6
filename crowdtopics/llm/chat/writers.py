"""Select a reply's parent from all candidate messages that contain the text it quotes.

Starting at a given quote level, a reply reproduces another message: its unquoted text at ``depth`` 0 and its quotes
at greater depths. Each such passage is *evidence*, which a message matches if it has the passage at that depth.

Evidence is bucketed into tiers by the number of matching messages. A *search* takes the evidence in one tier and
above, and scores every message that matches evidence in that tier. A message therefore gets its full score in the
search for its rarest evidence, and replies with the same frequent evidence share one search over its many matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage

_REPLY_COLUMNS = ["message_id", "sent_at"]
_EVIDENCE_COLUMNS = ["depth", "passage"]
_SCORE_COLUMNS = ["support", "nested", "n_whole", "newest"]


def find_best_parents(quotes: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``(message_id, sent_at, parent_id)`` for replies, given their ``quotes`` with votes and all ``passages``.

    An earlier message is eligible if it quotes at least half, by votes, of the reply's next quote level. At the
    shallowest level with an eligible candidate, candidates are ranked by votes, then matched nested text length,
    then number of fully quoted levels, then recency of the matched text. Ties go to the earliest message.
    """
    candidate_key = F.struct("sent_at", "message_id").alias("writer")
    message_passages = passages.select(
        candidate_key, F.col("level").alias("depth"), "passage"
    )
    evidence = stage(_extract_evidence(quotes), "clues")
    evidence_matches = stage(
        lookup(
            message_passages,
            evidence.select(*_EVIDENCE_COLUMNS).distinct(),
            _EVIDENCE_COLUMNS,
            "left_semi",
        ),
        "holders",
    )
    searches = stage(_build_searches(evidence, evidence_matches), "searches")
    scores = stage(
        _earliest_candidate_per_score(searches, evidence_matches, message_passages),
        "scores",
    )

    scored = lookup(searches.drop("clues"), scores, ["search"])
    is_eligible = (
        F.col("writer") < F.struct("sent_at", "message_id")
    ) & _has_nested_agreement(F.col("agreed"))
    by_score = (
        scored.where(is_eligible)
        .repartition("message_id")
        .groupBy(*_REPLY_COLUMNS, "top", *_SCORE_COLUMNS)
    )
    earliest_candidates = by_score.agg(F.min("writer").alias("writer"))
    parent_id = F.max_by("writer.message_id", F.struct(-F.col("top"), *_SCORE_COLUMNS))
    return earliest_candidates.groupBy(*_REPLY_COLUMNS).agg(
        parent_id.alias("parent_id")
    )


def _extract_evidence(quotes: DataFrame) -> DataFrame:
    """Extract a reply's evidence for each level ``top`` with votes, excluding depth-0 passages with no earlier source."""
    level = F.col("level")
    top_level = F.col("top")
    has_vote = F.col("vote") > 0
    sums = [F.sum(name).alias(name) for name in ("vote", "length")]
    distinct_quotes = (
        quotes.repartition("message_id")
        .groupBy(*_REPLY_COLUMNS, "level", "passage", "original")
        .agg(*sums)
    )
    levels_with_votes = F.collect_set(F.when(has_vote, level)).over(
        Window.partitionBy("message_id")
    )
    return (
        distinct_quotes.withColumn("tops", levels_with_votes)
        .withColumn("top", F.explode("tops"))
        .where((level > top_level) | ((level == top_level) & has_vote))
        .select(
            *_REPLY_COLUMNS,
            "top",
            (level - top_level).alias("depth"),
            "passage",
            "original",
            "vote",
            "length",
        )
    )


def _build_searches(evidence: DataFrame, evidence_matches: DataFrame) -> DataFrame:
    """Build one search per reply, ``top`` and tier, with its evidence in ``clues``, rarest first.

    Searches with too little evidence to yield an eligible candidate are dropped.
    """

    def sum_votes_at_depth(depth: int) -> Column:
        votes = F.filter("clues", lambda item: item["depth"] == depth)["vote"]
        return F.aggregate(
            votes, F.lit(0).cast("bigint"), lambda total, vote: total + vote
        )

    tiers = evidence_matches.groupBy(*_EVIDENCE_COLUMNS).agg(
        F.floor(F.log2(F.count("*"))).alias("tier")
    )
    sorted_evidence = F.sort_array(
        F.collect_list(
            F.struct("tier", *_EVIDENCE_COLUMNS, "original", "vote", "length")
        )
    )
    return (
        lookup(evidence, tiers, _EVIDENCE_COLUMNS, "left")
        .groupBy(*_REPLY_COLUMNS, "top")
        .agg(sorted_evidence.alias("clues"))
        .withColumn("nested_votes", sum_votes_at_depth(1))
        .withColumn("tier", F.explode(F.array_distinct(F.array_compact("clues.tier"))))
        .withColumn(
            "clues", F.filter("clues", lambda item: item["tier"] >= F.col("tier"))
        )
        .where(
            (sum_votes_at_depth(0) > 0) & _has_nested_agreement(sum_votes_at_depth(1))
        )
        .select(
            *_REPLY_COLUMNS,
            "top",
            "nested_votes",
            F.xxhash64("clues").alias("search"),
            "clues",
        )
    )


def _earliest_candidate_per_score(
    searches: DataFrame, evidence_matches: DataFrame, message_passages: DataFrame
) -> DataFrame:
    """Return the earliest candidate (``writer``) per search and score.

    A later candidate with the same score can never be selected, regardless of when the reply was sent.
    """
    distinct_searches = searches.select("search", "clues").distinct()
    evidence = stage(
        distinct_searches.select(
            "search", F.expr("clues[0].tier AS rarest"), F.inline("clues")
        ),
        "search-clues",
    )
    rarest_evidence = evidence.where("tier = rarest").select(
        "search", *_EVIDENCE_COLUMNS
    )
    candidate_pairs = stage(
        lookup(evidence_matches, rarest_evidence, _EVIDENCE_COLUMNS)
        .select("search", "writer")
        .distinct(),
        "candidates",
    )
    candidate_passages = lookup(
        message_passages,
        candidate_pairs.select("writer").distinct(),
        ["writer"],
        "left_semi",
    ).distinct()
    passages_with_counts = candidate_passages.withColumn(
        "n_passages", F.count("*").over(Window.partitionBy("writer", "depth"))
    )

    matched = (
        lookup(candidate_pairs, evidence, ["search"])
        .join(passages_with_counts, ["writer", *_EVIDENCE_COLUMNS])
        .repartition("search", "writer")
    )
    by_depth = matched.groupBy("search", "writer", "depth").agg(
        F.sum("vote").alias("vote"),
        F.sum("length").alias("length"),
        F.max("original").alias("original"),
        (F.count("*") == F.max("n_passages")).alias("is_whole"),
    )
    depth = F.col("depth")
    score_exprs = {
        "support": F.sum(F.when(depth == 0, F.col("vote"))),
        "agreed": F.sum(F.when(depth == 1, F.col("vote")).otherwise(0)),
        "nested": F.sum(F.when(depth > 0, F.col("length")).otherwise(0)),
        "n_whole": F.count_if("is_whole"),
        "newest": F.max(F.when(depth == 0, F.col("original"))),
    }
    scored = by_depth.groupBy("search", "writer").agg(
        *(score.alias(name) for name, score in score_exprs.items())
    )
    return (
        scored.where("support > 0")
        .groupBy("search", *score_exprs)
        .agg(F.min("writer").alias("writer"))
    )


def _has_nested_agreement(votes: Column) -> Column:
    return votes >= F.col("nested_votes") - votes
