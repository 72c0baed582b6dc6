"""Find pairs of authors with similar audiences (follower sets).

A naive self-join on follower would blow up on accounts that follow many authors. This module uses a
set-similarity join with prefix filtering (Xiao et al., WWW 2008): sufficiently similar audiences must
share one of their *rarest* followers, so only those are joined. A bitmap filter (Sandes et al., 2017)
prunes most false positives within the join, and the remaining candidates are verified against the full
audiences. Every filter is an exact bound, so there are no false negatives.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtopics.operators.skew import lookup
from crowdtopics.sources.scratch import stage

_SIGNATURE_COLUMNS = [f"bits{word}" for word in range(4)]
# Tolerance so that floating-point error does not reject a pair that exactly meets a bound.
_EPSILON = 1e-6


def find_similar_audiences(
    edges: DataFrame, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return author pairs ``user_a < user_b`` whose follower overlap meets ``min_shared`` and ``min_jaccard``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    follows = stage(
        edges.select("src", "dst").distinct().toDF("follower", "author"), "follows"
    )
    audiences = follows.groupBy("author").agg(
        F.count("*").alias("size"), *_build_bitmap_signature()
    )
    out_degrees = follows.groupBy("follower").agg(F.count("*").alias("n_followed"))
    eligible = stage(
        lookup(follows, out_degrees.where(F.col("n_followed") > 1), ["follower"]),
        "shareable",
    )

    prefixes = stage(
        _apply_prefix_filter(eligible, audiences, min_jaccard, min_shared),
        "rarest-followers",
    )
    candidates = _generate_candidate_pairs(prefixes, min_jaccard)

    smaller_audiences = lookup(
        eligible.select(F.col("author").alias("smaller"), "follower"),
        candidates,
        ["smaller"],
    )
    larger_audiences = eligible.select(F.col("author").alias("larger"), "follower")
    return (
        lookup(smaller_audiences, larger_audiences, ["larger", "follower"], "left_semi")
        .groupBy(
            F.least("smaller", "larger").alias("user_a"),
            F.greatest("smaller", "larger").alias("user_b"),
            "both_sizes",
        )
        .agg(F.count("*").alias("n_shared"))
        .withColumn(
            "jaccard", F.col("n_shared") / (F.col("both_sizes") - F.col("n_shared"))
        )
        .where((F.col("n_shared") >= min_shared) & (F.col("jaccard") >= min_jaccard))
        .drop("both_sizes")
    )


def _build_bitmap_signature() -> list[Column]:
    """Build XOR bitmap signatures, whose Hamming distance is at most the audiences' symmetric difference size."""
    word = F.pmod(F.hash("follower"), F.lit(len(_SIGNATURE_COLUMNS)))
    mask = F.expr("shiftleft(1L, cast(pmod(xxhash64(follower), 64) AS INT))")
    return [
        F.bit_xor(F.when(word == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _apply_prefix_filter(
    follows: DataFrame, audiences: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Keep each author's prefix: the followers that could be the rarest one shared with a similar author.

    ``room`` counts the author's followers with an equal or higher out-degree, an upper bound on such a
    pair's overlap. It is computed from an out-degree histogram to avoid sorting an audience in one task.
    """
    cumulative_window = Window.partitionBy("author").orderBy(F.desc("n_followed"))
    histogram = (
        follows.groupBy("author", "n_followed")
        .count()
        .select(
            "author", "n_followed", F.sum("count").over(cumulative_window).alias("room")
        )
        .join(audiences, "author")
        .where(
            (F.col("room") >= min_shared)
            & (F.col("room") + _EPSILON >= min_jaccard * F.col("size"))
        )
    )
    return lookup(
        follows, stage(histogram, "activity-levels"), ["author", "n_followed"]
    ).drop("n_followed")


def _generate_candidate_pairs(prefixes: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the candidate pairs ``(smaller, larger)`` that pass the prefix, positional and bitmap filters."""
    # Minimum overlap of similar audiences, as a fraction of the sum of their sizes.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    metadata = F.struct("size", "author", "room", *_SIGNATURE_COLUMNS)
    smaller = prefixes.where(
        F.col("room") + _EPSILON >= 2 * overlap_ratio * F.col("size")
    )
    matches = lookup(
        prefixes.select("follower", metadata.alias("b")),
        smaller.select("follower", metadata.alias("a")),
        ["follower"],
    )
    a, b = F.col("a"), F.col("b")
    size_sum = a["size"] + b["size"]
    hamming_distance = reduce(
        operator.add,
        (F.bit_count(a[name].bitwiseXOR(b[name])) for name in _SIGNATURE_COLUMNS),
    )
    max_overlap = F.least(a["room"], b["room"], (size_sum - hamming_distance) / 2)
    is_candidate = (
        (a["author"] != b["author"])
        & (a < b)
        & (max_overlap + _EPSILON >= overlap_ratio * size_sum)
    )
    pairs = matches.where(is_candidate).select(
        a["author"].alias("smaller"),
        b["author"].alias("larger"),
        size_sum.alias("both_sizes"),
    )
    return stage(pairs.distinct(), "candidate-pairs")
