"""Filter texts on a quality probability that a label model estimates from the votes of heuristic rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtopics.llm.corpus import sanitize_text
from crowdtopics.llm.quality.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from crowdtopics.llm.quality.measures import with_metrics
from crowdtopics.sources.scratch import stage

# Matching texts are dropped regardless of the votes: they are too short or too repetitive to assess.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Fitting collects one row per vote pattern, so at most 3 ** 12 rows.
_MAX_RULES = 12


class Rule(NamedTuple):
    """A labelling function defined by SQL predicates on the metrics. It abstains if neither predicate holds."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
            .cast("tinyint")
        )


# Rules vote GOOD only on signs of natural prose; the absence of one defect is weak evidence. None needs a word list.
RULES = (
    Rule(
        "function_words",
        bad_if="n_short_words < 0.03 * n_words",
        good_if="n_short_words >= 0.12 * n_words",
    ),
    Rule(
        "sentences",
        bad_if="n_sentence_ends < 0.005 * n_words",
        good_if="n_sentence_ends >= 0.025 * n_words",
    ),
    Rule("symbols", bad_if="n_symbols > 0.1 * n_words"),
    Rule("mark_runs", bad_if="n_mark_runs > 0.1 * n_words"),
    Rule("shouting", bad_if="n_capital_runs > 0.3 * n_words"),
    Rule("letterless_words", bad_if="n_letterless_words > 0.2 * n_words"),
    Rule("word_length", bad_if="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", bad_if="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad_if="n_repeat_words > 0.4 * n_words"),
)


class Assessment(NamedTuple):
    """Per-document verdicts and the fitted label model, whose accuracies are in rule order."""

    verdicts: DataFrame
    model: LabelModel


def assess_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> Assessment:
    """Compute metrics on each full ``text``, fit the label model on all votes, and classify each text.

    The verdicts contain ``doc_id``, the metrics, ``votes``, ``p_good``, ``base_failed`` and ``kept``. A text
    is kept if it does not match ``BASE_FAILURE_CONDITION`` and ``p_good >= threshold``.

    A null or empty text has no words and fails the base check. A very long text requires sorting its words.
    Rows with a null or duplicate id are scored normally, and each contributes to the fit. Other columns
    are ignored. Empty input returns no verdicts and the model's priors.
    """
    return _assess(documents.select("doc_id", sanitize_text()), rules, threshold)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all their columns. No text is shuffled."""
    df = documents.select(F.struct("*").alias("columns"), sanitize_text())
    return _assess(df, rules, threshold).verdicts.where("kept").select("columns.*")


def _assess(df: DataFrame, rules: Sequence[Rule], threshold: float) -> Assessment:
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    votes_df = stage(with_metrics(df), "measures").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): n_texts
        for votes, n_texts in votes_df.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    log_odds = sum(
        (F.col("votes")[i] * weight for i, weight in enumerate(model.weights)),
        F.lit(model.bias),
    )
    scored_df = votes_df.withColumns(
        {
            "p_good": 1 / (1 + F.exp(-log_odds)),
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
        }
    )
    return Assessment(
        scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
        ),
        model,
    )
