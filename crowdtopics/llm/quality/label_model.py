"""Estimate each rule's accuracy from the agreement between rules, without ground-truth labels.

This is the one-coin model of Dawid and Skene (1979), as used in data programming (Ratner et al., 2016):
a text is good or bad, and each rule that does not abstain is correct with its own probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Estimates are smoothed with pseudocounts at these prior rates, so a rule that rarely votes keeps a high weight.
_PRIOR_GOOD_SHARE, _PRIOR_ACCURACY = 0.8, 0.95
_PRIOR_PSEUDOCOUNT = 10
# Clip accuracies so that no rule gets a negative weight or can overrule all others. The same bounds on
# the share of good texts prevent a clean corpus from being split into two classes.
_LOWEST, _HIGHEST = 0.5, 0.99
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and the accuracy of each rule."""

    good_share: float
    accuracies: tuple[float, ...]

    @property
    def bias(self) -> float:
        """The log odds that a text is good when all rules abstain."""
        return _log_odds(self.good_share)

    @property
    def weights(self) -> list[float]:
        """The log-odds weight of each rule's vote."""
        return [_log_odds(accuracy) for accuracy in self.accuracies]


def fit_label_model(
    pattern_counts: Mapping[Sequence[int], int], n_rules: int
) -> LabelModel:
    """Run expectation-maximisation to convergence, given the number of texts with each vote pattern."""
    model = LabelModel(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * n_rules)
    sorted_counts = sorted(pattern_counts.items())
    while True:
        updated = _run_em_step(model, sorted_counts)
        if (
            math.dist(
                (model.good_share, *model.accuracies),
                (updated.good_share, *updated.accuracies),
            )
            < _TOLERANCE
        ):
            return updated
        model = updated


def _run_em_step(
    model: LabelModel, pattern_counts: list[tuple[Sequence[int], int]]
) -> LabelModel:
    bias, weights = model.bias, model.weights
    n_good = 0.0
    n_correct = [0.0] * len(weights)
    n_votes = [0] * len(weights)
    for votes, n_texts in pattern_counts:
        p_good = 1 / (1 + math.exp(-bias - math.sumprod(votes, weights)))
        n_good += n_texts * p_good
        for rule_idx, vote in enumerate(votes):
            if vote != ABSTAIN:
                n_correct[rule_idx] += n_texts * (
                    p_good if vote == GOOD else 1 - p_good
                )
                n_votes[rule_idx] += n_texts
    accuracies = (
        _smoothed_rate(*counts, _PRIOR_ACCURACY) for counts in zip(n_correct, n_votes)
    )
    return LabelModel(
        _smoothed_rate(
            n_good, sum(n_texts for _, n_texts in pattern_counts), _PRIOR_GOOD_SHARE
        ),
        tuple(accuracies),
    )


def _smoothed_rate(n_successes: float, n_trials: int, prior: float) -> float:
    return min(
        max(
            (n_successes + prior * _PRIOR_PSEUDOCOUNT)
            / (n_trials + _PRIOR_PSEUDOCOUNT),
            _LOWEST,
        ),
        _HIGHEST,
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
