"""Weak supervision label model that estimates labelling rule accuracies without ground truth.

The model follows Ratner et al., "Data Programming" (2016). Each row is either good or bad. Each
rule abstains or votes for the true class with its own accuracy, independently of the other rules.
Spark counts the occurrences of each vote pattern across all rows. These counts, of which there are
at most 3^n for n rules, are sufficient statistics for expectation-maximisation (EM).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Prior for every estimate, and its weight as a pseudocount of rows.
_PRIOR, _PRIOR_ROWS = 0.8, 20
# Clip accuracies so that no rule is treated as worse than chance or as perfect.
_ACCURACY_RANGE = (0.5, 0.99)
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def vote(bad: Column, good: Column | None = None) -> Column:
    """Return ``BAD`` if ``bad``, else ``GOOD`` if ``good``, else ``ABSTAIN``. Null is false."""
    vote_expr = F.when(bad, BAD)
    return (vote_expr if good is None else vote_expr.when(good, GOOD)).otherwise(
        ABSTAIN
    )


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: Mapping[str, float]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good."""
        log_odds = (
            votes[rule] * float(_logit(rate)) for rule, rate in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(log_odds, F.lit(float(_logit(self.good_share))))))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Empty input returns the prior."""
    if not 1 <= len(votes) <= MAX_RULES:
        raise ValueError(f"There must be from 1 to {MAX_RULES} rules.")
    pattern_counts = df.groupBy(
        *[column.alias(rule) for rule, column in votes.items()]
    ).count()
    table = np.array(sorted(pattern_counts.collect()), np.float64).reshape(
        -1, len(votes) + 1
    )
    patterns, counts = table[:, :-1], table[:, -1]

    class_prior = _PRIOR
    accuracies = np.full(len(votes), _PRIOR)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (1 + np.exp(-_logit(class_prior) - patterns @ _logit(accuracies)))
        n_correct = (counts * p_good) @ (patterns == GOOD) + (counts * (1 - p_good)) @ (
            patterns == BAD
        )
        prev_params = np.append(accuracies, class_prior)
        accuracies = _smoothed_rate(n_correct, counts @ (patterns != ABSTAIN)).clip(
            *_ACCURACY_RANGE
        )
        class_prior = _smoothed_rate(counts @ p_good, counts.sum())
        if np.abs(np.append(accuracies, class_prior) - prev_params).max() < _TOLERANCE:
            break
    return LabelModel(float(class_prior), dict(zip(votes, accuracies.tolist())))


def _smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return (successes + _PRIOR * _PRIOR_ROWS) / (trials + _PRIOR_ROWS)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
