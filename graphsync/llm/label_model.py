"""Unsupervised label model for rules that vote or abstain (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule has two class-conditional accuracies, one on good rows and one on bad rows.
Expectation-maximisation (EM) estimates both, along with the class prior, from agreement between the
rules. It only needs the row count for each vote pattern, which Spark aggregates in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
# Bounds the number of vote patterns at 3**MAX_RULES, regardless of the row count.
MAX_RULES = 12
# Estimates are smoothed towards these priors with a pseudo-count of PRIOR_SHARE * rows + PRIOR_ROWS.
# This prevents a corpus with no bad rows from being split into two classes anyway.
PRIOR_GOOD = 0.8
PRIOR_ON_GOOD = 0.95
PRIOR_ON_BAD = 0.5
PRIOR_SHARE, PRIOR_ROWS = 0.002, 5
MAX_STEPS, TOLERANCE = 200, 1e-7

VotePatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class RuleAccuracy:
    """The probability that a rule votes correctly on good rows and on bad rows."""

    on_good: float
    on_bad: float

    def weight(self, vote: int) -> float:
        """Return the vote's contribution to the log-odds of a good row, or 0 if the rule is no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if vote == GOOD
            else (1 - self.on_good) / self.on_bad
        )


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: dict[str, RuleAccuracy]

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds = lit(self._prior_odds())
        for name, rule in self.accuracies.items():
            log_odds += array(
                *(lit(rule.weight(vote)) for vote in (BAD, ABSTAIN, GOOD))
            )[votes[name] - BAD]
        return 1 / (1 + exp(-log_odds))

    def probability(self, pattern: Sequence[int]) -> float:
        """Compute ``posterior`` locally for a single vote pattern."""
        log_odds = self._prior_odds() + sum(
            rule.weight(vote) for rule, vote in zip(self.accuracies.values(), pattern)
        )
        return 1 / (1 + math.exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Fit the label model to the votes on all rows. An empty DataFrame yields the priors."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    pattern_counts = (
        df.groupBy(array(*votes.values()).alias("pattern")).count().collect()
    )
    return fit_vote_patterns(
        list(votes),
        dict(sorted((tuple(pattern), count) for pattern, count in pattern_counts)),
    )


def fit_vote_patterns(
    rule_names: Sequence[str], pattern_counts: VotePatternCounts
) -> LabelModel:
    """Fit the label model by EM, initialised so that each BAD vote divides the probability of a good row by three."""
    posteriors = {pattern: 3.0 ** -pattern.count(BAD) for pattern in pattern_counts}
    for _ in range(MAX_STEPS):
        model = _maximization_step(rule_names, pattern_counts, posteriors)
        previous, posteriors = posteriors, {
            pattern: model.probability(pattern) for pattern in pattern_counts
        }
        if all(
            abs(posteriors[pattern] - previous[pattern]) < TOLERANCE
            for pattern in pattern_counts
        ):
            break
    return model


def _maximization_step(
    rule_names: Sequence[str],
    pattern_counts: VotePatternCounts,
    posteriors: Mapping[tuple[int, ...], float],
) -> LabelModel:
    pseudo_count = PRIOR_ROWS + PRIOR_SHARE * sum(pattern_counts.values())
    good_counts = {
        pattern: count * posteriors[pattern]
        for pattern, count in pattern_counts.items()
    }
    bad_counts = {
        pattern: count - good_counts[pattern]
        for pattern, count in pattern_counts.items()
    }

    def smooth_rate(successes: float, failures: float, prior: float) -> float:
        return (successes + pseudo_count * prior) / (
            successes + failures + pseudo_count
        )

    def estimate_accuracy(
        rule_idx: int, counts: Mapping[tuple[int, ...], float], label: int, prior: float
    ) -> float:
        correct, incorrect = (
            sum(n for pattern, n in counts.items() if pattern[rule_idx] == vote)
            for vote in (label, -label)
        )
        return smooth_rate(correct, incorrect, prior)

    return LabelModel(
        smooth_rate(sum(good_counts.values()), sum(bad_counts.values()), PRIOR_GOOD),
        {
            name: RuleAccuracy(
                estimate_accuracy(rule_idx, good_counts, GOOD, PRIOR_ON_GOOD),
                estimate_accuracy(rule_idx, bad_counts, BAD, PRIOR_ON_BAD),
            )
            for rule_idx, name in enumerate(rule_names)
        },
    )
