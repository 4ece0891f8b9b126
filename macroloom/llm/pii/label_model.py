"""A label model fitted without ground truth by expectation-maximisation (Raykar et al., 2010).

Whether a span is PII is a latent variable. A logistic classifier over its features gives the prior
odds, and each labeler's reliability is the probability that its vote is correct. The E-step infers
the latent labels from both, and the M-step refits both to those labels.

Spark counts all candidates grouped by votes and features. These have bounded cardinality, so the
count table is small regardless of corpus size, and it is the only input the iterations need.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, exp, lit

from macroloom.functions.columns import map_lookup

# Prior pseudo-counts: each labeler starts with 20 votes, 85% of them correct.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Clamp reliabilities so that no labeler is rated worse than chance or can never be outvoted.
_RELIABILITY_RANGE = (0.5, 0.98)
# L2 penalty on a feature's weight, per span that has the feature.
_SHRINKAGE = 1.5
_TOLERANCE, _MAX_ITERATIONS = 1e-5, 2000

# The votes by labeler, the features, and the number of candidates with that combination.
Tally = tuple[Mapping[str, int], Sequence[str], int]


@dataclass(frozen=True)
class SpanClassifier:
    """A PII span classifier with a reliability per labeler and a weight per feature."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(cls, tallies: Sequence[Tally], labelers: Sequence[str]) -> SpanClassifier:
        """Run EM until the parameters converge, warning if the iteration limit is reached first."""
        weights = {feature: 0.0 for _, features, _ in tallies for feature in features}
        model = cls(dict.fromkeys(labelers, _PRIOR_RELIABILITY), weights)
        for _ in range(_MAX_ITERATIONS):
            model, previous = model._refitted(tallies), model
            if math.dist(model._parameters(), previous._parameters()) < _TOLERANCE:
                return model
        warnings.warn(
            f"the labelers' reliabilities still move after {_MAX_ITERATIONS} iterations"
        )
        return model

    def probability(self, votes: Column, features: Column) -> Column:
        """Return the probability that a span is PII, given its vote struct and feature array."""

        def add_weight(total: Column, feature: Column) -> Column:
            return total + coalesce(
                map_lookup(feature, self.weights, "double"), lit(0.0)
            )

        log_odds = aggregate(features, lit(0.0), add_weight)
        for labeler, reliability in self.reliabilities.items():
            log_odds += votes[labeler] * _log_odds(reliability)
        return 1 / (1 + exp(-log_odds))

    def _parameters(self) -> list[float]:
        return [*self.reliabilities.values(), *self.weights.values()]

    def _refitted(self, tallies: Sequence[Tally]) -> SpanClassifier:
        correct_votes = dict.fromkeys(
            self.reliabilities, _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        total_votes = dict.fromkeys(self.reliabilities, _PRIOR_VOTES)
        residuals = defaultdict(float)
        span_counts = defaultdict(int)
        for votes, features, count in tallies:
            prior = sum(self.weights[feature] for feature in features)
            active_votes = {labeler: vote for labeler, vote in votes.items() if vote}
            evidence = sum(
                v * _log_odds(self.reliabilities[name])
                for name, v in active_votes.items()
            )
            posterior = _sigmoid(prior + evidence)
            for labeler, vote in active_votes.items():
                correct_votes[labeler] += count * (
                    posterior if vote > 0 else 1 - posterior
                )
                total_votes[labeler] += count
            for feature in features:
                residuals[feature] += count * (posterior - _sigmoid(prior))
                span_counts[feature] += count

        low, high = _RELIABILITY_RANGE
        # The logistic loss has curvature of at most 1/4 per feature, so this step cannot overshoot.
        max_curvature = (
            _SHRINKAGE
            + max((len(features) for _, features, _ in tallies), default=0) / 4
        )
        return SpanClassifier(
            {
                name: min(max(correct_votes[name] / total_votes[name], low), high)
                for name in self.reliabilities
            },
            {
                name: weight
                + (residuals[name] / span_counts[name] - _SHRINKAGE * weight)
                / max_curvature
                for name, weight in self.weights.items()
            },
        )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))
