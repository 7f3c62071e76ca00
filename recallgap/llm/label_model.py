"""Estimate the accuracy of heuristic labellers from their agreement, without ground truth.

Implements the Dawid and Skene (1979) model, fitted by expectation-maximisation. Each labeller has
separate accuracies on good and bad documents. This suits rules that detect only one kind of
low-quality text: their "bad" votes get a high weight and their "good" votes a low one. Abstentions
carry no information.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1
# Pseudo-counts of correct and incorrect votes per labeller. They prevent label switching.
_PRIOR_RIGHT, _PRIOR_WRONG = 3, 1
_MAX_ITERATIONS = 500


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each row is good, given one column of votes per labeller."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD)
            @ np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
            + (votes == BAD)
            @ np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        )
        return sigmoid(log_odds)

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        min_good_accuracy: float = 0,
        max_bad_accuracy: float = 1,
    ) -> Self:
        """Fit to distinct vote patterns and their counts, clipping accuracies to the bounds."""

        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            total_votes = weights @ (votes != ABSTAIN) + _PRIOR_RIGHT + _PRIOR_WRONG
            return (weights @ (votes == label) + _PRIOR_RIGHT) / total_votes

        prob_good = 0.25 ** np.count_nonzero(votes == BAD, axis=1)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * prob_good
            bad_counts = counts * (1 - prob_good)
            prior = (good_counts.sum() + 1) / (counts.sum() + 2)
            good_accuracy = np.maximum(
                estimate_accuracy(good_counts, GOOD), min_good_accuracy
            )
            model = cls(
                prior,
                good_accuracy,
                np.minimum(estimate_accuracy(bad_counts, BAD), max_bad_accuracy),
            )
            previous = prob_good
            prob_good = model.posterior(votes)
            if np.abs(prob_good - previous).max(initial=0) < 1e-8:
                break
        return model
