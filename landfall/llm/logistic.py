"""Sparse logistic regression for a bounded sample of labelled texts."""

from dataclasses import dataclass

import numpy as np

_STEPS = 300
_INITIAL_LEARNING_RATE = 0.4
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99

# Minimum reduction in total log loss per unit of word weight.
_L1_PENALTY = 0.25
_L2_PENALTY = 1.0

# Fraction of word features dropped from positive examples at each step.
_DROPOUT = 0.4


@dataclass(frozen=True)
class Design:
    """Design matrix with sparse word features at ``(rows[i], columns[i])`` and dense features in ``numbers``."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    numbers: np.ndarray

    def with_number(self, values: np.ndarray) -> "Design":
        return Design(
            self.rows, self.columns, self.width, np.column_stack([self.numbers, values])
        )

    def of_rows(self, row_mask: np.ndarray) -> "Design":
        entry_mask = row_mask[self.rows]
        row_indices = np.cumsum(row_mask) - 1
        return Design(
            row_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.width,
            self.numbers[row_mask],
        )

    def of_entries(self, entry_mask: np.ndarray) -> "Design":
        return Design(
            self.rows[entry_mask], self.columns[entry_mask], self.width, self.numbers
        )

    def column_sums(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_values[self.rows], self.width)

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Predict a probability per row. ``weights`` holds the word weights followed by the dense feature weights."""
        word_logits = np.bincount(self.rows, weights[self.columns], len(self.numbers))
        return 0.5 + 0.5 * np.tanh(
            (word_logits + (self.numbers * weights[self.width :]).sum(axis=1)) / 2
        )


def fit_logistic(design: Design, labels: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the regularised log loss using projected Adam.

    The first dense feature is the intercept and must be 1. Word weights are L1-regularised for sparsity and
    constrained to be non-negative, so padding a text with harmless words cannot offset offensive ones. Offensive
    words tend to co-occur, so dropout is applied to make each one predictive on its own.
    """
    weights = np.zeros(design.width + design.numbers.shape[1])
    weights[design.width] = np.log(
        (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        masked = design.of_entries(
            rng.random(len(design.rows)) >= _DROPOUT * labels[design.rows]
        )
        errors = masked.probabilities(weights) - labels
        gradient = np.concatenate(
            [
                masked.column_sums(errors) + _L1_PENALTY,
                (design.numbers.T * errors).sum(axis=1),
            ]
        )
        gradient[design.width + 1 :] += _L2_PENALTY * weights[design.width + 1 :]
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        step_size = _INITIAL_LEARNING_RATE * (1 - step / _STEPS) / (1 - _MOMENTUM**step)
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8)
        )
        weights[: design.width] = np.maximum(weights[: design.width], 0)
    return weights
