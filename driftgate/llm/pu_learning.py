"""Train a linear classifier from positive and unlabelled (PU) examples.

Uses the risk estimator from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator" (NeurIPS 2017). Unlabelled data is a mixture with a known fraction of positives, the
class prior. The negative risk is therefore the loss of labelling all of it negative, minus the
prior times the same loss on the positives. A flexible model can drive this estimate below zero by
overfitting the positives. When that happens, the update performs gradient ascent on the negative
risk instead of descent on the total risk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 300
# Initial learning rate; decays linearly to zero.
LEARNING_RATE = 0.2
# Adam's decay rates for the first and second moments of the gradient.
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * gradients[self.rows], self.shape[1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


def risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the next step's objective with respect to each margin.

    The sigmoid loss is bounded, which limits the effect of a mislabelled positive.
    """
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    probabilities = sigmoid(margins)
    if negative_weights @ probabilities < 0:
        return -negative_weights * probabilities * (1 - probabilities)
    return (negative_weights - positive_weights) * probabilities * (1 - probabilities)


def fit(
    features: SparseRows, is_positive: np.ndarray, prior: float, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the L1-regularised risk.

    Weights are constrained to be non-negative, so adding text can never mask positive evidence.
    """
    params = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, STEPS + 1):
        margin_gradients = risk_gradients(
            features.times(params[:-1]) + params[-1], is_positive, prior
        )
        gradient = np.append(
            features.transposed_times(margin_gradients) + l1_penalty,
            margin_gradients.sum(),
        )
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SQUARE_MOMENTUM) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - SQUARE_MOMENTUM**step)) + 1e-12
        params -= (
            LEARNING_RATE
            * (1 - step / (STEPS + 1))
            * first_moment
            / (1 - MOMENTUM**step)
            / scale
        )
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
