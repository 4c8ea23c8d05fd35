"""Linear classifiers on a bounded training sample, fitted by Newton's method."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# A loss function maps signed margins to the loss values and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 50
_TOLERANCE = 1e-4
_BIAS_PENALTY = 1e-3


class LinearModel(NamedTuple):
    """The weights and bias of a binary linear classifier."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the decision function for each row. Positive values predict True."""
        return features @ self.weights + self.bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss: Loss,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a linear classifier by minimising `sum(sample_weight * loss) + l2_penalty / 2 * sum(weights ** 2)`."""
    signed_x = np.column_stack([features, np.ones(len(features), np.float32)]).astype(
        np.float32, copy=False
    )
    signed_x[~labels] *= -1
    ridge = np.append(np.full(features.shape[1], l2_penalty), _BIAS_PENALTY)

    def objective(coef: np.ndarray) -> float:
        return (sample_weight * loss(signed_x @ coef.astype(np.float32))[0]).sum(
            dtype=float
        ) + ridge @ coef**2 / 2

    params = np.zeros(len(ridge))
    for _ in range(_MAX_STEPS):
        _, d_loss, d2_loss = (
            np.float32(sample_weight * term)
            for term in loss(signed_x @ params.astype(np.float32))
        )
        gradient = d_loss @ signed_x + ridge * params
        hessian_factor = (
            signed_x[d2_loss > 1e-6] * np.sqrt(d2_loss[d2_loss > 1e-6])[:, None]
        )
        step = np.linalg.solve(
            hessian_factor.T @ hessian_factor + np.diag(ridge), gradient
        )
        current_objective = objective(params)
        while (
            gradient @ step > _TOLERANCE * current_objective
            and objective(params - step) > current_objective
        ):
            step /= 2
        if gradient @ step <= _TOLERANCE * current_objective:
            break
        params -= step
    return LinearModel(params[:-1], float(params[-1]))
