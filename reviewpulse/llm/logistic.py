"""The sigmoid function and logistic regression for a small number of dense features."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2: float = 0.3
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method and return its coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + l2 * coefficients
        hessian = (features.T * (probs * (1 - probs))) @ features
        coefficients -= np.linalg.solve(hessian + l2 * np.eye(len(gradient)), gradient)
    return coefficients
