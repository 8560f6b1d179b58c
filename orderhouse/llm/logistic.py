"""Logistic regression on a small matrix, with soft labels and a Gaussian prior."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 40


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | float = 1.0,
    prior_mean: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit maximum a posteriori weights using Newton's method with backtracking line search.

    ``labels`` are probabilities, and ``sample_weights`` is the number of examples per row.
    ``l2_penalty`` shrinks the weights towards ``prior_mean``, which is returned for empty input.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights.astype(features.dtype)
        log_loss = np.sum(sample_weights * (np.logaddexp(0, logits) - labels * logits))
        return log_loss + l2_penalty / 2 * np.sum((weights - prior_mean) ** 2)

    weights = np.zeros(features.shape[1]) + prior_mean
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights.astype(features.dtype))
        residuals = (sample_weights * (predicted - labels)).astype(features.dtype)
        std_devs = np.sqrt(sample_weights * predicted * (1 - predicted)).astype(
            features.dtype
        )
        scaled = features * std_devs[:, None]
        gradient = residuals @ features + l2_penalty * (weights - prior_mean)
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        while step @ gradient > 1e-3 and compute_loss(weights - step) > compute_loss(
            weights
        ):
            step /= 2
        weights -= step
        if step @ gradient <= 1e-2:
            break
    return weights
