"""Regularized logistic regression for training the classifiers on bounded-size samples."""

from __future__ import annotations

import numpy as np

NUM_ITERATIONS = 2000


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Return the intercept and weights that minimize the mean log loss, using accelerated proximal gradient descent.

    ``lasso`` is the L1 penalty, which sets many weights to exactly 0. It does not apply to the intercept.
    ``ridge`` penalizes the squared distance from ``prior``. If there are no rows, ``prior`` is returned.
    """
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior
    if not len(labels):
        return prior
    unique_rows, counts = np.unique(
        np.column_stack([labels, features]), axis=0, return_counts=True
    )
    design = np.column_stack([np.ones(len(unique_rows)), unique_rows[:, 1:]])
    targets = unique_rows[:, 0]
    sample_weights = counts / counts.sum()
    step_size = 1 / (
        np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1] / 4
        + ridge
    )
    soft_threshold = step_size * lasso * (np.arange(len(prior)) > 0)

    weights = lookahead = prior
    for iteration in range(NUM_ITERATIONS):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = lookahead - step_size * (
            design.T @ ((probabilities - targets) * sample_weights)
            + ridge * (lookahead - prior)
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - soft_threshold, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights
