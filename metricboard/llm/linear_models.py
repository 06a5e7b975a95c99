"""Newton solvers for linear SVM and logistic regression on training samples of bounded size."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 40
_ROWS_PER_BATCH = 4096


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss in the primal (Chapelle, 2007) and return its weights."""
    signed_labels = np.where(labels, 1, -1).astype(features.dtype)
    weights = np.zeros(features.shape[1], features.dtype)

    def compute_slack(candidate: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_labels * (features @ candidate), 0)

    def compute_loss(candidate: np.ndarray) -> float:
        return candidate @ candidate + cost * np.square(compute_slack(candidate)).sum()

    for _ in range(_MAX_ITERATIONS):
        support_indices = np.flatnonzero(compute_slack(weights))
        hessian = np.eye(len(weights)) / cost
        rhs = np.zeros(len(weights))
        for batch_indices in np.split(
            support_indices,
            range(_ROWS_PER_BATCH, len(support_indices), _ROWS_PER_BATCH),
        ):
            batch = features[batch_indices]
            hessian += batch.T @ batch
            rhs += signed_labels[batch_indices] @ batch
        step = np.linalg.solve(hessian, rhs).astype(features.dtype) - weights
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - new_loss <= 1e-3 * previous_loss:
            break
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression with L2 regularisation strength ``penalty`` and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probabilities - labels)) + penalty * weights
        )
        hessian = features.T * (
            sample_weights * probabilities * (1 - probabilities)
        ) @ features + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2
