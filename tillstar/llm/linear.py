"""Linear SVM and logistic regression, fitted with Newton's method. The caller must bound the sample size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps margins to the per-row loss and its first and second derivatives.
_Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_support_vector_machine(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``cost`` times the squared hinge loss, plus half their squared L2 norm."""

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimize(features, is_positive, cost, squared_hinge)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``cost`` times the logistic loss, plus half their squared L2 norm."""

    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.logaddexp(0, -margins),
            -sigmoid(-margins),
            sigmoid(margins) * sigmoid(-margins),
        )

    return _minimize(features, is_positive, cost, log_loss)


def _minimize(
    features: np.ndarray, is_positive: np.ndarray, cost: float, loss: _Loss
) -> tuple[np.ndarray, float]:
    signed_features = np.pad(features, ((0, 0), (0, 1)), constant_values=1)
    signed_features *= np.where(is_positive, 1, -1).astype(signed_features.dtype)[
        :, None
    ]

    def objective(weights: np.ndarray) -> float:
        return (
            cost * loss(signed_features @ weights)[0].sum(dtype=np.float64)
            + weights @ weights / 2
        )

    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    for _ in range(50):
        _, slopes, curvatures = loss(signed_features @ weights)
        hessian = np.eye(len(weights))
        for rows in np.array_split(np.flatnonzero(curvatures), 16):
            scaled = signed_features[rows] * np.sqrt(
                cost * curvatures[rows, None], dtype=signed_features.dtype
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(
            hessian, cost * slopes @ signed_features + weights
        ).astype(signed_features.dtype)
        prev_objective = objective(weights)
        while objective(weights - step) > prev_objective and np.abs(step).max() > 1e-6:
            step /= 2
        weights = weights - step
        if prev_objective - objective(weights) < 1e-4 * prev_objective:
            break
    return weights[:-1], float(weights[-1])
