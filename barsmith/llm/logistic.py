"""Logistic regression on small feature tables, fitted by Newton steps."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Coefficients, the intercept last; the penalty leaves the intercept free.

    With one class only, the slopes are zero and the intercept carries the
    (smoothed) share of that class.
    """
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    w = np.ones(len(x)) if weights is None else np.asarray(weights, float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        slope = x.T @ (w * (labels - p)) - ridge * beta
        curve = (x * (w * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def predict_logistic(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return sigmoid(np.asarray(features, float) @ beta[:-1] + beta[-1])
