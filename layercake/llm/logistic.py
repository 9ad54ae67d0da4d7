"""Logistic regression on a bounded table of examples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """(weights, intercept) that minimise the mean loss plus ``penalty`` times half the squared weights.

    Accelerated gradient descent with the step that the largest eigenvalue of the examples allows.
    """
    x = np.asarray(x, np.float32)
    direction = np.ones(x.shape[1] + 1, np.float32)
    for _ in range(20):
        forward = x @ direction[:-1] + direction[-1]
        direction = np.append(x.T @ forward, forward.sum())
        size = float(np.linalg.norm(direction))
        direction = (direction / max(size, 1e-12)).astype(np.float32)
    rate = 1 / (0.25 * 1.05 * size / len(x) + penalty)
    at = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for i in range(steps):
        error = (sigmoid(x @ ahead[:-1] + ahead[-1]) - y).astype(np.float32)
        slope = np.append(x.T @ error / len(x) + penalty * ahead[:-1], error.mean())
        new = (ahead - rate * slope).astype(np.float32)
        ahead = new + np.float32(i / (i + 3)) * (new - at)
        at = new
    return at[:-1], float(at[-1])
