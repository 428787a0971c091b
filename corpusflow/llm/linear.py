"""Small linear models fitted on bounded samples of feature rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray | None = None,
    ridge: float = 1.0,
    beside: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept.

    ``beside`` stands for further rows that are not at hand: a parabola of their loss,
    given by the weights it was taken at, its slope there and its curvature.
    """
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    at, slope, curve = (w, 0.0, np.zeros((len(w), len(w)))) if beside is None else beside
    for _ in range(50):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + penalty * w + slope + curve @ (w - at)
        curvature = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + curve
        step = np.linalg.solve(curvature + np.diag(penalty), gradient)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps.

    ``y`` is 1 or 0. Only rows inside the margin, the support vectors, enter a
    step; the last weight is the intercept.
    """
    x = np.column_stack([x, np.ones(len(x))])
    sign = np.where(y > 0, 1.0, -1.0)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    inside = np.ones(len(x), bool)
    for _ in range(50):
        s = x[inside] * weight[inside, None]
        w = np.linalg.solve(s.T @ x[inside] + np.diag(penalty), s.T @ sign[inside])
        now = sign * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w
