"""Small linear models, trained in numpy on rows that fit one process."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 25,
            seed: int = 3) -> np.ndarray:
    """Weights of a linear support vector machine for labels of +1 and -1.

    Dual coordinate descent on the squared hinge loss.  Both classes weigh the same in
    total.  The last weight is the bias.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, (y > 0).sum(), (y <= 0).sum()) / (len(y) / 2)
    slack = share / (2 * cost)
    square = (x * x).sum(1) + slack
    alpha, w = np.zeros(len(y)), np.zeros(x.shape[1])
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(y)):
            gradient = y[i] * (x[i] @ w) - 1 + alpha[i] * slack[i]
            new = max(alpha[i] - gradient / square[i], 0.0)
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0,
                 steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression for labels 0 and 1, by Newton steps; bias last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
