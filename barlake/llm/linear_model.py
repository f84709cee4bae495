"""Logistic regression on sparse features, trained online."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    size: int,
    epochs: int = 3,
    alpha: float = 0.3,
    l1: float = 0.3,
    l2: float = 1.0,
) -> np.ndarray:
    """Weights of ``size`` features by follow-the-regularised-leader updates.

    ``rows`` holds the distinct feature numbers of each example and their
    values; ``labels`` are between 0 and 1.  Each feature has its own learning
    rate, and ``l1`` keeps features with little evidence at exactly zero.
    """
    lead, squares = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(1)

    def weights(at):
        z, n = lead[at], squares[at]
        w = -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / alpha + l2)
        return np.where(np.abs(z) <= l1, 0.0, w)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = weights(at)
            gradient = (sigmoid(w @ values) - labels[i]) * values
            n = squares[at]
            lead[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / alpha * w
            squares[at] = n + gradient**2
    return weights(slice(None))
