"""Linear two-class models on dense rows, for training tables of a bounded size."""

from __future__ import annotations

import numpy as np


def fit_linear(rows: np.ndarray, positive: np.ndarray, loss: str, l2: float = 1e-4,
               steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated gradient descent; both classes weigh the same.

    loss is "hinge" (squared hinge: a linear support vector machine) or
    "logistic".  Rows are expected to have a length of about 1.
    """
    x = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    y = np.where(positive, np.float32(1), np.float32(-1))
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    step = np.float32(1 / (4 + l2))
    for i in range(steps):
        margin = y * (x @ ahead)
        slope = 2 * np.maximum(0, 1 - margin) if loss == "hinge" else 1 / (1 + np.exp(np.clip(margin, -30, 30)))
        new = ahead + step * (x.T @ (weight * y * slope) - np.float32(l2) * ahead)
        ahead, w = new + np.float32(i / (i + 3)) * (new - w), new
    return w[:-1], float(w[-1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
