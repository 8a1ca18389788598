"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader.

The models of this package learn from a bounded sample, so training runs in one
process; what it returns is small and is sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Rows of a sparse matrix: row ``i`` has ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def logits(self, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """``rows @ weights + bias``."""
        row = np.repeat(np.arange(len(self)), np.diff(self.starts))
        parts = self.values[:, None] * weights[self.columns]
        return np.stack([np.bincount(row, parts[:, c], len(self)) for c in range(weights.shape[1])], axis=1) + bias


def softmax(logits: np.ndarray) -> np.ndarray:
    """Row-wise probabilities."""
    shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def train_ftrl(
    rows: SparseRows, labels: np.ndarray, classes: int, features: int, epochs: int = 5, rate: float = 0.5,
    l1: float = 0.5, l2: float = 1e-3, seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x classes) and bias under an elastic-net penalty.

    Every feature has its own learning rate, and weights whose summed gradient
    stays below ``l1`` are exactly zero.  The bias is not penalised.
    """
    pull = np.zeros((features + 1, classes))
    squares = np.zeros((features + 1, classes))

    def current(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        shrink = np.where(at == features, 0.0, l1)[:, None]
        return -np.sign(z) * np.maximum(np.abs(z) - shrink, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            part = slice(rows.starts[i], rows.starts[i + 1])
            at = np.append(rows.columns[part], features)
            x = np.append(rows.values[part], 1.0)
            weights = current(at)
            wrong = softmax((x @ weights)[None, :])[0]
            wrong[labels[i]] -= 1
            gradient = x[:, None] * wrong
            grown = squares[at] + gradient * gradient
            pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    weights = current(np.arange(features + 1))
    return weights[:-1], weights[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes ``softmax(logits / t)`` likeliest on rows kept out of training."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 61)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).sum() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_calibrated(
    rows: SparseRows, labels: np.ndarray, classes: int, features: int, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Train on four fifths of the rows, fit the temperature on the rest, and
    return weights and bias already divided by it."""
    order = np.random.default_rng(1).permutation(len(rows))
    cut = len(order) // 5

    def part(which: np.ndarray) -> SparseRows:
        sizes = np.diff(rows.starts)[which]
        starts = np.r_[0, np.cumsum(sizes)].astype(np.int64)
        at = np.repeat(rows.starts[which] - starts[:-1], sizes) + np.arange(starts[-1])
        return SparseRows(starts, rows.columns[at], rows.values[at])

    weights, bias = train_ftrl(part(order[cut:]), labels[order[cut:]], classes, features, **options)
    temperature = fit_temperature(part(order[:cut]).logits(weights, bias), labels[order[:cut]]) if cut else 1.0
    return weights / temperature, bias / temperature
