"""Logistic regression for the bounded samples that classifiers here are fitted on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FOLDS = 5


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack((x, np.ones((len(x), 1))))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights for the columns of ``x`` and, last, the constant, by Newton's method."""
    x = with_constant(x.astype(float))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x @ weights)
        slope = x.T @ (p - y) + penalty * weights
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= change * min(1.0, 5 / max(1e-9, np.abs(change).max()))
        if np.abs(change).max() < 1e-4:
            break
    return weights


def fit_sparse_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """The same as ``fit_logistic`` for many columns that are mostly zero: each step is solved by conjugate gradients."""
    x = with_constant(x.astype(float))
    row, column = np.nonzero(x)
    value, penalty = x[row, column], np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, value * w[column], len(y))

    def sums(u: np.ndarray, by: np.ndarray = value) -> np.ndarray:
        return np.bincount(column, by * u[row], len(penalty))

    for _ in range(steps):
        p = probability(margins(weights))
        curve, rest = p * (1 - p), sums(p - y) + penalty * weights
        scale, change, end = sums(curve, value**2) + penalty, np.zeros(len(penalty)), 1e-3 * np.linalg.norm(rest)
        along = rest / scale
        while np.linalg.norm(rest) > max(end, 1e-9):
            bent, size = sums(curve * margins(along)) + penalty * along, rest @ (rest / scale)
            step = size / (along @ bent)
            change, rest = change + step * along, rest - step * bent
            along = rest / scale + (rest @ (rest / scale)) / size * along
        weights -= change * min(1.0, 5 / max(1e-9, np.abs(change).max(initial=0)))
        if np.abs(change).max(initial=0) < 1e-4:
            break
    return weights


def out_of_fold(rows: int, fit: Callable, predict: Callable) -> np.ndarray:
    """Each row's prediction by a model that was fitted without its fold: ``predict(fit(others), fold)``."""
    found, fold = np.zeros(rows), np.arange(rows) % FOLDS
    for k in range(min(FOLDS, rows)):
        found[fold == k] = predict(fit(np.flatnonzero(fold != k)), np.flatnonzero(fold == k))
    return found
