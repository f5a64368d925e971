"""Slow reference SVM that uses the full kernel matrix and a different solver from the library's."""

from __future__ import annotations

from itertools import combinations

import numpy as np


def scaled_kernel(x: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Return the RBF kernel matrix for all rows, fitting imputation, scaling and bandwidth on the training rows."""
    x = x[:, ~np.isnan(x[train_mask]).all(axis=0)]
    x = np.where(np.isnan(x), np.nanmean(x[train_mask], axis=0), x)
    z = (x - x[train_mask].mean(axis=0)) / np.where(
        np.ptp(x[train_mask], axis=0) > 1e-12, x[train_mask].std(axis=0), 1
    )
    squared_norms = (z**2).sum(axis=1)
    return np.exp(
        -(squared_norms[:, None] + squared_norms - 2 * z @ z.T)
        / (z.shape[1] * z[train_mask].var())
    )


def pair_margins(
    kernel: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> dict[tuple, np.ndarray]:
    """Return every row's one-vs-one decision value for each label pair, with C = 1."""
    margins = {}
    for a, b in combinations(sorted(set(labels[train_mask])), 2):
        indices = np.flatnonzero(train_mask & np.isin(labels, [a, b]))
        y = np.where(labels[indices] == a, 1.0, -1.0)
        raw_scores = kernel[:, indices] @ _solve_dual_weights(
            kernel[np.ix_(indices, indices)], y
        )
        intercepts = y - raw_scores[indices]
        losses = np.maximum(0, 1 - y * (raw_scores[indices] + intercepts[:, None])).sum(
            axis=1
        )
        margins[a, b] = raw_scores + intercepts[losses.argmin()]
    return margins


def predict(
    kernel: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    votes = np.array(
        [
            np.where(margin > 0, *pair)
            for pair, margin in pair_margins(kernel, labels, train_mask).items()
        ]
    )
    classes = np.array(sorted(set(labels[train_mask])))
    return classes[
        np.argmax([(votes == label).sum(axis=0) for label in classes], axis=0)
    ]


def _solve_dual_weights(kernel: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Solve the dual by sequential minimal optimisation (SMO), updating the maximal violating pair at each step."""
    weights = np.zeros(len(y))
    gradients = y.copy()
    lower = np.minimum(y, 0)
    upper = np.maximum(y, 0)
    while True:
        i = np.where(weights < upper - 1e-12, gradients, -np.inf).argmax()
        j = np.where(weights > lower + 1e-12, gradients, np.inf).argmin()
        if (violation := gradients[i] - gradients[j]) < 1e-5:
            return weights
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(upper[i] - weights[i], weights[j] - lower[j], violation / curvature)
        weights[[i, j]] += step, -step
        gradients -= step * (kernel[i] - kernel[j])
