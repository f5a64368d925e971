"""Slow reference implementation of a random forest, with exact split thresholds and no depth limit."""

from __future__ import annotations

import math

import numpy as np


def predictions(
    x: np.ndarray, labels: np.ndarray, train_mask: np.ndarray, num_trees: int = 100
) -> np.ndarray:
    """Predict labels for rows outside ``train_mask``, imputing missing values with the training means."""
    return _train_forest(x, labels, train_mask, num_trees)[0]


def importance(x: np.ndarray, labels: np.ndarray, num_trees: int = 150) -> np.ndarray:
    """Return feature importances as the mean decrease in impurity, normalized per tree."""
    return _train_forest(x, labels, np.ones(len(x), bool), num_trees)[1]


def _train_forest(
    x: np.ndarray, labels: np.ndarray, train_mask: np.ndarray, num_trees: int
) -> tuple[np.ndarray, np.ndarray]:
    x = np.where(np.isnan(x), np.nanmean(x[train_mask], axis=0), x)
    classes = np.unique(labels[train_mask])
    rng = np.random.default_rng(7)
    one_hot = labels[:, None] == classes
    votes = np.zeros((len(x), len(classes)))

    def grow_tree(
        train_idx: np.ndarray, test_idx: np.ndarray, gains: np.ndarray
    ) -> None:
        counts = one_hot[train_idx].sum(axis=0)
        candidates = rng.choice(x.shape[1], math.isqrt(x.shape[1]), replace=False)
        order = train_idx[np.argsort(x[np.ix_(train_idx, candidates)], axis=0)]
        values = x[order, candidates]
        left_counts = np.cumsum(one_hot[order], axis=0)[:-1]
        purity = sum(
            (child_counts**2).sum(axis=2) / child_counts.sum(axis=2)
            for child_counts in (left_counts, counts - left_counts)
        )
        purity[values[1:] == values[:-1]] = 0
        if counts.max() == len(train_idx) or not purity.any():
            votes[test_idx] += counts / len(train_idx)
            return
        split_idx, best_candidate = np.unravel_index(purity.argmax(), purity.shape)
        left_mask = (
            x[:, candidates[best_candidate]] <= values[split_idx, best_candidate]
        )
        gains[candidates[best_candidate]] += purity.max() - counts @ counts / len(
            train_idx
        )
        for child_mask in (left_mask, ~left_mask):
            grow_tree(
                train_idx[child_mask[train_idx]], test_idx[child_mask[test_idx]], gains
            )

    gains = np.zeros((num_trees, x.shape[1]))
    for tree_gains in gains:
        grow_tree(
            rng.choice(np.flatnonzero(train_mask), train_mask.sum()),
            np.flatnonzero(~train_mask),
            tree_gains,
        )
    return classes[votes[~train_mask].argmax(axis=1)], (
        gains / gains.sum(axis=1, keepdims=True)
    ).mean(axis=0)
