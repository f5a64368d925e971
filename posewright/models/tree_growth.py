"""Train a sub-forest within one ``grouped_forest`` task, using level-wise histogram splits as in MLlib."""

from __future__ import annotations

from itertools import pairwise
from math import isqrt

import numpy as np

from posewright.models.trees import Trees

# Target number of histogram cells per batch of nodes.
HISTOGRAM_CELLS = 1 << 18
# Number of precomputed random feature subsets. Each node draws one as its split candidates.
CANDIDATE_CHOICES = 1024


def grow_trees(
    x: np.ndarray,
    labels: np.ndarray,
    count: int,
    n_bins: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Trees:
    """Train ``count`` Gini trees on bootstrap samples. ``labels`` must cover every integer from 0 to its maximum."""
    n_classes = labels.max() + 1
    n_features = x.shape[1]
    edges = np.array([_bin_thresholds(values, n_bins - 1) for values in x.T])
    binned = np.column_stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, x.T)
        ]
    )
    subsets = rng.permuted(
        np.tile(np.arange(n_features), (CANDIDATE_CHOICES, 1)), axis=1
    )[:, : isqrt(n_features)]
    # Encode each (bin, class) pair as a flat histogram index.
    binned = (binned * n_classes + labels[:, None]).astype(np.int32)

    bootstrap_counts = rng.multinomial(len(x), np.full(len(x), 1 / len(x)), count)
    (nodes, rows), tree_ids = np.nonzero(bootstrap_counts), np.arange(count)
    weights, gains, levels = (
        bootstrap_counts[nodes, rows].astype(float),
        np.zeros((count, n_features)),
        [],
    )
    while len(tree_ids):
        totals = np.bincount(
            nodes * n_classes + labels[rows], weights, len(tree_ids) * n_classes
        ).reshape(-1, n_classes)
        classes_per_node = np.count_nonzero(totals, axis=1)
        active = (classes_per_node > 1) & (len(levels) < max_depth)
        features = -classes_per_node
        split_bins = np.zeros(len(tree_ids), int)
        gain = np.zeros(len(tree_ids))
        if active.any():
            row_mask = active[nodes]
            candidates = rng.choice(subsets, active.sum())
            samples = (
                (np.cumsum(active) - 1)[nodes[row_mask]],
                rows[row_mask],
                weights[row_mask],
            )
            best, split_bins[active], gain[active] = _find_best_splits(
                binned, (n_bins, n_classes), candidates, *samples, rng
            )
            features[active] = np.where(best >= 0, best, features[active])

        is_split = features >= 0
        np.add.at(gains, (tree_ids[is_split], features[is_split]), gain[is_split])
        probs = totals[~is_split] / totals[~is_split].sum(axis=1, keepdims=True)
        levels.append(
            (
                features,
                edges[np.maximum(features, 0), split_bins],
                np.nonzero(probs)[1],
                probs[probs > 0],
            )
        )

        nodes, rows, weights = (
            column[is_split[nodes]] for column in (nodes, rows, weights)
        )
        nodes = 2 * (np.cumsum(is_split) - 1)[nodes] + (
            binned[rows, features[nodes]] // n_classes > split_bins[nodes]
        )
        order = np.argsort(nodes, kind="stable")
        nodes, rows, weights, tree_ids = (
            nodes[order],
            rows[order],
            weights[order],
            np.repeat(tree_ids[is_split], 2),
        )
    importance = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(
        axis=0
    )
    return Trees.of(count, n_classes, *map(np.concatenate, zip(*levels)), importance)


def _bin_thresholds(values: np.ndarray, n_edges: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, limited to ``n_edges`` quantiles or padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(lower_idx) > n_edges:
        quantiles = np.searchsorted(
            np.cumsum(counts), len(values) * np.arange(1, n_edges + 1) / (n_edges + 1)
        )
        lower_idx = np.minimum(quantiles, lower_idx[-1])
    return np.append(
        distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2,
        np.full(n_edges - len(lower_idx), np.inf),
    )


def _find_best_splits(
    binned: np.ndarray,
    hist_shape: tuple[int, int],
    candidates: np.ndarray,
    nodes: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Return each node's best candidate feature (-1 if there is no valid split), last left-side bin and gain.

    ``nodes``, ``rows`` and ``weights`` are parallel arrays of samples and must be sorted by node.
    """
    max_features, results = candidates.shape[1], []
    batch_size = max(1, HISTOGRAM_CELLS // (max_features * np.prod(hist_shape)))
    for start, end in pairwise(
        [*range(0, len(candidates), batch_size), len(candidates)]
    ):
        batch = slice(*np.searchsorted(nodes, [start, end]))
        n_hists = (end - start) * max_features
        cell_idx = binned.take(
            rows[batch, None] * binned.shape[1] + candidates[nodes[batch]]
        ) * np.int64(n_hists)
        cell_idx += (nodes[batch, None] - start) * max_features + np.arange(
            max_features
        )
        left = np.bincount(
            cell_idx.ravel(),
            np.repeat(weights[batch], max_features),
            np.prod(hist_shape) * n_hists,
        )
        left = left.reshape(*hist_shape, n_hists)
        for prev_bin, curr_bin in pairwise(left):
            curr_bin += prev_bin

        # A child's weighted Gini impurity equals its total weight minus this purity term.
        right = left[-1] - left[:-1]
        n_left = left.sum(axis=1)
        with np.errstate(invalid="ignore"):
            purity = np.einsum("bct,bct->bt", left, left) / n_left
            gains = (
                purity[:-1]
                + np.einsum("bct,bct->bt", right, right) / (n_left[-1] - n_left[:-1])
                - purity[-1]
            )
        gains = np.fmax(gains, -1)
        best = gains.max(axis=0).reshape(-1, max_features).argmax(axis=1)
        hist_idx = np.arange(0, n_hists, max_features) + best
        bin_idx = gains[:, hist_idx].argmax(axis=0)
        gain = gains[bin_idx, hist_idx]
        # Break ties at random: the thresholds of any empty bins that follow produce the same split.
        bin_idx += rng.integers(
            (n_left[:-1, hist_idx] == n_left[bin_idx, hist_idx]).sum(axis=0)
        )
        results.append(
            (
                np.where(gain > -1, candidates[np.arange(start, end), best], -1),
                bin_idx,
                np.maximum(gain, 0),
            )
        )
    return list(map(np.concatenate, zip(*results)))
