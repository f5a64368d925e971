"""Decision trees stored as flat arrays: about 16 bytes per node, versus several hundred for MLlib's objects."""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from posewright.models.matrices import quantize
from posewright.runtime.shipping import ship_java


@dataclass(frozen=True)
class Trees:
    """The nodes of ``count`` trees in breadth-first order. Children are ordered by parent, left child first.

    A row goes right if its value for the node's feature exceeds the threshold. For a leaf, ``features`` holds the
    negated number of classes in it; ``labels`` and ``shares`` hold those classes and their probabilities in leaf
    order. ``importance`` is each feature's normalised impurity decrease, summed over the trees.
    """

    count: int
    classes: int
    features: np.ndarray
    thresholds: np.ndarray
    labels: np.ndarray
    shares: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls, count: int, classes: int, features, thresholds, labels, shares, importance
    ) -> Trees:
        """Build the trees, quantizing probabilities and importances so that their sums are order-independent."""
        nodes = features.astype(np.int32), thresholds.astype(float)
        leaves = labels.astype(np.int32), quantize(shares).astype(np.float32)
        return cls(count, classes, *nodes, *leaves, quantize(importance, 36))

    @classmethod
    def of_mllib(cls, spark: SparkSession, model, classes: int) -> Trees:
        """Extract the trees from an MLlib ``RandomForestClassificationModel``."""
        lister = ship_java(spark, __package__, "TreeLister").newInstance()
        nodes, leaves = (
            np.frombuffer(base64.b64decode(encoded), ">i4, >f8")
            for encoded in lister.list(model._java_obj).split(" ")
        )
        count = model.getNumTrees
        importance = (
            model.featureImportances.toArray() * (nodes["f0"][:count] >= 0).sum()
        )
        return cls.of(
            count,
            classes,
            nodes["f0"],
            nodes["f1"],
            leaves["f0"],
            leaves["f1"],
            importance,
        )

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities, summed over the trees."""
        rows, roots = self._starts(x)
        offsets = rows * x.shape[1]
        leaves = self._descend(
            roots,
            lambda paths, features, thresh: x.take(offsets.take(paths) + features)
            > thresh,
        )
        return self._tally(rows, leaves, len(x))

    def votes_after_swaps(self, x: np.ndarray, replacements: np.ndarray) -> np.ndarray:
        """Return the votes after replacing each feature in turn with its value from ``replacements``.

        A tree is traversed again only for features whose replacement changes the row's decision path.
        """
        (rows, roots), n_features, divergences = self._starts(x), x.shape[1], []

        def route_and_record(
            paths: np.ndarray, features: np.ndarray, thresh: np.ndarray
        ) -> np.ndarray:
            flat_idx = rows.take(paths) * n_features + features
            goes_right = x.take(flat_idx) > thresh
            divergences.append(
                (paths * n_features + features)[
                    goes_right != (replacements.take(flat_idx) > thresh)
                ]
            )
            return goes_right

        leaves = self._descend(roots, route_and_record)
        changed_paths, swapped = np.divmod(
            np.unique(np.concatenate(divergences)), n_features
        )
        offsets = rows[changed_paths] * n_features
        stacked = np.stack([x, replacements])

        def route_with_swap(
            paths: np.ndarray, features: np.ndarray, thresh: np.ndarray
        ) -> np.ndarray:
            return (
                stacked.take(
                    (features == swapped.take(paths)) * x.size
                    + offsets.take(paths)
                    + features
                )
                > thresh
            )

        new_votes = self._tally(
            offsets + swapped,
            self._descend(roots[changed_paths], route_with_swap),
            x.size,
        )
        old_votes = self._tally(offsets + swapped, leaves[changed_paths], x.size)
        return self._tally(rows, leaves, len(x))[:, None] + (
            new_votes - old_votes
        ).reshape(*x.shape, -1)

    def linked(self) -> bytes:
        """Serialize to pairs of longs for ``TreeWalker.java``: tree and class counts, nodes, then leaf probabilities.

        A node's first long packs its feature with the offset of its left child (or, for a leaf, of its first
        probability). The second holds its threshold.
        """
        offsets = 2 * (1 + self._links + (self.features < 0) * len(self.features))
        nodes = np.column_stack(
            [
                self.features.astype(np.int64) << 32 | offsets,
                self.thresholds.view(np.int64),
            ]
        )
        leaf_probs = np.column_stack(
            [self.labels, self.shares.astype(float).view(np.int64)]
        )
        return (
            np.vstack([[self.count, self.classes], nodes, leaf_probs])
            .astype(">i8")
            .tobytes()
        )

    @cached_property
    def _links(self) -> np.ndarray:
        """The left child index of each split node, and the start offset in ``labels`` of each leaf."""
        is_split = self.features >= 0
        sizes = np.maximum(-self.features, 0)
        return np.where(
            is_split,
            self.count + 2 * (np.cumsum(is_split) - 1),
            np.cumsum(sizes) - sizes,
        )

    def _starts(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and root node of each decision path, one per (row, tree) pair."""
        return np.tile(np.arange(len(x)), self.count), np.repeat(
            np.arange(self.count), len(x)
        )

    def _descend(
        self, nodes: np.ndarray, goes_right: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Return the leaf each path reaches. ``goes_right`` receives path indices, features and thresholds."""
        paths = np.arange(len(nodes))
        leaves = nodes.copy()
        while len(paths):
            leaves[paths], features = nodes, self.features.take(nodes)
            active = np.flatnonzero(features >= 0)
            paths = paths.take(active)
            nodes = nodes.take(active)
            nodes = self._links.take(nodes) + goes_right(
                paths, features.take(active), self.thresholds.take(nodes)
            )
        return leaves

    def _tally(
        self, rows: np.ndarray, leaves: np.ndarray, row_count: int
    ) -> np.ndarray:
        sizes = -self.features.take(leaves)
        entry_idx = np.repeat(
            self._links.take(leaves) + sizes - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        flat_idx = np.repeat(rows * self.classes, sizes) + self.labels.take(entry_idx)
        return np.bincount(
            flat_idx, self.shares.take(entry_idx), row_count * self.classes
        ).reshape(row_count, -1)


class CompiledForests:
    """Broadcasts each training set's sub-forests to the executor JVMs to classify rows without Python workers."""

    def __init__(self, spark: SparkSession, groves: Mapping[str, Sequence[Trees]]):
        self._walker = ship_java(spark, __package__, "TreeWalker").newInstance()
        for set_id, subforests in groves.items():
            for subforest in subforests:
                self._walker.add(set_id, subforest.linked())
        self._walker.send(spark._jsc)

    def winner(self) -> Column:
        """Return the class with the most ``votes`` for each row's ``x``, using the trees for its ``set_id``."""
        return Column(self._walker.winner(F.col("set_id")._jc, F.col("x")._jc))

    def release(self) -> None:
        self._walker.release()
