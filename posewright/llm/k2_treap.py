"""K2-treap (Brisaboa, de Bernardo, Konow and Navarro, 2014) with top-k column search.

A sparse weight matrix is recursively split into quadrants. Each node stores its maximum-weight point and passes
the remaining points to its children. Nodes are numbered in level order, so no pointers are stored: four bits mark
the non-empty quadrants, weights are delta-encoded against the parent, and coordinates are relative to the node.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class K2Treap:
    """Compact representation of a sparse weight matrix.

    ``heights`` holds the tree heights for the full square grid and for the columns in use. ``row_peaks`` holds the
    maximum weight of each row.
    """

    heights: np.ndarray
    quadrants: np.ndarray
    drops: np.ndarray
    row_offsets: np.ndarray
    column_offsets: np.ndarray
    row_peaks: np.ndarray

    @classmethod
    def of_points(
        cls, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> K2Treap:
        """Build a treap from one or more points with distinct coordinates and weights from 0 to 2**31 - 1."""
        column_height = int(columns.max()).bit_length()
        height = max(column_height, int(rows.max()).bit_length())
        row_maxima = np.zeros(rows.max() + 1, np.int32)
        np.maximum.at(row_maxima, rows, weights.astype(np.int32))

        # Z-order keeps each node's points contiguous. Pack each weight with its point index to recover the argmax.
        z_codes = _spread_bits(rows) << 1 | _spread_bits(columns)
        order = np.argsort(z_codes)
        z_codes = z_codes[order]
        packed = weights[order].astype(np.int64) << 32 | order
        levels, parents, parent_maxima = [], None, None
        for level in range(height, -1, -1):
            node_codes = z_codes >> 2 * level
            node_starts = np.flatnonzero(
                np.concatenate([[True], node_codes[1:] != node_codes[:-1]])
            )
            nodes = node_codes[node_starts]
            packed_maxima = np.maximum.reduceat(packed, node_starts)
            maxima, points, mask = (
                packed_maxima >> 32,
                packed_maxima & 0xFFFFFFFF,
                (1 << level) - 1,
            )
            if parents is None:
                occupied, deltas = np.zeros(0, bool), np.zeros(1, int)
            else:
                parent_indices = np.searchsorted(parents, nodes >> 2)
                occupied = np.zeros(4 * len(parents), bool)
                occupied[4 * parent_indices + (nodes & 3)] = True
                deltas = parent_maxima[parent_indices] - maxima
            node_arrays = (
                array.astype(np.int32)
                for array in (deltas, rows[points] & mask, columns[points] & mask)
            )
            levels.append((occupied, *node_arrays))
            remaining = packed != np.repeat(
                packed_maxima, np.diff(node_starts, append=len(packed))
            )
            z_codes = z_codes[remaining]
            packed = packed[remaining]
            parents = nodes
            parent_maxima = maxima
            if not len(z_codes):
                break
        occupied, *node_arrays = map(np.concatenate, zip(*levels))
        return cls(
            np.array([height, column_height]),
            np.packbits(occupied),
            *node_arrays,
            row_maxima,
        )

    def to_bytes(self) -> bytes:
        """Serialize as zstd-compressed byte planes, which compress well because most values are small."""
        buffer = io.BytesIO()
        for array in (getattr(self, field.name) for field in fields(self)):
            np.save(
                buffer,
                np.ascontiguousarray(
                    array.view(np.uint8).reshape(-1, array.itemsize).T
                ),
            )
        return buffer.tell().to_bytes(8) + pa.compress(
            buffer.getbuffer(), "zstd", asbytes=True
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> K2Treap:
        buffer = io.BytesIO(
            pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)
        )
        arrays = (np.load(buffer) for _ in fields(cls))
        return cls(
            *(
                np.ascontiguousarray(array.T).view(f"i{len(array)}").ravel()
                for array in arrays
            )
        )

    @cached_property
    def children(self) -> np.ndarray:
        """Lookup table from ``4 * node + quadrant`` to the child index (that bit's rank), or 0 if it is empty."""
        occupied = np.unpackbits(
            np.append(self.quadrants.view(np.uint8), np.uint8(0)),
            count=4 * len(self.drops),
        )
        return np.cumsum(occupied, dtype=np.int32) * occupied


class TopKColumnSearch:
    """Branch-and-bound search for the top-k columns of a batch of items.

    A column's score is the sum of ``factors`` times its weights in ``rows``. Each item tracks disjoint column
    *ranges*. A range has one *path* per row of the item, pointing to the node where row and range intersect, unless
    that node is empty. A range's upper bound is the most its nodes could still contribute, plus the highest partial
    score among its columns from points in ancestor nodes. Each iteration splits the ranges whose bounds are at
    least the item's average and prunes those that can no longer reach its top k.
    """

    def __init__(
        self,
        treap: K2Treap,
        items: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
        top_scores: np.ndarray,
    ):
        """``top_scores`` holds each item's k best scores so far. A column must at least tie the lowest to qualify."""
        self._treap = treap
        self._items = items
        self._rows = rows
        self._factors = factors
        self._rivals = top_scores
        self._row_peaks = treap.row_peaks[rows]
        self._height, self._column_height = treap.heights.tolist()
        # (item, column) pairs share one flat index, and a range is identified by the index of its first column.
        self._sums = np.zeros(len(top_scores) << self._column_height, np.int64)
        self._bounds, self._levels = np.zeros_like(self._sums), np.full(
            len(self._sums), self._height, np.int32
        )
        self.cells_visited = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return item, column and score arrays for each item's top-k columns with positive scores, including ties."""
        ranges, paths = self._descend_to_columns()
        thresholds = np.maximum(self._rivals.min(axis=1), 1)
        leaves = []
        while True:
            is_leaf = self._levels[ranges] == 0
            leaves.append(ranges[is_leaf])
            if is_leaf.any():
                self._raise(thresholds, np.unique(leaves[-1] >> self._column_height))
            ranges = ranges[
                ~is_leaf
                & (self._bounds[ranges] >= thresholds[ranges >> self._column_height])
            ]
            if not len(ranges):
                break
            items = ranges >> self._column_height
            bounds = self._bounds[ranges].astype(float)
            should_split = bounds * np.bincount(items)[items] >= np.bincount(
                items, bounds
            )[items] * (1 - 1e-9)
            actions = np.zeros(len(self._sums), np.int8)
            actions[ranges] = 1 + should_split
            actions = actions.take(paths[0])
            subranges, child_paths = self._halve(
                ranges[should_split], paths.take(np.flatnonzero(actions == 2), axis=1)
            )
            ranges = np.concatenate([ranges[~should_split], subranges])
            paths = np.concatenate(
                [paths.take(np.flatnonzero(actions == 1), axis=1), *child_paths], axis=1
            )

        hits = np.concatenate(leaves)
        hits = hits[self._sums[hits] >= thresholds[hits >> self._column_height]]
        return *np.divmod(hits, 1 << self._column_height), self._sums[hits]

    def _descend_to_columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Initialize one range per item, branching only by row while nodes are wider than the columns in use."""
        ranges = np.arange(len(self._rivals)) << self._column_height
        terms = np.arange(len(self._rows))
        root_paths = (
            self._items << self._column_height,
            terms,
            0,
            self._treap.row_peaks.max(),
        )
        paths = self._visit(np.array(np.broadcast_arrays(*root_paths)), self._height)
        for level in range(self._height - 1, self._column_height - 1, -1):
            self._levels[ranges] = level
            paths, _ = self._children(paths)
        self._bound(ranges, [paths])
        return ranges, paths

    def _halve(
        self, ranges: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        levels = self._levels[ranges] - 1
        subranges = np.concatenate([ranges, ranges + (1 << levels)])
        self._levels[subranges] = np.tile(levels, 2)
        subranges = np.sort(subranges)
        child_paths = self._children(paths)
        self._bound(subranges, child_paths)
        return subranges, child_paths

    def _children(self, paths: np.ndarray) -> list[np.ndarray]:
        """Return the paths into the left and right subranges. A path is (range, index into rows, node, weight)."""
        levels = self._levels.take(paths[0])
        paths_by_side = []
        left_quadrants = 4 * paths[2] + 2 * (self._rows.take(paths[1]) >> levels & 1)
        for side in (0, 1):
            nodes = self._treap.children.take(left_quadrants + side)
            occupied = np.flatnonzero(nodes != 0)
            child_paths = paths.take(occupied, axis=1)
            child_levels = levels.take(occupied)
            child_paths[0] += side << child_levels
            child_paths[2] = nodes.take(occupied)
            child_paths[3] -= self._treap.drops.take(child_paths[2])
            paths_by_side.append(self._visit(child_paths, child_levels))
        return paths_by_side

    def _visit(self, paths: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
        """Add each node's point to its column's score if the point lies in the path's row."""
        in_row = (
            self._treap.row_offsets.take(paths[2])
            == self._rows.take(paths[1]) & (1 << levels) - 1
        )
        ranges, terms, nodes, weights = paths.take(np.flatnonzero(in_row), axis=1)
        np.add.at(
            self._sums,
            ranges + self._treap.column_offsets.take(nodes),
            self._factors.take(terms) * weights,
        )
        self.cells_visited += paths.shape[1]
        return paths

    def _bound(self, ranges: np.ndarray, paths: list[np.ndarray]) -> None:
        edges = np.column_stack([ranges, ranges + (1 << self._levels[ranges])]).ravel()
        self._bounds[ranges] = np.maximum.reduceat(self._sums[: edges[-1]], edges[:-1])[
            ::2
        ]
        for path_ranges, terms, _, weights in paths:
            max_weights = np.minimum(weights, self._row_peaks.take(terms))
            np.add.at(
                self._bounds, path_ranges, self._factors.take(terms) * max_weights
            )

    def _raise(self, thresholds: np.ndarray, items: np.ndarray) -> None:
        """Raise the pruning thresholds of ``items`` in place to their k-th highest known score.

        Partial scores only increase, so this is a valid lower bound even before a column is fully scored.
        """
        scores = np.hstack(
            [self._sums.reshape(len(thresholds), -1)[items], self._rivals[items]]
        )
        kth = -self._rivals.shape[1]
        thresholds[items] = np.maximum(np.partition(scores, kth, axis=1)[:, kth], 1)


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero bit before each bit of 32-bit integers, for Z-order (Morton) encoding."""
    spread = values.astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        spread = (spread | spread << shift) & (2**64 - 1) // (2**shift + 1)
    return spread
