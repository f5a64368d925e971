"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vector components are treated as term weights. Each shard covers an id range and is split into blocks, each with a
forward index and per-term minimum and maximum weights. Multiplying these by the query weights gives an upper bound
on a block's scores. Blocks are scored in descending bound order until the bound drops below the task's current
k-th best score. Pruning is effective on sparse or clustered vectors; on dense random ones nearly all blocks are
scored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from posewright.llm.batches import ragged_arange
from posewright.llm.vector_search import (
    Arrays,
    Hits,
    ShardedIndex,
    by_id_range,
    pad_or_truncate,
)

_SHARD_FIELDS = (
    "scale array<double>, ids array<long>, block_starts array<long>, "
    "weights array<double>, maxima array<double>, minima array<double>"
)
# Integer inner products below this limit are exact in double precision.
_MAX_EXACT_DOUBLE_INT = 2**53
_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max
QUERIES_PER_STEP = 4096


def build_block_index(
    vectors: DataFrame,
    scale: float = 256,
    block_rows: int = 64,
    shard_rows: int = 16_384,
) -> ShardedIndex:
    """Build a block-max index over ``vectors``, quantizing each component ``x`` to ``floor(scale * x)``."""
    return ShardedIndex.build(
        vectors,
        shard_rows,
        by_id_range,
        partial(index_blocks, scale, block_rows),
        _SHARD_FIELDS,
    )


def exact_top_k(index: ShardedIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``, and a query never matches its own id. On both sides, rows with a null
    id, a null vector or a null or non-finite component are dropped, ids are deduplicated, and shorter vectors are
    zero-padded. Scores are clamped to the range of a long. Other columns are ignored regardless of their names.
    The result is empty if either input is empty.
    """
    return index.search(queries, k, partial(_search_shard, k), "long")


def index_blocks(
    scale: float, block_rows: int, ids: np.ndarray, matrix: np.ndarray
) -> Arrays:
    weights = _quantize(matrix, scale)
    starts = np.arange(0, len(ids), block_rows)
    return {
        "scale": np.array([scale], float),
        "ids": ids,
        "block_starts": np.append(starts, len(ids)),
        "weights": weights,
        "maxima": np.maximum.reduceat(weights, starts),
        "minima": np.minimum.reduceat(weights, starts),
    }


class BlockSearch:
    """Top-k search of one shard for a batch of queries. ``scored`` counts the (query, block) pairs evaluated."""

    def __init__(
        self,
        index: Arrays,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        threshold: np.ndarray | int = _NO_SCORE,
    ):
        self._to_beat = np.reshape(threshold, (-1, 1))
        self._ids = index["ids"]
        self._starts = index["block_starts"]
        self._query_ids = query_ids
        self._weights = index["weights"].reshape(len(self._ids), -1)
        self._queries = pad_or_truncate(queries, self._weights.shape[1])
        # Split query weights by sign: the upper bound for a negative weight comes from the block minimum.
        terms = np.hstack([np.maximum(self._queries, 0), np.minimum(self._queries, 0)])
        extrema = np.hstack(
            [
                index[name].reshape(len(self._starts) - 1, -1)
                for name in ("maxima", "minima")
            ]
        )
        self._bounds = _exact_inner_products(terms, extrema)
        self._scores = np.full((len(queries), k), self._to_beat)
        self._found = np.zeros((len(queries), k), np.int64)
        self.scored = 0

    def run(self) -> Hits:
        """Score blocks in rounds of doubling size, batching queries on the same block into one matrix product."""
        block_order = np.argsort(-self._bounds, axis=1, kind="stable")
        active = np.arange(len(block_order))
        num_visited = 0
        while len(active) and num_visited < block_order.shape[1]:
            next_blocks = block_order[active, num_visited : 2 * num_visited + 1]
            by_block = np.argsort(next_blocks, axis=None)
            blocks, group_starts = np.unique(
                next_blocks.ravel()[by_block], return_index=True
            )
            for block, rows in zip(
                blocks,
                np.split(active[by_block // next_blocks.shape[1]], group_starts[1:]),
            ):
                self._score(
                    block, rows[self._bounds[rows, block] >= self._scores[rows, -1]]
                )
            num_visited += next_blocks.shape[1]
            active = active[
                self._bounds[active, next_blocks[:, -1]] >= self._scores[active, -1]
            ]
        rows, ranks = np.nonzero(self._scores > self._to_beat)
        return rows, self._found[rows, ranks], self._scores[rows, ranks]

    def _score(self, block: int, rows: np.ndarray) -> None:
        self.scored += len(rows)
        block_slice = slice(*self._starts[block : block + 2])
        scores = _exact_inner_products(self._queries[rows], self._weights[block_slice])
        scores[self._query_ids[rows, None] == self._ids[block_slice]] = _NO_SCORE
        has_candidate = scores.max(axis=1) >= self._scores[rows, -1]
        rows = rows[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack(
            [self._found[rows], np.broadcast_to(self._ids[block_slice], scores.shape)]
        )
        scores = np.hstack([self._scores[rows], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self._scores.shape[1]]
        self._scores[rows], self._found[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def _search_shard(
    k: int, index: Arrays, query_ids: np.ndarray, queries: np.ndarray, earlier: Hits
) -> Hits:
    hits = []
    queries = _quantize(queries, index["scale"][0])
    # Set the threshold one below the k-th score, since an equal score can still win the tie-break on id.
    thresholds = np.full(len(queries), _NO_SCORE)
    is_kth = ragged_arange(np.bincount(earlier[0])) == k - 1
    thresholds[earlier[0][is_kth]] = earlier[2][is_kth] - 1
    for start in range(0, len(queries), QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)
        rows, vec_ids, scores = BlockSearch(
            index, query_ids[batch], queries[batch], k, thresholds[batch]
        ).run()
        hits.append((start + rows, vec_ids, scores))
    return tuple(map(np.concatenate, zip(*hits)))


def _quantize(matrix: np.ndarray, scale: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(scale * matrix))


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products between the rows of two integer-valued matrices."""
    if (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max()) * left.shape[1]
        < _MAX_EXACT_DOUBLE_INT
    ):
        return (left @ right.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(left) @ to_python_int(right).T, _NO_SCORE + 1, _TOP_SCORE
    ).astype(np.int64)
