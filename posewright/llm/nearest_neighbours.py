"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top level down, so each layer is a prefix of the nodes, node 0 is the entry point, and
a layer's links form a flat array with a fixed number of slots per node. Duplicate vectors share a node. Searches
and inserts are batched so that they can be vectorized with NumPy.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.llm.batches import RaggedArray, ragged_arange
from posewright.llm.vector_search import (
    Arrays,
    Hits,
    ShardedIndex,
    by_id_hash,
    pad_or_truncate,
)

_SHARD_FIELDS = "ids array<long>, id_offsets array<long>, vectors array<{}>, layer_sizes array<long>, links array<int>"
NODES_PER_INSERT_BATCH = 256
QUERIES_PER_STEP = 256
NODES_PER_EXPANSION = 4
# Small enough that the gathered vectors stay in the CPU cache until they are multiplied.
QUERIES_PER_GATHER = 16
NO_NODE = -1


def build_graph_index(
    vectors: DataFrame,
    degree: int = 16,
    build_beam: int = 64,
    shard_rows: int = 8192,
    seed: int = 42,
) -> ShardedIndex:
    """Index all valid vectors. Each node has ``degree`` links in the upper layers and twice that in the base layer."""
    fields = _SHARD_FIELDS.format(
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    index_shard = partial(index_graph, degree, build_beam, seed)
    return ShardedIndex.build(
        _drop_zero_vectors(vectors), shard_rows, by_id_hash, index_shard, fields
    )


def nearest_neighbours(
    index: ShardedIndex, queries: DataFrame, k: int, beam: int = 96
) -> DataFrame:
    """Return up to ``k`` nearest neighbours found per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    ``score`` is the inner product of the original vectors, summed sequentially in double precision. Ties go to the
    smaller ``vec_id``, and a query never matches its own id. A wider ``beam`` improves recall. On both sides, rows
    with a null id, a null or zero vector, or any non-finite component are excluded, rows are deduplicated by id, and
    shorter vectors are zero-padded. Other columns are ignored, regardless of name. The result is empty if either
    side is empty.
    """

    def search_shard(
        shard: Arrays, query_ids: np.ndarray, matrix: np.ndarray, previous_hits: Hits
    ) -> Hits:
        return search_graph(k, max(beam, k + 1), shard, query_ids, matrix)

    return index.search(_drop_zero_vectors(queries), k, search_shard, "double")


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.exists("embedding", lambda x: x != 0))


def index_graph(
    degree: int, beam: int, seed: int, ids: np.ndarray, matrix: np.ndarray
) -> Arrays:
    vectors, row_to_node = np.unique(matrix, axis=0, return_inverse=True)
    order = np.random.default_rng(seed).permutation(len(vectors))
    ids_by_node = RaggedArray.of_lengths(
        ids[np.argsort(row_to_node, kind="stable")], np.bincount(row_to_node)
    ).take(order)
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] > degree:
        layer_sizes.append(layer_sizes[-1] // degree)

    links = np.full((sum(layer_sizes) + layer_sizes[0]) * degree, NO_NODE, np.int32)
    graph = _HnswGraph(vectors[order], layer_sizes, links)
    num_inserted = 1
    while num_inserted < len(vectors):
        batch = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + NODES_PER_INSERT_BATCH, len(vectors)),
        )
        graph.insert(batch, beam)
        num_inserted += len(batch)
    # Replace each node's weakest link with an edge in a ring through all nodes, so pruning cannot disconnect a node.
    graph.layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
    graph.layers[0][:, :-1][
        graph.layers[0][:, :-1] == graph.layers[0][:, -1:]
    ] = NO_NODE
    return {
        "ids": ids_by_node.values,
        "id_offsets": ids_by_node.offsets,
        "vectors": vectors[order],
        "layer_sizes": np.array(layer_sizes),
        "links": links,
    }


def search_graph(
    k: int, beam: int, index: Arrays, query_ids: np.ndarray, queries: np.ndarray
) -> Hits:
    ids_by_node = RaggedArray(index["ids"], index["id_offsets"])
    vectors = index["vectors"].reshape(len(ids_by_node), -1).astype(float)
    queries = pad_or_truncate(queries, vectors.shape[1])
    graph = _HnswGraph(vectors, index["layer_sizes"].tolist(), index["links"])
    hits = []
    for start in range(0, len(queries), QUERIES_PER_STEP):
        # Rescore twice as many nodes as needed, since the graph ranks them in single precision.
        nodes = graph.search(
            _scale_to_float32(queries[start : start + QUERIES_PER_STEP], 1), beam
        )[:, : 2 * (k + 1)]
        rows = start + np.nonzero(nodes != NO_NODE)[0]
        nodes = nodes[nodes != NO_NODE]
        scores = np.cumsum(queries[rows] * vectors[nodes], axis=1)[:, -1]
        # A node's ids share a score and are sorted, so only the first k + 1 can reach the top k.
        counts = np.minimum(ids_by_node.lengths[nodes], k + 1)
        candidate_ids = ids_by_node.values[
            np.repeat(ids_by_node.offsets[nodes], counts) + ragged_arange(counts)
        ]
        rows = np.repeat(rows, counts)
        scores = np.repeat(scores, counts)
        order = np.lexsort((candidate_ids, -scores, rows))
        order = order[candidate_ids[order] != query_ids[rows[order]]]
        top_k = order[ragged_arange(np.bincount(rows[order])) < k]
        hits.append((rows[top_k], candidate_ids[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*hits)))


def _scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1], globally or per row, and cast to float32. Scaling keeps products from overflowing."""
    return (
        matrix / np.abs(matrix).max(axis, keepdims=True, initial=np.finfo(float).tiny)
    ).astype(np.float32)


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


def _encode_beam_keys(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack each slot's negated score, node and unexpanded flag into one integer, so a plain sort merges beams."""
    score_bits = _sortable_float_bits((-scores).view(np.int32))
    return score_bits.astype(np.int64) << 32 | ((nodes + 1) << 1 | (nodes != NO_NODE))


def _decode_nodes(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.int32) >> 1) - 1


def _decode_scores(keys: np.ndarray) -> np.ndarray:
    return -_sortable_float_bits((keys >> 32).astype(np.int32)).view(np.float32)


def _sortable_float_bits(bits: np.ndarray) -> np.ndarray:
    """Map float32 bit patterns to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


class _HnswGraph:
    """A view of one shard's flat links as a neighbour matrix per layer, with batched HNSW search and insertion."""

    def __init__(self, vectors: np.ndarray, layer_sizes: list[int], links: np.ndarray):
        self.vectors = _scale_to_float32(vectors)
        self.degree = len(links) // (sum(layer_sizes) + layer_sizes[0])
        ends = (np.cumsum(layer_sizes) + layer_sizes[0]) * self.degree
        self.layers = [
            layer.reshape(size, -1)
            for layer, size in zip(np.split(links, ends[:-1]), layer_sizes)
        ]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the candidate nodes for each query, nearest first."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            nodes, _ = self._walk(
                self.layers[level], queries, nodes[:, 0], 1 if level else beam
            )
        return nodes

    def insert(self, batch: np.ndarray, beam: int) -> None:
        """Insert a batch of nodes, linking them to existing neighbours found by search and to each other."""
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            nodes, scores = self._walk(
                layer, self.vectors[batch], entry_points, beam if len(new_nodes) else 1
            )
            entry_points = nodes[:, 0]
            if len(new_nodes):
                peers = np.where(new_nodes < new_nodes[:, None], new_nodes, NO_NODE)
                peer_scores = np.where(
                    peers != NO_NODE,
                    self.vectors[new_nodes] @ self.vectors[new_nodes].T,
                    -np.inf,
                )
                candidates = np.hstack([nodes[: len(new_nodes)], peers]), np.hstack(
                    [scores[: len(new_nodes)], peer_scores]
                )
                selected = self._diverse(*_select_top_k(*candidates, beam), self.degree)
                layer[new_nodes, : selected.shape[1]] = selected
                self._link_back(
                    layer,
                    new_nodes[np.nonzero(selected != NO_NODE)[0]],
                    selected[selected != NO_NODE],
                )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ):
        """Run a best-first search on one layer, expanding each query's best unexpanded nodes until none remain."""
        beams = np.full((len(queries), beam), NO_NODE, np.int32)
        beams[:, 0] = entry_points
        beams = _encode_beam_keys(beams, self._scores(queries, beams))
        rows = np.arange(len(queries))
        active_beams = beams.copy()
        # As a flat offset, NO_NODE points to the sentinel column at the end of the previous row.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows, entry_points] = visited[:, NO_NODE] = True
        while len(rows):
            beam_indices = np.arange(len(rows))
            unexpanded = (active_beams & 1).astype(bool)
            discovered = []
            for _ in range(min(NODES_PER_EXPANSION, beam)):
                best_slots = beam_indices, unexpanded.argmax(axis=1)
                unexpanded[best_slots] = False
                active_beams[best_slots] &= ~1
                neighbours = layer.take(_decode_nodes(active_beams[best_slots]), axis=0)
                flat_indices = visited.shape[1] * rows[:, None] + neighbours
                # NO_NODE has all bits set, so the OR masks out visited nodes without branching.
                discovered.append(
                    neighbours | -visited.take(flat_indices).view(np.int8)
                )
                visited.ravel()[flat_indices] = True
            # Sorting moves the empty slots to one end, where most can be trimmed.
            neighbours = np.sort(np.hstack(discovered))[:, ::-1]
            neighbours = np.ascontiguousarray(
                neighbours[:, : np.count_nonzero(neighbours.max(axis=0) != NO_NODE)]
            )
            active_beams = np.sort(
                np.hstack(
                    [
                        active_beams,
                        _encode_beam_keys(
                            neighbours, self._scores(queries[rows], neighbours)
                        ),
                    ]
                )
            )[:, :beam]
            is_active = (np.bitwise_or.reduce(active_beams, axis=1) & 1).astype(bool)
            beams[rows[~is_active]] = active_beams[~is_active]
            rows = rows[is_active]
            active_beams = active_beams[is_active]
        return _decode_nodes(beams), _decode_scores(beams)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's inner products with its row of ``nodes``. Empty slots must come last in each row."""
        is_empty = nodes == NO_NODE
        counts = nodes.shape[1] - np.count_nonzero(is_empty, axis=1)
        # Batch rows of similar length together to limit the work wasted on padding.
        order = np.argsort(-counts)
        columns, nodes, products = (
            queries[order, :, None],
            nodes[order],
            np.zeros((*nodes.shape, 1), np.float32),
        )
        for start in range(0, len(nodes), QUERIES_PER_GATHER):
            rows = slice(start, start + QUERIES_PER_GATHER)
            filled = slice(counts[order[start]])
            np.matmul(
                self.vectors.take(nodes[rows, filled], axis=0),
                columns[rows],
                out=products[rows, filled],
            )
        return np.where(is_empty, -np.inf, products[np.argsort(order), :, 0])

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Select ``count`` neighbours from each row of sorted candidates using the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node being linked.
        Pruned candidates fill any remaining slots.
        """
        dominates = np.empty((nodes.shape[1], *nodes.shape), bool)
        for start in range(0, len(nodes), QUERIES_PER_GATHER):
            rows = slice(start, start + QUERIES_PER_GATHER)
            vectors = self.vectors.take(nodes[rows], axis=0)
            np.greater(
                vectors @ vectors.mT.copy(),
                scores[rows, None, :],
                out=dominates[:, rows].swapaxes(0, 1),
            )
        dominates &= ~np.tri(nodes.shape[1], dtype=bool)[:, None, :]
        pruned = nodes == NO_NODE
        for slot, dominated in enumerate(dominates):
            dominated[pruned[:, slot]] = False
            pruned |= dominated
        return np.take_along_axis(
            nodes, np.argsort(pruned, kind="stable")[:, :count], 1
        )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse links from ``targets`` to ``sources``, pruning neighbour lists that exceed the maximum degree."""
        max_degree = layer.shape[1]
        unique_targets, counts = np.unique(targets, return_counts=True)
        nodes = np.hstack(
            [
                layer[unique_targets],
                np.full((len(unique_targets), counts.max()), NO_NODE, np.int32),
            ]
        )
        degrees = (nodes != NO_NODE).sum(axis=1)
        rows = np.repeat(np.arange(len(unique_targets)), counts)
        nodes[rows, degrees[rows] + ragged_arange(counts)] = sources[
            np.argsort(targets, kind="stable")
        ]
        layer[unique_targets] = nodes[:, :max_degree]
        overflow_rows = np.flatnonzero(degrees + counts > max_degree)
        overflow_rows = overflow_rows[
            np.argsort((degrees + counts)[overflow_rows], kind="stable")
        ]
        for start in range(0, len(overflow_rows), NODES_PER_INSERT_BATCH):
            rows = overflow_rows[start : start + NODES_PER_INSERT_BATCH]
            candidates = nodes[rows, : (degrees + counts)[rows].max()]
            ranked = _select_top_k(
                candidates,
                self._scores(self.vectors[unique_targets[rows]], candidates),
                2 * max_degree,
            )
            layer[unique_targets[rows]] = self._diverse(*ranked, max_degree)
