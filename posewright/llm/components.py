"""Distributed connected components using iterative graph contraction over size-bounded partitions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize, materialize_and_measure

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> Lookup:
    """Map each ``node`` in the edge list ``links`` (``low``, ``high``) to a ``root`` that identifies its component.

    In each iteration, every task finds the components within its partition. If a node appears in several
    partitions, its local roots are connected, and those edges form the next graph. Each iteration is checkpointed.
    """
    ship_python(links.sparkSession)
    links, metrics = materialize_and_measure(links.distinct(), count="count(*)")
    root_lookups = []
    while metrics["count"] or not root_lookups:
        # Range partitioning co-locates a node's edges but still splits high-degree nodes across tasks.
        partitioned_df = links.repartitionByRange(
            1 + metrics["count"] // LINKS_PER_TASK, "low", "high"
        )
        star_edges_df = materialize(
            partitioned_df.mapInArrow(
                partial(_emit_star_edges, len(root_lookups)),
                "node long, local_root long",
            )
        )
        node_roots_df = star_edges_df.groupBy("node").agg(
            F.min_by("local_root", F.xxhash64("local_root")).alias("root")
        )
        root_lookups.append(Lookup.of(node_roots_df, ["node"]))
        root_edges_df = (
            root_lookups[-1].attach(star_edges_df).where("local_root != root")
        )
        links = root_edges_df.selectExpr(
            "least(local_root, root) AS low", "greatest(local_root, root) AS high"
        )
        links, metrics = materialize_and_measure(links.distinct(), count="count(*)")

    roots = root_lookups.pop()
    for prev_lookup in reversed(root_lookups):
        joined_df = roots.attach(
            prev_lookup.table.selectExpr("node AS member", "root AS node"), how="left"
        )
        roots = Lookup.of(
            joined_df.selectExpr("member AS node", "coalesce(root, node) AS root"),
            ["node"],
        )
    return roots


def find_local_components(
    low: np.ndarray, high: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's distinct nodes and their roots. A root is its component's first node in a seeded order."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([low, high]), return_inverse=True
    )
    order = np.argsort(nodes * (2 * np.random.default_rng(seed).integers(1 << 62) + 1))
    low, high = np.split(np.argsort(order)[endpoint_indices], 2)
    parents = np.arange(len(nodes))
    while len(low):
        np.minimum.at(parents, np.maximum(low, high), np.minimum(low, high))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        low, high = parents[low], parents[high]
        low, high = low[low != high], high[low != high]
    return nodes[order], nodes[order[parents]]


def _emit_star_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        nodes, roots = find_local_components(
            links["low"].to_numpy(), links["high"].to_numpy(), seed
        )
        yield pa.record_batch({"node": nodes, "local_root": roots})
