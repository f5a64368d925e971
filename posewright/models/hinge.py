"""Aggregate SVM hinge losses and gradients for many class pairs in a single pass over the training rows."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from posewright.models.kernel_map import make_distance_fn
from posewright.models.machines import (
    KERNEL_PRECISION_BITS,
    decision_values,
    kernel_values,
)
from posewright.models.matrices import as_matrix, quantize, group_indices_by_key
from posewright.runtime.shipping import ship_java, ship_python

ROWS_PER_BLOCK = 512
# The JVM allocates whole heap regions to a large array, up to twice the memory Spark accounts for, so a full cache of
# them exhausts the heap. Blocks stay below that size and are cached as an RDD, since a DataFrame would batch them.
BLOCK_BYTES = 240 << 10
# The loss is smoothed within this distance of the hinge point, so that it is differentiable everywhere.
HINGE_SMOOTHING = 0.1


class CandidateWeights(NamedTuple):
    """Weights to evaluate for some class pairs of one training set, laid out as in ``Machines``."""

    set_id: str
    pairs: np.ndarray
    weights: np.ndarray


class KernelRowCache:
    """Kernel values between training rows and their set's basis, cached in single-class row blocks.

    A block is evaluated only for pairs that include its class. Lost blocks are recomputed from the source rows.
    """

    def __init__(self, rows: DataFrame, bases: Mapping[str, np.ndarray], gamma: float):
        spark = self._spark = rows.sparkSession
        broadcast_bases = self._bases = spark.sparkContext.broadcast(bases)
        # Each class has a unique id: its set's offset plus its label id.
        offsets = self._offsets = {
            set_id: index << 24 for index, set_id in enumerate(bases)
        }

        def build_kernel_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for set_id, set_indices in group_indices_by_key(
                    batch["set_id"], len(batch)
                ):
                    basis = broadcast_bases.value[set_id]
                    distance_fn = make_distance_fn(basis)
                    max_rows = max(
                        1, min(ROWS_PER_BLOCK, BLOCK_BYTES // (2 * len(basis)))
                    )
                    for label, class_indices in group_indices_by_key(
                        batch["label_id"].take(set_indices), max_rows
                    ):
                        x = quantize(
                            as_matrix(batch["x"].take(set_indices[class_indices]))
                        )
                        block = (
                            kernel_values(distance_fn(x), gamma).astype("<u2").tobytes()
                        )
                        yield pa.record_batch(
                            {"owner": [offsets[set_id] + label], "slab": [block]}
                        )

        ship_python(spark)
        self._sums = ship_java(spark, __package__, "HingeSums").newInstance()
        sorted_df = rows.select("set_id", "label_id", "x").sortWithinPartitions(
            "set_id", "label_id"
        )
        blocks_rdd = sorted_df.mapInArrow(
            build_kernel_blocks, "owner long, slab binary"
        )._jdf.toJavaRDD()
        self._slabs = blocks_rdd.persist(
            spark._jvm.org.apache.spark.api.java.StorageLevels.MEMORY_AND_DISK
        )

    def hinge_sums(self, candidates: Sequence[CandidateWeights]) -> list[np.ndarray]:
        """Evaluate all candidates in one pass. Each result has one row per pair: the gradient, then the loss."""
        totals = (
            self.totals_by_pair(candidates).sort_by("pair")["sums"].combine_chunks()
        )
        ends = np.cumsum([len(candidate.pairs) for candidate in candidates])
        return [
            as_matrix(totals[end - len(candidate.pairs) : end])
            for candidate, end in zip(candidates, ends)
        ]

    def totals_by_pair(self, candidates: Sequence[CandidateWeights]) -> pa.Table:
        """Reduce partial sums on the executors, so the driver collects one row per pair regardless of task count."""
        matrices = (
            np.column_stack(
                [
                    pairs + float(self._offsets[set_id]),
                    np.full(len(pairs), weights.shape[1]),
                    weights,
                ]
            )
            for set_id, pairs, weights in candidates
        )
        payload = b"".join(matrix.astype(">f8").tobytes() for matrix in matrices)
        encoded = self._sums.sumByPair(
            self._spark._jsc,
            self._slabs,
            payload,
            2.0**KERNEL_PRECISION_BITS,
            HINGE_SMOOTHING,
        ).split(" ")
        pairs, sums = (
            np.frombuffer(base64.b64decode(part), dtype)
            for part, dtype in zip(encoded, (">i4", ">f8"))
        )
        widths = np.concatenate(
            [
                np.full(len(candidate.pairs), candidate.weights.shape[1] + 1)
                for candidate in candidates
            ]
        )
        list_offsets = np.append(0, np.cumsum(widths[pairs])).astype(np.int32)
        return pa.table(
            {
                "pair": pairs.astype(int),
                "sums": pa.ListArray.from_arrays(list_offsets, sums.astype(float)),
            }
        )

    def close(self) -> None:
        self._slabs.unpersist(False)
        self._bases.destroy()


def compute_hinge_sums(
    kernel: np.ndarray, labels: np.ndarray, candidate: CandidateWeights
) -> np.ndarray:
    """Compute a candidate's ``hinge_sums`` locally, from the kernel values of a set that fits in one task."""
    signs = (labels[:, None] == candidate.pairs[:, 0]) * 1.0 - (
        labels[:, None] == candidate.pairs[:, 1]
    )
    violations = (
        1 + HINGE_SMOOTHING - signs * decision_values(kernel, candidate.weights)
    )
    slopes = np.abs(signs) * quantize(
        np.clip(violations / (2 * HINGE_SMOOTHING), 0, 1), KERNEL_PRECISION_BITS
    )
    losses = quantize(
        slopes * (violations - HINGE_SMOOTHING * slopes), KERNEL_PRECISION_BITS
    )
    gradients = -signs * slopes
    return np.column_stack(
        [
            gradients.T @ kernel / 2**KERNEL_PRECISION_BITS,
            gradients.sum(axis=0),
            losses.sum(axis=0),
        ]
    )
