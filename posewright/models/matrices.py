"""Conversions between the Arrow batches that tasks receive and the NumPy matrices that models use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to matrix rows. Empty lists become a single constant feature."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return (
        values.reshape(len(vectors), -1) if len(values) else np.zeros((len(vectors), 1))
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_indices_by_key(
    keys: pa.Array, chunk_size: int
) -> Iterator[tuple[object, np.ndarray]]:
    """Yield each distinct key with its row indices, in chunks of at most ``chunk_size``."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))
    for key, indices in zip(encoded.dictionary.to_pylist(), groups):
        yield from (
            (key, indices[start : start + chunk_size])
            for start in range(0, len(indices), chunk_size)
        )


def quantize(values: np.ndarray, bits: int = 18) -> np.ndarray:
    """Round to multiples of ``2 ** -bits``, so that products and sums are exact.

    Identical rows then give identical results, regardless of the summation order in a matrix product or in Spark.
    """
    with np.errstate(over="ignore"):
        return np.rint(values * 2**bits) / 2**bits
