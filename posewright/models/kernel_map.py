"""Nystroem feature map (Williams and Seeger, 2001), whose dot products approximate the SVM kernel.

The kernel values between a row and a fixed set of basis rows are multiplied by a whitening matrix. Any linear
model trained on the result behaves like a kernel machine.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.models.matrices import to_list_array, as_matrix, quantize
from posewright.operators.scaling import Scaler
from posewright.operators.splits import SEED
from posewright.runtime.blas import single_threaded_blas
from posewright.runtime.shipping import ship_python

BASIS_ROWS = 512
# Components with smaller eigenvalues add noise without improving accuracy.
MIN_EIGENVALUE = 1e-4


def kernel_features(
    samples: DataFrame, id_column: str, basis_rows: int = BASIS_ROWS, seed: int = SEED
) -> DataFrame:
    """Replace ``features`` with ``mapped``, an array of at most ``basis_rows`` Nystroem features. Labels are ignored.

    The samples with the lowest hashes form the basis; no other samples are collected to the driver.
    """
    ship_python(samples.sparkSession)
    scaler = Scaler.fit(samples)
    basis_df = (
        samples.orderBy(F.xxhash64(F.lit(seed), id_column), id_column)
        .limit(basis_rows)
        .select("features")
    )
    basis = np.unique(
        quantize(as_matrix(scaler.for_kernel(basis_df).toArrow()["features"])), axis=0
    )
    broadcast_params = samples.sparkSession.sparkContext.broadcast(
        (basis, quantize(whitening(basis)[0]))
    )

    def project(vectors: pa.Array) -> pa.Array:
        basis, whitening_matrix = broadcast_params.value
        return to_list_array(
            quantize(gaussian_kernel(quantize(as_matrix(vectors)), basis))
            @ whitening_matrix
        )

    mapped = F.arrow_udf(project, "array<double>")("features")
    return scaler.for_kernel(samples).withColumn("mapped", mapped).drop("features")


@single_threaded_blas()
def whitening(basis: np.ndarray, gamma: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix that maps kernel values to features, and each feature's mean square over the basis."""
    eigenvalues, eigenvectors = np.linalg.eigh(gaussian_kernel(basis, basis, gamma))
    mask = eigenvalues > MIN_EIGENVALUE
    return eigenvectors[:, mask] / np.sqrt(eigenvalues[mask]), eigenvalues[mask] / max(
        len(basis), 1
    )


def gaussian_kernel(
    rows: np.ndarray, basis: np.ndarray, gamma: float = 1.0
) -> np.ndarray:
    """Compute exp(-gamma * squared distance) between each row and each basis row."""
    return gaussian_from_distances(squared_distances(rows, basis), gamma)


def squared_distances(rows: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return make_distance_fn(basis)(rows)


def make_distance_fn(basis: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a ``squared_distances`` function with the basis terms precomputed, for reuse across small batches."""
    with np.errstate(over="ignore", invalid="ignore"):
        scaled_basis = -2 * basis.T
        squared_norms = np.square(basis).sum(axis=1)

    def compute_distances(rows: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore", invalid="ignore"):
            distances = rows @ scaled_basis
            distances += np.square(rows).sum(axis=1)[:, None]
            distances += squared_norms
        return distances

    return compute_distances


def gaussian_from_distances(distances: np.ndarray, gamma: float) -> np.ndarray:
    """Compute exp(-gamma * ``distances``) in place. Overflowed distances give effectively 0."""
    np.maximum(np.fmin(distances, 700 / gamma, out=distances), 0, out=distances)
    distances *= -gamma
    return np.exp(distances, out=distances)
