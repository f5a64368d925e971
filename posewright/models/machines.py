"""One-vs-one SVMs for a block of class pairs, stored as weights on the kernel values against a set of basis rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from posewright.models.kernel_map import gaussian_from_distances, squared_distances
from posewright.models.matrices import quantize

# Kernel values, weights and slopes are quantized to this many fractional bits. This makes their sums exact, so
# results do not depend on how the rows are partitioned.
KERNEL_PRECISION_BITS = 15


@dataclass(frozen=True)
class Machines:
    """Each row of ``pairs`` holds two label ids, lower first. The matching ``weights`` row ends with the intercept."""

    classes: int
    gamma: float
    basis: np.ndarray
    pairs: np.ndarray
    weights: np.ndarray

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Return the one-vs-one vote count for each row and class."""
        return self._tally(squared_distances(quantize(x), self.basis))

    def votes_after_swaps(self, x: np.ndarray, donors: np.ndarray) -> np.ndarray:
        """Return the votes after replacing each feature in turn with the donor row's value.

        A replacement changes only one term of each distance, so distances are updated rather than recomputed.
        """
        x = quantize(x)
        donors = quantize(donors)
        scaled_basis = np.ascontiguousarray(2 * self.basis.T)
        votes = []
        for row, donor, distances in zip(
            x[:, :, None], donors[:, :, None], squared_distances(x, self.basis)
        ):
            with np.errstate(over="ignore", invalid="ignore"):
                votes.append(
                    self._tally(
                        distances + (donor - row) * (donor + row - scaled_basis)
                    )
                )
        return np.array(votes)

    def margins(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the decision value for each row's label paired with each class, or 0 if the pair is absent."""
        decisions = decision_values(
            kernel_values(squared_distances(quantize(x), self.basis), self.gamma),
            self.weights,
        )
        margins = np.zeros((len(x), self.classes))
        for class_ids, other_class_ids in (self.pairs.T, self.pairs.T[::-1]):
            row_indices, pair_indices = np.nonzero(labels == class_ids)
            margins[row_indices, other_class_ids[pair_indices]] = decisions[
                row_indices, pair_indices
            ]
        return margins

    def _tally(self, distances: np.ndarray) -> np.ndarray:
        predictions = np.where(
            decision_values(kernel_values(distances, self.gamma), self.weights) > 0,
            *self.pairs.T,
        )
        flat_indices = predictions + np.arange(len(predictions))[:, None] * self.classes
        return np.bincount(
            flat_indices.ravel(), minlength=len(predictions) * self.classes
        ).reshape(len(predictions), -1)


def kernel_values(distances: np.ndarray, gamma: float) -> np.ndarray:
    """Convert squared ``distances`` in place to fixed-point kernel values, in units of 2 ** -KERNEL_PRECISION_BITS."""
    values = gaussian_from_distances(distances, gamma)
    values *= 2**KERNEL_PRECISION_BITS
    return np.rint(values, out=values)


def decision_values(kernel: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the decision value for each ``kernel`` row and class pair. Positive values favour the first class."""
    return kernel @ weights[:, :-1].T / 2**KERNEL_PRECISION_BITS + weights[:, -1]
