"""Limited-memory BFGS (Liu and Nocedal, 1989) for gradients aggregated by Spark.

A pass over the data is expensive and a step is cheap, so problems are batched, with one trial point each per pass.
"""

from __future__ import annotations

from collections import deque

import numpy as np

HISTORY_SIZE = 10
# A problem has converged once its next step's predicted relative decrease in the objective falls below this.
TOLERANCE = 1e-5
# Covers the float32 step history and about ten float64 arrays.
BYTES_PER_WEIGHT = 8 * HISTORY_SIZE + 80


class LbfgsOptimizer:
    """Minimises one convex objective per row. ``curvature`` is a rough estimate of the Hessian diagonal."""

    def __init__(self, curvature: np.ndarray, num_problems: int):
        self.best = self.trial = np.zeros((num_problems, len(curvature)))
        self.unsolved = np.ones(num_problems, bool)
        self._objectives, self._gradients = np.full(
            num_problems, np.inf
        ), np.zeros_like(self.best)
        self._curvature = curvature
        self._history = deque(maxlen=HISTORY_SIZE)
        self._scales = np.full(num_problems, 0.3)
        self._lengths = np.ones(num_problems)

    def advance(self, objectives: np.ndarray, gradients: np.ndarray) -> None:
        """Update ``trial`` from the ``unsolved`` problems' objectives and gradients there. Halve any rejected step."""
        merged = self._objectives.copy(), self._gradients.copy()
        merged[0][self.unsolved], merged[1][self.unsolved] = objectives, gradients
        objectives, gradients = merged

        step = self.trial - self.best
        grad_diff = gradients - self._gradients
        s_dot_y = np.vecdot(step, grad_diff)
        y_norm_sq = np.vecdot(grad_diff, grad_diff / self._curvature)
        has_positive_curvature = s_dot_y > 1e-12
        rho = np.divide(
            1, s_dot_y, out=np.zeros_like(s_dot_y), where=has_positive_curvature
        )
        self._history.append(
            [array.astype(np.float32) for array in (step, grad_diff, rho)]
        )
        np.divide(s_dot_y, y_norm_sq, out=self._scales, where=has_positive_curvature)

        improved = objectives < self._objectives
        self.best = np.where(improved[:, None], self.trial, self.best)
        self._gradients = np.where(improved[:, None], gradients, self._gradients)
        self._objectives = np.minimum(objectives, self._objectives)
        self._lengths = np.where(improved, 1, self._lengths / 2)
        direction = self._direction()
        self.unsolved &= (
            np.vecdot(direction, self._gradients) > TOLERANCE * self._objectives
        )
        self.trial = self.best - (self.unsolved * self._lengths)[:, None] * direction

    def _direction(self) -> np.ndarray:
        direction = self._gradients.astype(np.float32)
        alphas = []
        for step, grad_diff, rho in reversed(self._history):
            alphas.append(rho * np.vecdot(step, direction))
            direction -= alphas[-1][:, None] * grad_diff
        direction *= self._scales[:, None] / self._curvature
        for step, grad_diff, rho in self._history:
            direction += (alphas.pop() - rho * np.vecdot(grad_diff, direction))[
                :, None
            ] * step
        return direction
