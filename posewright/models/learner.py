"""What the training and scoring jobs ask of a classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame

from posewright.models.ensemble import Ensemble, BaseEstimator


class TrainingSetStats(NamedTuple):
    """The numbers of labelled rows, of classes and of elements of ``x``, and each class's share of the rows."""

    rows: int
    classes: int
    width: int
    shares: Sequence[float] = ()

    def rows_of(self, label_id: int) -> int:
        """About how many of the rows a class has. Without ``shares``, all classes count as equally large."""
        return ceil(
            self.rows * self.shares[label_id]
            if self.shares
            else self.rows / self.classes
        )


class Learner(Protocol):
    name: str
    voter: type[BaseEstimator]
    # Whether features are standardised and multiplied by the square root of gamma, or only imputed.
    scaled: bool
    # A larger training set is sampled down to this, by seeded hash within each class. All rows are still scored.
    max_fit_rows: int
    seed: int

    def cohorts(self, sets: Mapping[str, TrainingSetStats]) -> list[list[str]]:
        """The sets in the groups that gain from sharing their jobs."""

    def fit(self, rows: DataFrame, sets: Mapping[str, TrainingSetStats]) -> Ensemble:
        """Fit each set to its ``rows``: ``set_id``, ``label_id``, ``x``, and a pseudo-random ``draw`` in [0, 1)."""

    def fit_small_set(
        self, set_id: str, x: np.ndarray, labels: np.ndarray
    ) -> list[BaseEstimator]:
        """Inside a task, fit one of very many small sets to its rows, which are in the order of their draws."""


def require_positive(learner: Learner, *settings: str) -> None:
    """Refuse a setting that cannot work when the learner is made, before any job has run."""
    for setting in settings:
        if not 0 < getattr(learner, setting) < float("inf"):
            raise ValueError(f"{setting} must be above 0 for {learner.name}.")
