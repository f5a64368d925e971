"""Soft-margin SVM with a Gaussian kernel and one-vs-one voting.

The kernel is approximated by a fixed-size feature map, which makes each pairwise SVM a linear model. In each
iteration, Spark sums the hinge-loss gradients of many pairs in one pass over the training rows, followed by a
quasi-Newton step.

Class pairs are split into *blocks*, each spanning two class ranges. Blocks from any training sets are packed into
memory-bounded *batches* (see ``KernelSvm.waves``). The blocks in a batch share each pass, which reads only the rows
of their classes. The class count therefore determines the number of batches, but never the basis size or whether
training is feasible.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import comb
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.models.descent import BYTES_PER_WEIGHT, LbfgsOptimizer
from posewright.models.ensemble import EnsembleBuilder, Ensemble
from posewright.models.hinge import (
    ROWS_PER_BLOCK,
    KernelRowCache,
    CandidateWeights,
    compute_hinge_sums,
)
from posewright.models.kernel_map import squared_distances, whitening
from posewright.models.learner import TrainingSetStats, require_positive
from posewright.models.machines import KERNEL_PRECISION_BITS, Machines, kernel_values
from posewright.models.matrices import as_matrix, quantize, group_indices_by_key
from posewright.runtime.blas import single_threaded_blas
from posewright.runtime.concurrency import (
    get_fit_memory_bytes,
    batch_by_size,
    room_to_fit,
    together,
)
from posewright.runtime.storage import materialize_columns

CLASSES_PER_RANGE = 20
# Memory limits for a batch's weights and optimizer history, and for the bases of a cohort of training sets.
WAVE_BYTES = COHORT_BYTES = 256 << 20
MAX_CONCURRENT_BASES = 4
# Fewer rows do not justify the task overhead on every pass, and more would make a task's cache too large.
FEWEST_ROWS_PER_TASK = 4096
MOST_ROWS_PER_TASK = 32_768
# Approximate mean curvature of the loss per row, used to set the initial step size.
CURVATURE = 0.25


class PairBlock(NamedTuple):
    """All class pairs (a, b) with a in ``firsts``, b in ``seconds`` and a < b."""

    set_id: str
    firsts: range
    seconds: range

    @property
    def size(self) -> int:
        return (
            comb(len(self.firsts), 2)
            if self.firsts == self.seconds
            else len(self.firsts) * len(self.seconds)
        )

    @property
    def pairs(self) -> np.ndarray:
        return np.array(
            [(a, b) for a in self.firsts for b in self.seconds if a < b], np.int32
        ).reshape(-1, 2)


class _KernelFeatureSpace(NamedTuple):
    """A training set's statistics, sampled basis and whitening matrix, with each mapped feature's mean square."""

    shape: TrainingSetStats
    basis: np.ndarray
    whitening: np.ndarray
    mean_squares: np.ndarray


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM on standardised features, with an intercept and a hinge loss weighted by ``cost``.

    Inputs are pre-scaled by the square root of gamma, so the kernel is exp(-gamma_factor * squared distance).
    """

    name: str = "SVM"
    cost: float = 1.0
    gamma_factor: float = 1.0
    basis_rows: int = 1024
    max_rounds: int = 30
    max_fit_rows: int = 1_000_000
    seed: int = 42
    scaled: ClassVar[bool] = True
    voter: ClassVar[type] = Machines

    def __post_init__(self):
        require_positive(
            self, "cost", "gamma_factor", "basis_rows", "max_rounds", "max_fit_rows"
        )

    def cohorts(self, sets: Mapping[str, TrainingSetStats]) -> list[list[str]]:
        def estimate_space_bytes(set_id: str) -> int:
            basis_size = min(sets[set_id].rows, self.basis_rows)
            return 8 * basis_size * (basis_size + sets[set_id].width)

        return batch_by_size(sorted(sets), estimate_space_bytes, COHORT_BYTES)

    def waves(
        self, sets: Mapping[str, TrainingSetStats], max_bytes: int
    ) -> list[list[PairBlock]]:
        """Split all sets' class pairs into batches of at most ``max_bytes``. An oversized block gets its own batch."""
        return batch_by_size(
            _pair_blocks(sets),
            lambda block: self.state_bytes(block, sets[block.set_id]),
            max_bytes,
        )

    def state_bytes(self, block: PairBlock, stats: TrainingSetStats) -> int:
        """Return the driver memory needed to optimize a block."""
        return BYTES_PER_WEIGHT * (min(stats.rows, self.basis_rows) + 1) * block.size

    @single_threaded_blas()
    def fit(self, rows: DataFrame, sets: Mapping[str, TrainingSetStats]) -> Ensemble:
        spark = rows.sparkSession
        sets = {
            set_id: stats._replace(rows=min(stats.rows, self.max_fit_rows))
            for set_id, stats in sets.items()
        }
        cohorts = [
            {set_id: sets[set_id] for set_id in cohort} for cohort in self.cohorts(sets)
        ]
        batches_by_cohort = [
            self.waves(cohort, min(WAVE_BYTES, get_fit_memory_bytes(spark)))
            for cohort in cohorts
        ]
        if sum(map(len, batches_by_cohort)) > 1:
            # Sorting enables data skipping when each batch filters on its own sets and classes.
            rows = materialize_columns(rows.orderBy("set_id", "label_id", "draw"))

        builder = EnsembleBuilder(spark, Machines)
        for cohort, batches in zip(cohorts, batches_by_cohort):
            spaces = self._draw_spaces(_filter_by_set_range(rows, list(cohort)), cohort)
            together(
                spark,
                lambda batch: self._fit_wave(rows, batch, spaces, builder),
                batches,
            )
        return builder.finish()

    @single_threaded_blas()
    def fit_small_set(
        self, set_id: str, x: np.ndarray, labels: np.ndarray
    ) -> list[Machines]:
        """Fit the same SVMs as ``fit`` locally for one set, from rows sorted by ``draw``."""
        x, stats = quantize(x), TrainingSetStats(
            len(x), int(labels.max()) + 1, x.shape[1]
        )
        basis = np.unique(x[: self.basis_rows], axis=0)
        space = _KernelFeatureSpace(stats, basis, *whitening(basis, self.gamma_factor))
        kernel = kernel_values(squared_distances(x, basis), self.gamma_factor)

        def fit_block(block: PairBlock) -> Machines:
            objectives = _BlockObjectives(self, block, space)
            for _ in range(self.max_rounds):
                if not objectives.descent.unsolved.any():
                    break
                objectives.advance(
                    compute_hinge_sums(kernel, labels, objectives.trial())
                )
            return objectives.machines()

        return list(map(fit_block, _pair_blocks({set_id: stats})))

    def _draw_spaces(
        self, rows: DataFrame, sets: Mapping[str, TrainingSetStats]
    ) -> dict[str, _KernelFeatureSpace]:
        """Build each set's feature space from its ``basis_rows`` rows with the lowest ``draw``, deduplicated."""
        thresholds = [
            (2 * self.basis_rows + 40) / stats.rows for stats in sets.values()
        ]
        threshold_table = pa.table(
            {
                "set_id": pa.array(sets, pa.string()),
                "reach": pa.array(thresholds, pa.float64()),
            }
        )
        # Unlike the join condition, this filter is pushed down ahead of preprocessing.
        rows = rows.where(F.col("draw") < max(thresholds))
        candidates_df = rows.join(
            F.broadcast(rows.sparkSession.createDataFrame(threshold_table)), "set_id"
        ).where("draw < reach")
        ranked_df = candidates_df.selectExpr(
            "set_id",
            "x",
            "row_number() OVER (PARTITION BY set_id ORDER BY draw) AS rank",
        )
        basis_table = (
            ranked_df.where(F.col("rank") <= self.basis_rows).toArrow().combine_chunks()
        )
        indices_by_set = dict(
            group_indices_by_key(
                basis_table["set_id"].combine_chunks(), self.basis_rows
            )
        )

        def build_feature_space(set_id: str) -> _KernelFeatureSpace:
            basis = np.unique(
                quantize(as_matrix(basis_table["x"].take(indices_by_set[set_id]))),
                axis=0,
            )
            return _KernelFeatureSpace(
                sets[set_id], basis, *whitening(basis, self.gamma_factor)
            )

        with ThreadPoolExecutor(MAX_CONCURRENT_BASES) as pool:
            return dict(zip(sets, pool.map(build_feature_space, sets)))

    def _fit_wave(
        self,
        rows: DataFrame,
        batch: Sequence[PairBlock],
        spaces: Mapping[str, _KernelFeatureSpace],
        builder: EnsembleBuilder,
    ) -> None:
        spaces = {block.set_id: spaces[block.set_id] for block in batch}
        rows, tasks = _partition_batch_rows(
            rows, batch, {set_id: space.shape for set_id, space in spaces.items()}
        )
        state_bytes = sum(
            self.state_bytes(block, spaces[block.set_id].shape) for block in batch
        )
        bases = {set_id: space.basis for set_id, space in spaces.items()}
        with (
            room_to_fit(rows.sparkSession, tasks, state_bytes),
            closing(KernelRowCache(rows, bases, self.gamma_factor)) as kernel_cache,
        ):
            objectives = [
                _BlockObjectives(self, block, spaces[block.set_id]) for block in batch
            ]
            for _ in range(self.max_rounds):
                active = [
                    objective
                    for objective in objectives
                    if objective.descent.unsolved.any()
                ]
                if not active:
                    break
                for objective, sums in zip(
                    active,
                    kernel_cache.hinge_sums(
                        [objective.trial() for objective in active]
                    ),
                ):
                    objective.advance(sums)
            for block, objective in zip(batch, objectives):
                builder.add(block.set_id, objective.machines())


class _BlockObjectives:
    """Per-pair objectives of a block over the mapped features: half the squared weight norm plus ``cost`` * loss.

    Tasks work on raw kernel values. Whitening is applied here instead, to the weights and the summed gradients.
    """

    def __init__(self, svm: KernelSvm, block: PairBlock, space: _KernelFeatureSpace):
        self._svm = svm
        self._set_id = block.set_id
        self._pairs = block.pairs
        self._space = space
        self._penalised = np.append(np.ones_like(space.mean_squares), 0)
        rows_per_pair = 2 * space.shape.rows / space.shape.classes
        loss_curvature = (
            CURVATURE * svm.cost * rows_per_pair * np.append(space.mean_squares, 1)
        )
        self.descent = LbfgsOptimizer(self._penalised + loss_curvature, block.size)

    def trial(self) -> CandidateWeights:
        active = self.descent.unsolved
        return CandidateWeights(
            self._set_id,
            self._pairs[active],
            self._on_kernel_values(self.descent.trial[active]),
        )

    def advance(self, sums: np.ndarray) -> None:
        penalised_weights = self._penalised * self.descent.trial[self.descent.unsolved]
        cost = self._svm.cost
        gradients = penalised_weights + cost * np.column_stack(
            [sums[:, :-2] @ self._space.whitening, sums[:, -2]]
        )
        self.descent.advance(
            np.vecdot(penalised_weights, penalised_weights) / 2 + cost * sums[:, -1],
            gradients,
        )

    def machines(self) -> Machines:
        weights = self._on_kernel_values(self.descent.best)
        return Machines(
            self._space.shape.classes,
            self._svm.gamma_factor,
            self._space.basis,
            self._pairs,
            weights,
        )

    def _on_kernel_values(self, weights: np.ndarray) -> np.ndarray:
        return quantize(
            np.column_stack(
                [weights[:, :-1] @ self._space.whitening.T, weights[:, -1]]
            ),
            KERNEL_PRECISION_BITS,
        )


def _pair_blocks(sets: Mapping[str, TrainingSetStats]) -> Iterator[PairBlock]:
    for set_id, stats in sets.items():
        classes = range(stats.classes)
        ranges = [
            classes[start : start + CLASSES_PER_RANGE]
            for start in classes[::CLASSES_PER_RANGE]
        ]
        yield from (
            PairBlock(set_id, *range_pair)
            for range_pair in combinations_with_replacement(ranges, 2)
        )


def _filter_by_set_range(rows: DataFrame, set_ids: Sequence[str]) -> DataFrame:
    """Filter rows to ``set_ids``, which must be sorted and contiguous."""
    return rows.where(F.col("set_id").between(set_ids[0], set_ids[-1]))


def _partition_batch_rows(
    rows: DataFrame, batch: Sequence[PairBlock], sets: Mapping[str, TrainingSetStats]
) -> tuple[DataFrame, int]:
    """Return the partitioned rows for a batch's classes and the number of tasks.

    Large inputs with few classes skip the shuffle if already evenly partitioned. Otherwise each class is
    repartitioned in chunks of about ``ROWS_PER_BLOCK`` rows.
    """
    classes = {
        (block.set_id, label)
        for block in batch
        for label in (*block.firsts, *block.seconds)
    }
    class_sizes = [sets[set_id].rows_of(label) for set_id, label in classes]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        min(cores, -(-sum(class_sizes) // FEWEST_ROWS_PER_TASK)),
        -(-sum(class_sizes) // MOST_ROWS_PER_TASK),
    )
    salt = F.floor(F.col("draw") * -(-max(class_sizes) // ROWS_PER_BLOCK))
    batch_df = _filter_by_set_range(rows, list(sets)).where(
        f"label_id IN ({', '.join({str(label) for _, label in classes})})"
    )
    if (
        tasks > cores
        and len(classes) * ROWS_PER_BLOCK <= MOST_ROWS_PER_TASK
        and _is_evenly_partitioned(batch_df, tasks)
    ):
        return batch_df, tasks
    return batch_df.repartition(tasks, "set_id", "label_id", salt), tasks


def _is_evenly_partitioned(rows: DataFrame, tasks: int) -> bool:
    """Return whether the rows occupy at most ``2 * tasks`` partitions, none of them oversized."""
    sizes_df = rows.groupBy(F.spark_partition_id()).count()
    return sizes_df.selectExpr(
        f"count(*) <= {2 * tasks} AND count_if(count > {2 * MOST_ROWS_PER_TASK}) = 0"
    ).first()[0]
