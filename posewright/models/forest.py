"""MLlib random forest with bootstrap sampling, Gini impurity and floor(sqrt(d)) candidate features per node.

MLlib trains trees level by level and blocks on each level. To keep the cluster's cores busy, the forest is split
into *sub-forests* that are fitted concurrently, each with its own seed. A fitted sub-forest is converted to flat
arrays, and the much larger MLlib model is released.

MLlib keeps trees on the driver during training, and their size depends on how learnable the labels are. A trial
tree estimates that size. If the forest is too large for the driver, its sub-forests are trained on the executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import isqrt
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.models.ensemble import ESTIMATOR_SCHEMA, EnsembleBuilder, Ensemble, pack
from posewright.models.learner import TrainingSetStats, require_positive
from posewright.models.matrices import as_matrix
from posewright.models.tree_growth import grow_trees
from posewright.models.trees import Trees
from posewright.runtime.concurrency import room_to_fit, together
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize

# Smaller sub-forests do not justify the job overhead, and larger ones use too much memory during training.
FEWEST_TREES_PER_GROVE = 10
MOST_TREES_PER_GROVE = 50
MOST_GROVE_BYTES = 256 << 20
# A forest with more nodes than estimated is trained on the executors if its MLlib model would exceed this size.
MOST_BUSHY_BYTES = 1 << 30
# Every training task sends a histogram for every node, so it needs this many rows to justify the overhead.
ROWS_PER_TRAINING_TASK = 10_000
# Number of (row, tree) pairs that justifies an additional sub-forest.
MEMBERS_PER_SUBFOREST = 100_000
# When each sub-forest is trained in a task, a training row is shuffled once per sub-forest of its set.
MAX_SUBFORESTS = 10
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class RandomForest:
    """Trees grow until pure or ``max_depth`` (at most 30). Each node evaluates about ``thresholds_per_node`` splits.

    ``groves`` is the number of sub-forests, derived from the row and core counts by default. Set it explicitly to
    get identical trees on clusters of different sizes.
    """

    name: str = "RandomForest"
    trees: int = 300
    max_depth: int = MAX_TREE_DEPTH
    thresholds_per_node: int = 128
    max_fit_rows: int = 20_000
    seed: int = 42
    groves: int | None = None
    scaled: ClassVar[bool] = False
    voter: ClassVar[type] = Trees

    def __post_init__(self):
        optional_settings = () if self.groves is None else ("groves",)
        require_positive(
            self,
            "trees",
            "max_depth",
            "thresholds_per_node",
            "max_fit_rows",
            *optional_settings,
        )
        if self.max_depth > MAX_TREE_DEPTH:
            raise ValueError(f"max_depth must not be above {MAX_TREE_DEPTH}.")

    def cohorts(self, sets: Mapping[str, TrainingSetStats]) -> list[list[str]]:
        return [[set_id] for set_id in sets]

    def fit(self, rows: DataFrame, sets: Mapping[str, TrainingSetStats]) -> Ensemble:
        spark = rows.sparkSession
        builder = EnsembleBuilder(spark, Trees)

        def fit_set(set_id: str) -> None:
            stats = sets[set_id]._replace(
                rows=min(sets[set_id].rows, self.max_fit_rows)
            )
            set_df = rows.where(F.col("set_id") == set_id)
            table = _build_training_table(set_df, stats)
            nodes = self._nodes_per_tree(table, stats)
            if (
                nodes > _estimate_tree_nodes(stats)
                and _estimate_training_bytes(stats, self.trees * nodes)
                > MOST_BUSHY_BYTES
            ):
                num_subforests = min(
                    self.groves or -(-self.trees // FEWEST_TREES_PER_GROVE), self.trees
                )
                builder.add_table(
                    self.grow_groves(
                        set_df.withColumn("groves", F.lit(num_subforests)),
                        num_subforests,
                    )
                )
                return

            def fit_subforest(tree_indices: range) -> None:
                builder.add(set_id, self._fit_grove(table, stats, tree_indices, nodes))

            together(
                spark,
                fit_subforest,
                self.tree_numbers(stats, spark.sparkContext.defaultParallelism),
            )

        together(spark, fit_set, sets)
        return builder.finish()

    def fit_small_set(
        self, set_id: str, x: np.ndarray, labels: np.ndarray
    ) -> list[Trees]:
        num_subforests = min(
            -(-len(x) * self.trees // MEMBERS_PER_SUBFOREST), MAX_SUBFORESTS, self.trees
        )
        return [
            self.grow_grove(set_id, x, labels, index, num_subforests)
            for index in range(num_subforests)
        ]

    def grow_groves(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Train sub-forests on the executors, one per group, and return them as ``ESTIMATOR_SCHEMA`` rows.

        ``rows`` has the input columns of ``fit`` plus ``groves``, the number of sub-forests in the row's set.
        """

        def train_subforest(key: tuple, group: pa.Table) -> pa.Table:
            set_id, subforest_id, num_subforests = (part.as_py() for part in key)
            group = group.sort_by("draw")
            trees = self.grow_grove(
                set_id,
                as_matrix(group["x"]),
                group["label_id"].to_numpy(),
                subforest_id,
                num_subforests,
            )
            return pa.table({"set_id": [set_id], "voter": [pack(trees)]})

        ship_python(rows.sparkSession)
        rows = rows.selectExpr("*", "explode(sequence(0, groves - 1)) AS grove")
        group_keys = ("set_id", "grove", "groves")
        return (
            rows.repartition(tasks, *group_keys)
            .groupBy(*group_keys)
            .applyInArrow(train_subforest, ESTIMATOR_SCHEMA)
        )

    def grow_grove(
        self,
        set_id: str,
        x: np.ndarray,
        labels: np.ndarray,
        subforest_id: int,
        groves: int,
    ) -> Trees:
        """Train one of a set's ``groves`` sub-forests within a task, from its training sample sorted by ``draw``."""
        rng = np.random.default_rng(
            [self.seed, zlib.crc32(set_id.encode()), subforest_id]
        )
        num_trees = len(range(subforest_id, self.trees, groves))
        return grow_trees(
            x, labels, num_trees, self.bins(x.shape[1]), self.max_depth, rng
        )

    def tree_numbers(self, stats: TrainingSetStats, cores: int) -> list[range]:
        """Return the tree indices of each sub-forest."""
        parallelism = min(
            cores // _num_training_tasks(stats), self.trees // FEWEST_TREES_PER_GROVE
        )
        max_for_workload = -(-stats.rows * self.trees // MEMBERS_PER_SUBFOREST)
        preferred = min(
            max(parallelism, -(-self.trees // MOST_TREES_PER_GROVE)), max_for_workload
        )
        min_for_memory = -(
            -self.trees
            // max(
                1,
                MOST_GROVE_BYTES
                // _estimate_training_bytes(stats, _estimate_tree_nodes(stats)),
            )
        )
        num_subforests = min(self.groves or max(preferred, min_for_memory), self.trees)
        return [
            range(start, self.trees, num_subforests) for start in range(num_subforests)
        ]

    def bins(self, width: int) -> int:
        """Return the number of bins used to discretise each feature."""
        return max(8, self.thresholds_per_node // isqrt(width))

    def _nodes_per_tree(self, table: DataFrame, stats: TrainingSetStats) -> int:
        """Return the larger of the default node estimate and the total nodes of one trial tree per Arrow batch.

        Small forests skip the trial, since they fit in memory either way.
        """

        def count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = as_matrix(batch["x"])
                labels = np.unique(batch["label"].to_numpy(), return_inverse=True)[1]
                yield pa.record_batch(
                    {
                        "nodes": [
                            len(self.grow_grove("", x, labels, 0, self.trees).features)
                        ]
                    }
                )

        if _estimate_training_bytes(stats, self.trees * stats.rows) <= MOST_GROVE_BYTES:
            return _estimate_tree_nodes(stats)
        ship_python(table.sparkSession)
        counts_df = table.withColumn("x", vector_to_array("x")).mapInArrow(
            count_nodes, "nodes long"
        )
        return max(
            _estimate_tree_nodes(stats), sum(row.nodes for row in counts_df.collect())
        )

    def _fit_grove(
        self, table: DataFrame, stats: TrainingSetStats, tree_indices: range, nodes: int
    ) -> Trees:
        with room_to_fit(
            table.sparkSession,
            _num_training_tasks(stats),
            _estimate_training_bytes(stats, len(tree_indices) * nodes),
        ):
            classifier = RandomForestClassifier(
                featuresCol="x",
                numTrees=len(tree_indices),
                maxDepth=self.max_depth,
                featureSubsetStrategy=str(isqrt(stats.width)),
                maxBins=self.bins(stats.width),
                seed=self.seed + (tree_indices.start << 20),
                maxMemoryInMB=64,
                cacheNodeIds=True,
                checkpointInterval=-1,
            )
            return Trees.of_mllib(
                table.sparkSession, classifier.fit(table), stats.classes
            )


def _num_training_tasks(stats: TrainingSetStats) -> int:
    return -(-stats.rows // ROWS_PER_TRAINING_TASK)


def _estimate_tree_nodes(stats: TrainingSetStats) -> int:
    """Estimate one node per three rows. Pose features produce half as many, random labels three times as many."""
    return 1 + stats.rows // 3


def _estimate_training_bytes(stats: TrainingSetStats, nodes: int) -> int:
    """Estimate the memory MLlib uses for the given number of nodes."""
    return nodes * (350 + 24 * stats.classes)


def _build_training_table(rows: DataFrame, stats: TrainingSetStats) -> DataFrame:
    """Materialize the MLlib input in a deterministic order, since MLlib draws bootstrap samples by row position."""
    sorted_df = rows.repartition(
        _num_training_tasks(stats), "draw"
    ).sortWithinPartitions("draw")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(stats.classes, 2)}}
    label = F.col("label_id").cast("double").alias("label", metadata=label_metadata)
    return materialize(sorted_df.select(label, array_to_vector("x").alias("x")))
