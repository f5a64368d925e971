"""Model explanation job: fit the models on the training split and compute feature importances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from posewright.models.forest import RandomForest
from posewright.models.importance import (
    NUM_PERMUTATIONS,
    permutation_importances,
    gini_importances,
)
from posewright.models.svm import KernelSvm
from posewright.models.training import fit
from posewright.operators.splits import SplitDesign
from posewright.plans.comparison import assign
from posewright.runtime.concurrency import together


def explain_features(
    samples: DataFrame,
    id_column: str,
    features: Sequence[str],
    svm: KernelSvm = KernelSvm(),
    forest: RandomForest = RandomForest(),
    num_permutations: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Return one row of importance scores per feature, in the order of ``features``.

    ``gini_share`` is the forest's Gini importance, and ``position`` ranks by it, breaking ties by feature order.
    ``svm_drop`` and ``forest_drop`` are permutation importances: the mean drop in validation accuracy when the
    feature is permuted across the validation rows. They may be negative. Test rows are not used.
    """
    assigned = assign(samples, id_column, SplitDesign())
    models = fit(assigned.where("split = 'train'"), [svm, forest])
    validation_df = assigned.where("split = 'valid'")

    def compute_importances(model_name: str) -> np.ndarray:
        return permutation_importances(
            models, model_name, validation_df, id_column, num_permutations
        )

    try:
        gini_scores = gini_importances(models, forest.name)
        svm_scores, forest_scores = together(
            samples.sparkSession, compute_importances, [svm.name, forest.name]
        )
    finally:
        models.release()
    importances = {
        "feature": list(features),
        "position": 1
        + np.argsort(np.argsort(-gini_scores, kind="stable")).astype(np.int32),
        "gini_share": gini_scores,
        "svm_drop": svm_scores,
        "forest_drop": forest_scores,
    }
    return samples.sparkSession.createDataFrame(pa.table(importances))
