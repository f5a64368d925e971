"""Gini and permutation feature importances for fitted models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import quote
from posewright.models.ensemble import PREDICTED_LABEL_QUERY, Question
from posewright.models.fitted import FittedModels
from posewright.models.matrices import to_list_array
from posewright.operators.samples import filter_labelled
from posewright.operators.splits import SEED
from posewright.runtime.storage import materialize_and_measure

NUM_PERMUTATIONS = 5
# Each permutation randomly assigns rows to groups of about this size and rotates values by one row within each group.
ROWS_PER_PERMUTATION_GROUP = 4096

PERMUTED_PREDICTIONS = Question(
    "winners",
    "array<long>",
    ask=lambda estimator, x, donors: estimator.votes_after_swaps(x, donors),
    decide=lambda sums, num_features: to_list_array(
        sums.reshape(len(sums), num_features, -1).argmax(axis=2)
    ),
    inputs=("x", "donor"),
    rows_at_once=128,
)


def gini_importances(models: FittedModels, name: str) -> np.ndarray:
    """Return each feature's share of the Gini impurity decrease, averaged over the trees of ``name`` that split."""
    total = models.named(name)[1].total(lambda trees: trees.importance)
    return _expand_to_all_features(models, total / (total.sum() or 1))


def permutation_importances(
    models: FittedModels,
    name: str,
    samples: DataFrame,
    id_column: str,
    num_permutations: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> np.ndarray:
    """Return the mean drop in accuracy on the labelled ``samples`` when each feature is permuted.

    Rows are not duplicated per feature. Each permutation pairs a row with one donor row, and the model evaluates
    the effect of substituting each of the donor's values within the task that holds the row.
    """
    (learner, model), id_expr = models.named(name), f"sample.{quote(id_column)} AS id"
    df = models.inputs(filter_labelled(samples), learner).selectExpr(
        "set_id", id_expr, "own_label", "x", "x AS kept"
    )
    df, metrics = materialize_and_measure(
        model.answer(df, PREDICTED_LABEL_QUERY).withColumnRenamed("kept", "x"),
        rows="count(*)",
    )

    num_groups = 1 + metrics["rows"] // ROWS_PER_PERMUTATION_GROUP
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(1, {num_permutations})) AS shuffle"
    )
    exploded_df = exploded_df.selectExpr("*", f"xxhash64({seed}, shuffle, id) AS draw")
    window = f"OVER (PARTITION BY shuffle, pmod(draw, {num_groups}) ORDER BY draw, id)"
    paired_df = exploded_df.selectExpr(
        "*", f"coalesce(lead(x) {window}, first(x) {window}) AS donor"
    )
    num_partitions = max(
        num_groups * num_permutations,
        samples.sparkSession.sparkContext.defaultParallelism,
    )
    predictions_df = model.answer(
        paired_df.repartition(num_partitions, "draw"), PERMUTED_PREDICTIONS
    )
    predictions_df = predictions_df.selectExpr(
        "own_label", "label_id", "posexplode_outer(winners) AS (place, winner)"
    )
    accuracy_drops_df = predictions_df.groupBy("place").agg(
        F.expr("avg(int(label_id = own_label) - int(winner = own_label))")
    )
    return _expand_to_all_features(
        models, np.array([drop for _, drop in sorted(accuracy_drops_df.collect())])
    )


def _expand_to_all_features(
    models: FittedModels, input_importances: np.ndarray
) -> np.ndarray:
    """Map model input importances to all features. Features with no training values are not inputs and get 0."""
    if models.sets.by:
        raise ValueError("Only the models of a single training set can be explained.")
    fills = models.sets.parameters.table.select("fills").first().fills
    importances = iter(input_importances)
    return np.array([0.0 if fill is None else next(importances, 0.0) for fill in fills])
