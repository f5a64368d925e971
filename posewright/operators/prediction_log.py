"""Queries over a multi-run prediction log: ``(run_id, model, sample_id, split, fold, actual, predicted)``.

The log may contain duplicates; rows with the same ``PREDICTION_KEY`` are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import text, string_literals
from posewright.operators import metrics
from posewright.operators.metrics import IS_SCORED

PREDICTION_KEY = ("run_id", "model", "sample_id")


def deduplicated_confusion_counts(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate the predictions and compute confusion counts.

    Only deduplication shuffles individual predictions, and its key includes the sample ID, so large runs
    do not cause skew. Rows are already aggregated by the time they are partitioned by run. The result is
    partitioned by the first column of ``by``, so downstream steps can reuse that partitioning.
    """
    columns = dict.fromkeys([*PREDICTION_KEY, *by, "actual", "predicted"])
    return metrics.confusion_counts(
        log.selectExpr(*columns).distinct(), by
    ).repartition(by[0])


def held_out_counts(log: DataFrame) -> DataFrame:
    """Return validation and test confusion counts for each run and model."""
    return deduplicated_confusion_counts(
        log.where(f"split IN ('valid', 'test') AND {IS_SCORED}"),
        ["run_id", "model", "split"],
    )


def run_rankings(log: DataFrame) -> DataFrame:
    """Rank the models in each run by validation accuracy, excluding those with no validation score."""
    per_split = metrics.accuracy(held_out_counts(log), ["run_id", "model", "split"])
    per_model = per_split.groupBy("run_id", "model").agg(
        *(
            F.expr(
                f"max(accuracy) FILTER (WHERE split = '{split}') AS {split}_accuracy"
            )
            for split in ("valid", "test")
        )
    )
    ranked = metrics.rank_models(
        per_model.where("valid_accuracy IS NOT NULL"), ["run_id"]
    )
    return ranked.selectExpr(
        "run_id", "model", "model_rank", "valid_accuracy", "test_accuracy"
    )


def leaderboard(log: DataFrame) -> DataFrame:
    """Return each model's validation win count and mean accuracies, weighting all runs equally."""
    return (run_rankings(log).groupBy("model")).agg(
        F.expr("count(*) AS run_count"),
        F.expr("count_if(model_rank = 1) AS win_count"),
        F.expr("avg(valid_accuracy) AS mean_valid_accuracy"),
        F.expr("avg(test_accuracy) AS mean_test_accuracy"),
        F.expr(
            "avg(test_accuracy) FILTER (WHERE model_rank = 1) AS winner_test_accuracy"
        ),
    )


def agreement(
    log: DataFrame, svm_name: str = "SVM", forest_name: str = "RandomForest"
) -> DataFrame:
    """Measure agreement and error overlap between two models. One aggregation both pairs and deduplicates rows."""
    predictions = log.where(
        f"model IN ({string_literals([svm_name, forest_name])}) AND {IS_SCORED}"
    )
    paired = predictions.groupBy("run_id", "split", "sample_id").agg(
        F.expr(
            f"max(actual = predicted) FILTER (WHERE model = {text(svm_name)}) AS svm_right"
        ),
        F.expr(
            f"max(actual = predicted) FILTER (WHERE model = {text(forest_name)}) AS forest_right"
        ),
        F.expr("min(predicted) = max(predicted) AS alike"),
    )
    return (
        paired.where("svm_right IS NOT NULL AND forest_right IS NOT NULL").groupBy(
            "run_id", "split"
        )
    ).agg(
        F.expr("count(*) AS pair_count"),
        F.expr("count_if(svm_right AND forest_right) AS both_right"),
        F.expr("count_if(svm_right AND NOT forest_right) AS only_svm_right"),
        F.expr("count_if(forest_right AND NOT svm_right) AS only_forest_right"),
        F.expr("count_if(NOT svm_right AND NOT forest_right) AS both_wrong"),
        F.expr("count_if(alike) / count(*) AS agreement"),
    )


def top_confusions(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each model's most frequently confused class pairs on the test split, across all runs."""
    counts = deduplicated_confusion_counts(
        log.where(f"split = 'test' AND {IS_SCORED}"), ["model"]
    )
    rates = counts.selectExpr(
        "*",
        "sample_count / sum(sample_count) OVER (PARTITION BY model, actual) AS share",
    )
    ranked = rates.where("actual != predicted").selectExpr(
        "model",
        "row_number() OVER (PARTITION BY model ORDER BY sample_count DESC, actual, predicted) AS position",
        "actual",
        "predicted",
        "sample_count AS error_count",
        "share AS share_of_actual",
    )
    return ranked.where(f"position <= {top_n:d}")
