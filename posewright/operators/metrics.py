"""Compute classification metrics for any number of groups at once.

Predictions are aggregated once into *confusion counts*: at most classes x classes rows per group, with
``actual``, ``predicted`` and ``sample_count``. All metrics and reports are derived from these counts.
A group's classes are the union of its actual and predicted labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import names, over, quote, string_literals

# Sort order for listing models and breaking ties. Other model names follow in code point order.
MODEL_ORDER = ("SVM", "RandomForest")
MODEL_ORDER_BY = f"nullif(array_position(array({string_literals(MODEL_ORDER)}), model), 0) NULLS LAST, model"

IS_SCORED = "actual IS NOT NULL AND predicted IS NOT NULL"

_CV_SCORES = [
    f"{agg_func}({metric}) FILTER (WHERE split = 'cv' AND fold IS NOT NULL) AS cv_{name}_{metric}"
    for metric in ("accuracy", "f1_macro")
    for name, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
]


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows by group, ``actual`` and ``predicted``. Null labels are counted here but excluded from metrics."""
    return predictions.groupBy(*by, "actual", "predicted").agg(
        F.expr("count(*) AS sample_count")
    )


def accuracy(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = _aggregate(
        counts.where(IS_SCORED),
        by,
        "sum(sample_count) AS sample_count",
        "sum(if(actual = predicted, sample_count, 0)) AS correct_count",
    )
    return totals.selectExpr("*", "correct_count / sample_count AS accuracy")


def class_scores(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per group and ``label``, treating 0/0 as 0."""
    return _class_counts(counts.where(IS_SCORED), by).selectExpr(
        *map(quote, by),
        "label",
        "coalesce(try_divide(correct, claimed), 0) AS precision",
        "coalesce(try_divide(correct, support), 0) AS recall",
        "2 * correct / (support + claimed) AS f1",
        "support",
        "correct",
    )


def scores(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and macro-F1 per group, or null if no rows were scored. ``sample_count`` includes all rows."""
    return _aggregate(
        _class_counts(counts, by),
        by,
        "sum(support) AS sample_count",
        "int(count(label)) AS class_count",
        "sum(correct) / sum(support) FILTER (WHERE label IS NOT NULL) AS accuracy",
        "avg(2 * correct / (support + claimed)) FILTER (WHERE label IS NOT NULL) AS f1_macro",
    )


def classification_report(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's per-class metrics, followed by its accuracy and its macro and support-weighted averages."""
    metric_cols = ("precision", "recall", "f1")
    overall = {
        "accuracy": ["NULL", "NULL", "sum(correct) / sum(support)"],
        "macro_avg": [f"avg({metric})" for metric in metric_cols],
        "weighted_avg": [
            f"sum({metric} * support) / sum(support)" for metric in metric_cols
        ],
    }
    schema = "array<struct<row_type string, label string, precision double, recall double, f1 double, support long>>"
    totals = ", ".join(
        f"struct('{name}', '{name}', {', '.join(row)}, sum(support))"
        for name, row in overall.items()
    )
    class_rows = f"sort_array(collect_list(struct('class', label, {names(metric_cols)}, support)))"
    report = f"concat(cast({class_rows} AS {schema}), cast(array({totals}) AS {schema})) AS report"
    return _aggregate(class_scores(counts, by), by, report).selectExpr(
        *map(quote, by), "inline(report)"
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's confusion matrix in long format, including class pairs with a zero count."""
    cells = _aggregate(
        counts.where(IS_SCORED),
        [*by, "actual", "predicted"],
        "sum(sample_count) AS sample_count",
    )
    # Classes that appear only as predictions also need a row in the matrix.
    stacked = cells.selectExpr(
        *map(quote, by),
        "stack(2, actual, predicted, sample_count, predicted, NULL, 0L) AS (actual, predicted, sample_count)",
    )
    map_entries = "collect_list(struct(predicted, sample_count)) FILTER (WHERE predicted IS NOT NULL)"
    matrix_rows = _aggregate(
        stacked, [*by, "actual"], f"map_from_entries({map_entries}) AS line"
    )
    matrix_rows = matrix_rows.selectExpr(
        "*", f"collect_list(actual) {over(by)} AS classes"
    )
    return matrix_rows.selectExpr("*", "explode(classes) AS predicted").selectExpr(
        *map(quote, by),
        "actual",
        "predicted",
        "coalesce(line[predicted], 0) AS sample_count",
    )


def wide_confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot the confusion matrix for one or a few groups: actual as rows, predicted as columns, both sorted."""
    pivoted = (
        confusion_matrix(counts, by)
        .groupBy(*by, "actual")
        .pivot("predicted")
        .sum("sample_count")
    )
    return pivoted.orderBy(*by, "actual")


def cv_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of each model's per-fold scores."""
    cv_counts = counts.where(f"split = 'cv' AND fold IS NOT NULL AND {IS_SCORED}")
    fold_scores = scores(cv_counts, [*by, "model", "split", "fold"])
    return _aggregate(
        fold_scores, [*by, "model"], "int(count(*)) AS fold_count", *_CV_SCORES
    )


def model_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the twelve-column summary of each model from counts grouped by ``model``, ``split`` and ``fold``.

    Cross-validation scores each training row once, so the ``cv`` rows give the training size.
    """
    pooled = counts.selectExpr(
        "* EXCEPT (fold)", "if(split = 'cv', fold, NULL) AS fold"
    )
    sizes = [
        f"sum(if(split = '{split}', sample_count, 0)) AS {name}_size"
        for name, split in (("train", "cv"), ("valid", "valid"), ("test", "test"))
    ]
    held_out = [
        f"max({metric}) FILTER (WHERE split = '{split}') AS {split}_{metric}"
        for split in ("valid", "test")
        for metric in ("accuracy", "f1_macro")
    ]
    return _aggregate(
        scores(pooled, [*by, "model", "split", "fold"]),
        [*by, "model"],
        *sizes,
        *_CV_SCORES,
        *held_out,
    )


def rank_models(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``model_rank``, where 1 is the best validation accuracy. Test scores do not affect the ranking."""
    return summary.selectExpr(
        "*",
        f"row_number() {over(by, f'valid_accuracy DESC, {MODEL_ORDER_BY}')} AS model_rank",
    )


def sort_by_model_order(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort a summary for writing, so each group's rows are contiguous in one file and follow ``MODEL_ORDER``."""
    numbered = summary.selectExpr(
        "*", f"row_number() {over(by, MODEL_ORDER_BY)} AS position"
    )
    return numbered.sortWithinPartitions(*by, "position").selectExpr(
        *map(quote, by), "position", f"* EXCEPT ({names([*by, 'position'])})"
    )


def _class_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count actual, predicted and true positive rows per label. Unscored rows are counted under a null label."""
    stacked = counts.selectExpr(
        *map(quote, by),
        f"""stack(2, if({IS_SCORED}, actual, NULL), sample_count, 0L, if(actual = predicted, sample_count, 0L),
                     if({IS_SCORED}, predicted, NULL), 0L, sample_count, 0L) AS (label, support, claimed, correct)""",
    )
    return _aggregate(
        stacked,
        [*by, "label"],
        *(f"sum({col}) AS {col}" for col in ("support", "claimed", "correct")),
    )


def _aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*by).agg(*map(F.expr, agg_exprs))
