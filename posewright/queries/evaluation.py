"""Queries that score and rank models from the prediction log of past experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posewright.operators import metrics, prediction_log
from posewright.operators.metrics import IS_SCORED
from posewright.operators.prediction_log import (
    held_out_counts,
    deduplicated_confusion_counts,
)
from posewright.runtime.storage import scratch_path
from posewright.sources.csv_output import write_csv
from posewright.sources.tables import read_table

_SPLIT_KEYS = ["run_id", "model", "split"]
_FOLD_KEYS = [*_SPLIT_KEYS, "fold"]

SCORED_PREDICTIONS = """
    WITH logged AS (SELECT DISTINCT ON (run_id, model, sample_id) * FROM model_predictions),
    scored AS (
        SELECT *, (scored_at AT TIME ZONE 'UTC')::DATE AS scored_day
        FROM logged WHERE actual IS NOT NULL AND predicted IS NOT NULL)
"""
_MODEL_ORDER_BY = "model != 'SVM', model != 'RandomForest', model"


def _sql_class_counts(group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, label, count(*) FILTER (actual = predicted) AS tp,
               count(*) FILTER (actual != label) AS fp, count(*) FILTER (predicted != label) AS fn
        FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM scored) GROUP BY ALL
    """


def sql_scores(group_keys: str) -> str:
    """Build a subquery over ``SCORED_PREDICTIONS`` that computes the scores per group."""
    return f"""(
        SELECT {group_keys}, sum(tp + fn)::BIGINT AS sample_count, count(*)::INT AS class_count,
               sum(tp) / sum(tp + fn) AS accuracy, avg(2 * tp / (2 * tp + fp + fn)) AS f1_macro
        FROM ({_sql_class_counts(group_keys)}) GROUP BY ALL)"""


_FOLD_SUMMARIES = f"""
    SELECT run_id, model, count(*)::INT AS fold_count,
           avg(accuracy) AS cv_mean_accuracy, stddev_pop(accuracy) AS cv_std_accuracy,
           avg(f1_macro) AS cv_mean_f1_macro, stddev_pop(f1_macro) AS cv_std_f1_macro
    FROM {sql_scores('run_id, model, split, fold')} WHERE split = 'cv' AND fold IS NOT NULL GROUP BY ALL
"""
_RANKINGS = f"""
    SELECT run_id, model,
           (row_number() OVER (PARTITION BY run_id ORDER BY valid_accuracy DESC, {_MODEL_ORDER_BY}))::INT AS model_rank,
           valid_accuracy, test_accuracy
    FROM (SELECT run_id, model, avg((actual = predicted)::INT) FILTER (split = 'valid') AS valid_accuracy,
                 avg((actual = predicted)::INT) FILTER (split = 'test') AS test_accuracy
          FROM scored GROUP BY ALL)
    WHERE valid_accuracy IS NOT NULL
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per run, model, split and fold."""
    return metrics.accuracy(
        deduplicated_confusion_counts(
            _read_prediction_log(spark, data_dir), _FOLD_KEYS
        ),
        _FOLD_KEYS,
    )


ACCURACY_SQL = f"""{SCORED_PREDICTIONS}
    SELECT run_id, model, split, fold, count(*) AS sample_count, count(*) FILTER (actual = predicted) AS correct_count,
           avg((actual = predicted)::INT) AS accuracy
    FROM scored GROUP BY ALL
"""


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro F1 (the unweighted mean of per-class F1) per run, model, split and fold."""
    counts = deduplicated_confusion_counts(
        _read_prediction_log(spark, data_dir).where(IS_SCORED), _FOLD_KEYS
    )
    return metrics.scores(counts, _FOLD_KEYS).selectExpr(
        *_FOLD_KEYS, "class_count", "f1_macro"
    )


MACRO_F1_SQL = f"""{SCORED_PREDICTIONS}
    SELECT run_id, model, split, fold, class_count, f1_macro FROM {sql_scores('run_id, model, split, fold')}
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense confusion matrices for validation and test. Use ``metrics.wide_confusion_matrix`` to display one."""
    return metrics.confusion_matrix(
        held_out_counts(_read_prediction_log(spark, data_dir)), _SPLIT_KEYS
    )


CONFUSION_MATRIX_SQL = f"""{SCORED_PREDICTIONS},
    classes AS (
        SELECT DISTINCT run_id, model, split, unnest([actual, predicted]) AS label
        FROM scored WHERE split IN ('valid', 'test')),
    grid AS (
        SELECT run_id, model, split, a.label AS actual, b.label AS predicted
        FROM classes a JOIN classes b USING (run_id, model, split))
    SELECT run_id, model, split, actual, predicted, count(sample_id) AS sample_count
    FROM grid LEFT JOIN scored USING (run_id, model, split, actual, predicted) GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support on validation and test, with their averages."""
    return metrics.classification_report(
        held_out_counts(_read_prediction_log(spark, data_dir)), _SPLIT_KEYS
    )


CLASSIFICATION_REPORT_SQL = f"""{SCORED_PREDICTIONS},
    classes AS (
        SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS p, if(tp = 0, 0, tp / (tp + fn)) AS r,
               if(tp = 0, 0, 2 * p * r / (p + r)) AS f, tp + fn AS n
        FROM ({_sql_class_counts('run_id, model, split')}) WHERE split IN ('valid', 'test'))
    SELECT run_id, model, split, 'class' AS row_type, label, p AS precision, r AS recall, f AS f1, n AS support
    FROM classes
    UNION ALL
    SELECT run_id, model, split, 'macro_avg', 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
    FROM classes GROUP BY run_id, model, split
    UNION ALL
    SELECT run_id, model, split, 'weighted_avg', 'weighted_avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n)::BIGINT
    FROM classes GROUP BY run_id, model, split
    UNION ALL
    SELECT run_id, model, split, 'accuracy', 'accuracy', NULL, NULL, sum(tp) / sum(n), sum(n)::BIGINT
    FROM classes GROUP BY run_id, model, split
"""


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of cross-validation scores per run and model."""
    return metrics.cv_summary(
        deduplicated_confusion_counts(
            _read_prediction_log(spark, data_dir), _FOLD_KEYS
        ),
        ["run_id"],
    )


CV_SUMMARY_SQL = f"{SCORED_PREDICTIONS} {_FOLD_SUMMARIES}"


def write_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every run's model summary as CSV and return the rows that were written."""
    summary = metrics.model_summary(
        deduplicated_confusion_counts(
            _read_prediction_log(spark, data_dir), _FOLD_KEYS
        ),
        ["run_id"],
    )
    return write_csv(
        metrics.sort_by_model_order(summary, ["run_id"]), scratch_path(spark, "summary")
    )


RUN_SUMMARIES_SQL = f"""{SCORED_PREDICTIONS},
    sizes AS (
        SELECT run_id, model, count(*) FILTER (split = 'cv') AS train_size,
               count(*) FILTER (split = 'valid') AS valid_size, count(*) FILTER (split = 'test') AS test_size
        FROM logged GROUP BY ALL),
    splits AS {sql_scores('run_id, model, split')}
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY {_MODEL_ORDER_BY}))::INT AS position, model,
           train_size, valid_size, test_size, cv_mean_accuracy, cv_std_accuracy, cv_mean_f1_macro, cv_std_f1_macro,
           v.accuracy AS valid_accuracy, v.f1_macro AS valid_f1_macro,
           t.accuracy AS test_accuracy, t.f1_macro AS test_f1_macro
    FROM sizes LEFT JOIN ({_FOLD_SUMMARIES}) USING (run_id, model)
    LEFT JOIN (FROM splits WHERE split = 'valid') v USING (run_id, model)
    LEFT JOIN (FROM splits WHERE split = 'test') t USING (run_id, model)
"""


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each run by validation accuracy."""
    return prediction_log.run_rankings(_read_prediction_log(spark, data_dir))


MODEL_RANKS_SQL = f"{SCORED_PREDICTIONS} {_RANKINGS}"


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each model ranks first in a run, and its mean test accuracy in those runs."""
    return prediction_log.leaderboard(_read_prediction_log(spark, data_dir))


LEADERBOARD_SQL = f"""{SCORED_PREDICTIONS}
    SELECT model, count(*) AS run_count, count(*) FILTER (model_rank = 1) AS win_count,
           avg(valid_accuracy) AS mean_valid_accuracy, avg(test_accuracy) AS mean_test_accuracy,
           avg(test_accuracy) FILTER (model_rank = 1) AS winner_test_accuracy
    FROM ({_RANKINGS}) GROUP BY model
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the SVM and the random forest agree and misclassify the same samples."""
    return prediction_log.agreement(_read_prediction_log(spark, data_dir))


MODEL_AGREEMENT_SQL = f"""{SCORED_PREDICTIONS},
    pairs AS (
        SELECT run_id, split, s.actual = s.predicted AS svm, f.actual = f.predicted AS forest,
               s.predicted = f.predicted AS alike
        FROM scored s JOIN scored f USING (run_id, split, sample_id) WHERE s.model = 'SVM' AND f.model = 'RandomForest')
    SELECT run_id, split, count(*) AS pair_count, count(*) FILTER (svm AND forest) AS both_right,
           count(*) FILTER (svm AND NOT forest) AS only_svm_right,
           count(*) FILTER (forest AND NOT svm) AS only_forest_right,
           count(*) FILTER (NOT svm AND NOT forest) AS both_wrong, avg(alike::INT) AS agreement
    FROM pairs GROUP BY ALL
"""


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's five most frequently confused class pairs on the test set."""
    return prediction_log.top_confusions(_read_prediction_log(spark, data_dir))


TOP_CONFUSIONS_SQL = f"""{SCORED_PREDICTIONS},
    cells AS (SELECT model, actual, predicted, count(*) AS n FROM scored WHERE split = 'test' GROUP BY ALL),
    totals AS (SELECT model, actual, sum(n) AS total FROM cells GROUP BY ALL)
    SELECT model, (row_number() OVER (PARTITION BY model ORDER BY n DESC, actual, predicted))::INT AS position,
           actual, predicted, n AS error_count, n / total AS share_of_actual
    FROM cells JOIN totals USING (model, actual) WHERE actual != predicted QUALIFY position <= 5
"""


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")
