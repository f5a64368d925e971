"""Streaming confusion counts and daily scores over the prediction log, updated as late data arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from posewright.functions.sql import utc_day
from posewright.operators import metrics
from posewright.operators.prediction_log import PREDICTION_KEY
from posewright.sources.stored_table import StoredTable
from posewright.streaming.sinks import write_tables

_RUN_KEY = ("run_id", "model", "split")
_DAY_KEY = ("scored_day", "model", "split")


def confusion_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, f"{path}/confusion_counts", (*_RUN_KEY, "actual", "predicted")
    )


def daily_score_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, f"{path}/daily_scores", _DAY_KEY)


def count_confusions(
    predictions_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert confusion counts by run, model and split into ``confusion_table``. Each batch writes only changed rows."""
    outputs = {
        confusion_table(
            predictions_df.sparkSession, path
        ): lambda updates_df: updates_df
    }
    return write_tables(
        _running_counts(predictions_df, _RUN_KEY), path, outputs, interval
    )


def score_days(
    predictions_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each model's accuracy and macro-F1 by UTC day and split into ``daily_score_table``.

    Scores are not additive, so the confusion counts are also stored and used to recompute the
    scores for each day affected by a batch.
    """
    spark = predictions_df.sparkSession
    counts_table = StoredTable(
        spark, f"{path}/daily_confusion_counts", (*_DAY_KEY, "actual", "predicted")
    )

    def recompute_scores(updates_df: DataFrame) -> DataFrame:
        affected_df = counts_table.read().join(
            updates_df.selectExpr(*_DAY_KEY), list(_DAY_KEY), "left_semi"
        )
        return metrics.scores(affected_df, _DAY_KEY).drop("class_count")

    counts_df = _running_counts(
        predictions_df.selectExpr("*", f"{utc_day('scored_at')} AS scored_day"),
        _DAY_KEY,
    )
    outputs = {
        counts_table: lambda updates_df: updates_df,
        daily_score_table(spark, path): recompute_scores,
    }
    return write_tables(counts_df, path, outputs, interval)


def _running_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return metrics.confusion_counts(
        df.where(metrics.IS_SCORED).dropDuplicates(list(PREDICTION_KEY)), group_cols
    )
