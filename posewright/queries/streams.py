"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posewright.operators.samples import assemble_features
from posewright.queries.evaluation import SCORED_PREDICTIONS, sql_scores
from posewright.runtime.shaping import ensure_parallelism
from posewright.runtime.storage import scratch_path
from posewright.skeleton import FEATURES
from posewright.sources.tables import read_classes, read_table, stream_table
from posewright.streaming import poses, scores


def stream_image_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from a stream of images and return the feature table."""
    path = scratch_path(spark, "image-stream")
    files = stream_table(spark, data_dir, "image_files")
    detections = read_table(spark, data_dir, "pose_detections")
    poses.extract_images(
        files, detections, path, read_classes(spark, data_dir)
    ).awaitTermination()
    return assemble_features(poses.feature_table(spark, path).read(), FEATURES)


def stream_pose_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features from a stream of detections, writing each detection exactly once."""
    path = scratch_path(spark, "feature-stream")
    poses.derive_features(
        stream_table(spark, data_dir, "pose_detections"), path
    ).awaitTermination()
    return assemble_features(poses.feature_table(spark, path).read(), FEATURES)


def stream_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections with and without a pose, per day and class."""
    path = scratch_path(spark, "count-stream")
    poses.count_detections(
        stream_table(spark, data_dir, "pose_detections"), path
    ).awaitTermination()
    return poses.daily_count_table(spark, path).read()


DAILY_DETECTIONS_SQL = """
    SELECT (detected_at AT TIME ZONE 'UTC')::DATE AS detected_day, label,
           count(*) FILTER (len(poses[1]) = 33) AS with_pose,
           count(*) FILTER (len(poses[1]) IS DISTINCT FROM 33) AS without_pose
    FROM (SELECT DISTINCT ON (detection_id) * FROM pose_detections) GROUP BY ALL
"""


def stream_classify_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM on the feature table, then use it to classify each streamed detection."""
    path = scratch_path(spark, "class-stream")
    training_df = ensure_parallelism(read_table(spark, data_dir, "pose_features"))
    poses.classify_detections(
        stream_table(spark, data_dir, "pose_detections"), training_df, path
    ).awaitTermination()
    return poses.prediction_table(spark, path).read()


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the prediction stream into confusion matrix counts per run, model and split."""
    path = scratch_path(spark, "confusion-stream")
    scores.count_confusions(
        stream_table(spark, data_dir, "model_predictions"), path
    ).awaitTermination()
    return scores.confusion_table(spark, path).read()


CONFUSION_COUNTS_SQL = f"""{SCORED_PREDICTIONS}
    SELECT run_id, model, split, actual, predicted, count(*) AS sample_count FROM scored GROUP BY ALL
"""


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accuracy and macro-F1 from the prediction stream."""
    path = scratch_path(spark, "score-stream")
    scores.score_days(
        stream_table(spark, data_dir, "model_predictions"), path
    ).awaitTermination()
    return scores.daily_score_table(spark, path).read()


DAILY_SCORES_SQL = f"""{SCORED_PREDICTIONS}
    SELECT scored_day, model, split, sample_count, accuracy, f1_macro FROM {sql_scores('scored_day, model, split')}
"""
