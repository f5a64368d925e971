"""Monitoring job: measure feature drift between the training data and detected poses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from posewright.functions.sql import utc_month
from posewright.operators.drift import feature_drift
from posewright.operators.features import feature_vectors
from posewright.operators.poses import complete_poses, deduplicate_detections
from posewright.operators.samples import filter_labelled, project_features
from posewright.skeleton import FEATURES


def monthly_drift(
    train_df: DataFrame, detections: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``feature_drift`` between labelled training samples and the complete poses detected in each UTC month.

    The samples may use any subset of the pose ``features``. Detections are deduplicated and need not have a label.
    """
    poses = complete_poses(detections).selectExpr(
        "detection_id", f"{utc_month('detected_at')} AS month", "pose"
    )
    observed_df = project_features(
        feature_vectors(deduplicate_detections(poses)), FEATURES, features
    )
    return feature_drift(
        filter_labelled(train_df), observed_df, "month", features
    ).withColumnRenamed("period_mean", "month_mean")
