"""Dataset and per-class profiling for exploratory analysis before training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import quote, text, string_literals
from posewright.operators.features import geometry_vectors, normalized_landmarks
from posewright.operators.poses import latest_detections
from posewright.operators.samples import (
    EXPLODE_FEATURES,
    feature_names,
    assemble_features,
    filter_labelled,
)
from posewright.skeleton import GEOMETRY_FEATURES, JOINTS, LANDMARK_FIELDS

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def dataset_profile(table: DataFrame) -> DataFrame:
    """Return one row with the sample, class, feature and missing-value counts of a feature table."""
    null_counts = assemble_features(table).selectExpr(
        "label", "size(features) - size(array_compact(features)) AS gaps"
    )
    return null_counts.selectExpr(
        "count(*) AS sample_count",
        "count(label) AS labelled_count",
        "count(DISTINCT label) AS class_count",
        f"{len(feature_names(table))}L AS feature_count",
        "coalesce(sum(gaps), 0) AS missing_cells",
        "count_if(gaps > 0) AS incomplete_rows",
    )


def class_distribution(table: DataFrame) -> DataFrame:
    """Count the samples per label and rank the classes by descending size."""
    counts = (
        filter_labelled(table).groupBy("label").agg(F.expr("count(*) AS sample_count"))
    )
    return counts.selectExpr(
        "*", "row_number() OVER (ORDER BY sample_count DESC, label) AS position"
    )


def feature_quantiles(
    table: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute approximate quantiles of every feature per class.

    Each feature is aggregated separately and unpivoted afterwards, so tasks hold one group of sketches
    per class. Grouping by class and feature would make Spark fall back to sort-based aggregation of all values.
    """
    features = feature_names(table)
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches_sql = ", ".join(
        f"struct(count({value}) AS n, percentile_approx({value}, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS found)"
        for value in (f"nanvl(double({quote(name)}), NULL)" for name in features)
    )
    per_class = (
        filter_labelled(table)
        .groupBy("label")
        .agg(F.expr(f"array({sketches_sql}) AS sketches"))
    )
    return per_class.selectExpr(
        "label", "posexplode(sketches) AS (place, sketch)"
    ).selectExpr(
        "label",
        f"array({string_literals(features)})[place] AS feature",
        "sketch.n AS value_count",
        *(
            f"sketch.found[{i}] AS p{percentile:02d}"
            for i, percentile in enumerate(percentiles)
        ),
    )


def geometry_profile(detections: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each angle, length and ratio per class."""
    vectors = geometry_vectors(_latest_labelled_poses(detections))
    values = vectors.selectExpr("label", EXPLODE_FEATURES)
    stats = values.groupBy("label", "place").agg(
        F.expr(f"array({string_literals(GEOMETRY_FEATURES)})[place] AS feature"),
        F.expr("count(value) AS value_count"),
        F.expr("avg(value) AS mean_value"),
        F.expr("stddev_pop(value) AS std_value"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    return stats.drop("place")


def mean_skeleton(
    detections: DataFrame, joints: Mapping[str, int] = JOINTS
) -> DataFrame:
    """Compute the mean normalised position and visibility of each landmark per class."""
    joint_names = {index: name for name, index in sorted(joints.items(), reverse=True)}
    joint_names_sql = ", ".join(
        f"{index}, {text(name)}" for index, name in joint_names.items()
    )
    landmarks = normalized_landmarks(_latest_labelled_poses(detections))
    return landmarks.groupBy("label", "landmark").agg(
        F.expr(
            f"cast(map({joint_names_sql}) AS map<int, string>)[landmark] AS joint_name"
        ),
        F.expr("count(*) AS pose_count"),
        *(F.expr(f"avg({field}) AS mean_{field}") for field in LANDMARK_FIELDS),
    )


def _latest_labelled_poses(detections: DataFrame) -> DataFrame:
    return (
        filter_labelled(latest_detections(detections))
        .where("has_pose")
        .selectExpr("label", "pose")
    )
