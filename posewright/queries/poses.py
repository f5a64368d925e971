"""Queries on the detection log: per-pose geometry, the feature table, and per-class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posewright.operators import features, profiles
from posewright.operators.poses import (
    complete_poses,
    first_poses,
    deduplicate_detections,
)
from posewright.operators.samples import assemble_features
from posewright.plans import monitoring, upsert
from posewright.runtime.shaping import ensure_parallelism
from posewright.runtime.storage import scratch_path
from posewright.skeleton import FEATURES, GEOMETRY_FEATURES
from posewright.sources.tables import read_joints, read_table

# The shoulder-hip-ankle angle on each side measures body straightness; the last triple is wrist-nose-wrist.
BODY_LINES = ((11, 23, 27), (12, 24, 28), (15, 0, 16))


def _sql_distance(a: int | str, b: int | str) -> str:
    return f"sqrt((x[{a} + 1] - x[{b} + 1]) ** 2 + (y[{a} + 1] - y[{b} + 1]) ** 2)"


def _sql_angle(a: int | str, b: int | str, c: int | str) -> str:
    norm_product = f"({_sql_distance(a, b)} * {_sql_distance(c, b)})"
    dot = " + ".join(
        f"({axis}[{a} + 1] - {axis}[{b} + 1]) * ({axis}[{c} + 1] - {axis}[{b} + 1])"
        for axis in "xy"
    )
    cosine = f"greatest(least(({dot}) / {norm_product}, 1), -1)"
    return f"CASE WHEN {norm_product} = 0 THEN 0 WHEN {norm_product} > 0 THEN degrees(acos({cosine})) END"


def _sql_pose_measurements(detections_sql: str) -> str:
    """Build the CTEs ending in ``measured``: each complete pose in ``detections_sql`` with all derived features."""
    coordinates = ", ".join(
        f"[CASE WHEN isfinite(p.{field}) THEN p.{field} END FOR p IN poses[1]] AS {field}"
        for field in ("x", "y", "z", "visibility")
    )
    per_side_exprs = "".join(
        f"""{_sql_angle(11 + i, 13 + i, 15 + i)} AS angle_{side}_elbow,
            {_sql_angle(13 + i, 11 + i, 23 + i)} AS angle_{side}_shoulder,
            {_sql_angle(11 + i, 23 + i, 25 + i)} AS angle_{side}_hip,
            {_sql_angle(23 + i, 25 + i, 27 + i)} AS angle_{side}_knee,
            {_sql_distance(11 + i, 13 + i)} AS {side}_upper_arm, {_sql_distance(13 + i, 15 + i)} AS {side}_lower_arm,
            {_sql_distance(23 + i, 25 + i)} AS {side}_thigh, {_sql_distance(25 + i, 27 + i)} AS {side}_calf,
            {side}_upper_arm / ({side}_lower_arm + 1e-6) AS {side}_arm_ratio,
            {side}_thigh / ({side}_calf + 1e-6) AS {side}_leg_ratio,"""
        for i, side in enumerate(("left", "right"))
    )
    return f"""
        WITH points AS (
            SELECT detection_id, string_split(filepath, '/')[-1] AS filename, filepath, label, detected_at,
                   {coordinates}
            FROM ({detections_sql}) WHERE len(poses[1]) = 33),
        framed AS (
            SELECT *, {per_side_exprs}
                   (x[24] + x[25]) / 2 AS hip_x, (y[24] + y[25]) / 2 AS hip_y,
                   (x[12] + x[13]) / 2 AS shoulder_x, (y[12] + y[13]) / 2 AS shoulder_y,
                   sqrt((hip_x - shoulder_x) ** 2 + (hip_y - shoulder_y) ** 2) AS torso_len,
                   CASE WHEN torso_len < 1e-6 THEN 1 ELSE torso_len END AS body_scale,
                   {_sql_distance(11, 12)} AS shoulder_width, {_sql_distance(23, 24)} AS hip_width,
                   shoulder_width / (hip_width + 1e-6) AS shoulder_hip_ratio
            FROM points),
        normalized AS (
            SELECT *, [{', '.join(GEOMETRY_FEATURES)}] AS geometry,
                   [[(x[i] - hip_x) / body_scale, (y[i] - hip_y) / body_scale, z[i] / body_scale, visibility[i]]
                    FOR i IN range(1, 34)] AS landmarks
            FROM framed),
        measured AS (SELECT *, flatten(landmarks) || geometry AS features FROM normalized)
    """


_ALL_POSES = _sql_pose_measurements(
    "SELECT DISTINCT ON (detection_id) * FROM pose_detections"
)
_LATEST_POSES = _sql_pose_measurements(
    "SELECT DISTINCT ON (filepath) * FROM pose_detections ORDER BY filepath, detected_at DESC, detection_id DESC"
)


def first_pose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pose of each detection that has at least one."""
    return deduplicate_detections(
        first_poses(read_table(spark, data_dir, "pose_detections"))
    )


FIRST_POSE_SQL = """
    SELECT DISTINCT ON (detection_id) detection_id, filepath, len(poses)::INT AS pose_count,
           len(poses[1])::INT AS landmark_count, poses[1] AS pose
    FROM pose_detections WHERE len(poses) > 0
"""


def point_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2D distance between every pair of named joints in each pose."""
    return features.joint_distances(
        deduplicate_detections(_read_poses(spark, data_dir)),
        read_joints(spark, data_dir),
    )


JOINT_DISTANCES_SQL = f"""{_ALL_POSES}
    SELECT detection_id, a.joint_name AS joint_a, b.joint_name AS joint_b,
           {_sql_distance('a.landmark', 'b.landmark')} AS distance
    FROM points, body_joints a JOIN body_joints b ON (a.landmark, a.joint_name) < (b.landmark, b.joint_name)
"""


def vertex_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``BODY_LINES`` angles for each pose."""
    return features.vertex_angles(
        deduplicate_detections(_read_poses(spark, data_dir)), BODY_LINES
    )


BODY_LINE_ANGLES_SQL = f"""{_ALL_POSES}
    SELECT detection_id, a, b, c, {_sql_angle('a', 'b', 'c')} AS angle
    FROM points, (VALUES {', '.join(map(str, BODY_LINES))}) triples(a, b, c)
"""


def body_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centre and body scale of each pose."""
    return deduplicate_detections(features.body_frames(_read_poses(spark, data_dir)))


BODY_FRAME_SQL = f"""{_ALL_POSES}
    SELECT detection_id, hip_x, hip_y, shoulder_x, shoulder_y, torso_len, body_scale FROM measured
"""


def normalize_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre landmarks on the hip midpoint and scale them by torso length so that poses are comparable."""
    return features.normalized_landmarks(
        deduplicate_detections(_read_poses(spark, data_dir))
    )


NORMALIZED_LANDMARKS_SQL = f"""{_ALL_POSES}
    SELECT detection_id, landmark::INT AS landmark, point[1] AS x, point[2] AS y, point[3] AS z, point[4] AS vis
    FROM (SELECT detection_id, unnest(range(33)) AS landmark, unnest(landmarks) AS point FROM measured)
"""


def flatten_landmarks(
    spark: SparkSession, data_dir: str, *, named: bool = False
) -> DataFrame:
    """Return the 132 normalised landmark values of each pose."""
    flatten = features.landmark_columns if named else features.landmark_vectors
    return flatten(deduplicate_detections(_read_poses(spark, data_dir)))


LANDMARK_VECTORS_SQL = (
    f"{_ALL_POSES} SELECT detection_id, flatten(landmarks) AS features FROM measured"
)


def joint_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight joint angles of each pose."""
    return deduplicate_detections(features.joint_angles(_read_poses(spark, data_dir)))


JOINT_ANGLES_SQL = f"""{_ALL_POSES}
    SELECT detection_id, angle_left_elbow, angle_right_elbow, angle_left_shoulder, angle_right_shoulder,
           angle_left_hip, angle_right_hip, angle_left_knee, angle_right_knee
    FROM measured
"""


def segment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven body segment lengths of each pose."""
    return deduplicate_detections(
        features.segment_lengths(_read_poses(spark, data_dir))
    )


SEGMENT_LENGTHS_SQL = f"""{_ALL_POSES}
    SELECT detection_id, shoulder_width, hip_width, torso_len, left_upper_arm, left_lower_arm, right_upper_arm,
           right_lower_arm, left_thigh, left_calf, right_thigh, right_calf
    FROM measured
"""


def body_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five body ratios of each pose."""
    return deduplicate_detections(features.body_ratios(_read_poses(spark, data_dir)))


BODY_RATIOS_SQL = f"""{_ALL_POSES}
    SELECT detection_id, shoulder_hip_ratio, left_arm_ratio, right_arm_ratio, left_leg_ratio, right_leg_ratio
    FROM measured
"""


def pose_feature_table(
    spark: SparkSession, data_dir: str, *, named: bool = False
) -> DataFrame:
    """Compute all 148 features of each detection without reading any images."""
    derive_features = features.feature_columns if named else features.feature_vectors
    return derive_features(
        features.poses_with_metadata(read_table(spark, data_dir, "pose_detections"))
    )


POSE_FEATURES_SQL = f"{_ALL_POSES} SELECT detection_id, filename, filepath, label, features FROM measured"


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the detection log into a stored feature table in monthly arrival batches, and return the table."""
    table = upsert.feature_store(spark, scratch_path(spark, "feature-store"))
    for batch in upsert.monthly_batches(read_table(spark, data_dir, "pose_detections")):
        upsert.merge_detections(table, batch)
    return assemble_features(table.read(), FEATURES)


CURRENT_FEATURES_SQL = f"""{_LATEST_POSES}
    SELECT filename, filepath, label, detection_id, detected_at, features FROM measured
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly per-feature drift of detected poses against the labelled rows of the feature table."""
    training_df = assemble_features(
        ensure_parallelism(read_table(spark, data_dir, "pose_features")), FEATURES
    )
    return monitoring.monthly_drift(
        training_df, read_table(spark, data_dir, "pose_detections")
    )


FEATURE_DRIFT_SQL = f"""{_ALL_POSES},
    vectors AS (
        SELECT date_trunc('month', make_timestamp(epoch_us(detected_at)))::DATE AS month, features FROM measured
        UNION ALL
        SELECT NULL, [{', '.join(FEATURES)}] FROM pose_features WHERE label IS NOT NULL),
    cells AS (
        SELECT month, feature, CASE WHEN isfinite(value) THEN value END AS value
        FROM (SELECT month, unnest({list(FEATURES)}) AS feature, unnest(features) AS value FROM vectors)),
    sides AS (
        SELECT m.month, feature, value, c.month IS NULL AS trained
        FROM (SELECT DISTINCT month FROM vectors WHERE month IS NOT NULL) m, cells c
        WHERE c.month IS NULL OR c.month = m.month),
    gaps AS (
        SELECT *, abs(
            count(value) FILTER (trained) OVER upto / nullif(count(value) FILTER (trained) OVER whole, 0)
            - count(value) FILTER (NOT trained) OVER upto / nullif(count(value) FILTER (NOT trained) OVER whole, 0)
        ) AS gap
        FROM sides
        WINDOW whole AS (PARTITION BY month, feature), upto AS (PARTITION BY month, feature ORDER BY round(value, 5)))
    SELECT month, feature, count(value) FILTER (trained) AS train_count,
           count(value) FILTER (NOT trained) AS value_count,
           count(*) FILTER (NOT trained AND value IS NULL) AS missing_count,
           avg(value) FILTER (trained) AS train_mean, avg(value) FILTER (NOT trained) AS month_mean,
           max(gap) AS distance, distance > 1.63 * sqrt(1 / train_count + 1 / value_count) AS drifted
    FROM gaps GROUP BY month, feature
"""


def class_geometry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class summary statistics for the angles, lengths and ratios."""
    return profiles.geometry_profile(read_table(spark, data_dir, "pose_detections"))


GEOMETRY_PROFILE_SQL = f"""{_LATEST_POSES}
    SELECT label, feature, count(value) AS value_count, avg(value) AS mean_value, stddev_pop(value) AS std_value,
           min(value) AS min_value, max(value) AS max_value
    FROM (SELECT label, unnest({list(GEOMETRY_FEATURES)}) AS feature, unnest(geometry) AS value FROM measured)
    WHERE label IS NOT NULL GROUP BY ALL
"""


def class_mean_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean position and visibility of each landmark per class."""
    return profiles.mean_skeleton(
        read_table(spark, data_dir, "pose_detections"), read_joints(spark, data_dir)
    )


MEAN_SKELETON_SQL = f"""{_LATEST_POSES}
    SELECT label, place::INT AS landmark, joint_name, count(*) AS pose_count, avg(point[1]) AS mean_x,
           avg(point[2]) AS mean_y, avg(point[3]) AS mean_z, avg(point[4]) AS mean_vis
    FROM (SELECT label, unnest(range(33)) AS place, unnest(landmarks) AS point FROM measured)
    LEFT JOIN body_joints ON place = body_joints.landmark
    WHERE label IS NOT NULL GROUP BY label, place, joint_name
"""


def _read_poses(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_poses(
        read_table(spark, data_dir, "pose_detections").selectExpr(
            "detection_id", "poses"
        )
    )
