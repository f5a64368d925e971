from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from posewright.functions import geometry
from posewright.functions.geometry import Point
from posewright.operators import features
from posewright.skeleton import ANGLES, FEATURES, LANDMARK_FEATURES
from posewright.sources.tables import read_table
from tests.builders import LANDMARK_TYPE, NAN, make_pose
from tests.comparing import rows_of

BODY_LANDMARKS = {
    11: (0.25, 0.25, 0, 1),
    12: (0.75, 0.25, 0, 1),
    23: (0.375, 0.75, 0, 1),
    24: (0.625, 0.75, 0, 1),
    0: (0.75, 0.5, 0.125, 0.5),
}


def compute_features(spark, *poses, landmark=LANDMARK_TYPE) -> list[dict]:
    poses_df = spark.createDataFrame(
        pa.table({"pose": pa.array(poses, pa.list_(landmark))})
    )
    return rows_of(features.feature_columns(poses_df))


def point(x, y) -> Point:
    return Point(f"double({x})", f"double({y})")


def test_distance_angle_and_ratio_match_known_values(spark):
    origin, unit_x = point(0, 0), point(1, 0)
    cases = {
        geometry.distance(origin, point(3, 4)): 5,
        geometry.angle(unit_x, origin, point(0, 1)): 90,
        geometry.angle(unit_x, origin, point(1, -1)): 45,
        geometry.angle(unit_x, origin, point(-1, 0)): 180,
        geometry.angle(origin, origin, point(-1, -1)): 0,
        geometry.angle(origin, origin, point("NULL", 1)): None,
        geometry.ratio("0.5D", "0D"): 500_000,
    }
    assert list(spark.range(1).selectExpr(*cases).first()) == pytest.approx(
        list(cases.values())
    )


def test_landmarks_are_centred_and_scaled_but_depth_is_only_scaled(spark):
    (row,) = compute_features(spark, make_pose(0, BODY_LANDMARKS))
    assert [row[name] for name in LANDMARK_FEATURES[:4]] == [0.5, -0.5, 0.25, 0.5]
    assert row["torso_len"] == 0.5
    assert row["shoulder_hip_ratio"] == pytest.approx(1.999992)


def test_zero_length_torso_falls_back_to_unit_scale(spark):
    (row,) = compute_features(
        spark,
        make_pose(0, BODY_LANDMARKS | {11: BODY_LANDMARKS[23], 12: BODY_LANDMARKS[24]}),
    )
    assert (row["torso_len"], row["lm_0_x"], row["lm_0_z"]) == (0, 0.25, 0.125)


def test_missing_coordinate_nulls_only_dependent_features(spark):
    (row,) = compute_features(spark, make_pose(0, {15: (NAN, 0.5, 0.5, 0.5)}))
    assert {name for name, value in row.items() if value is None} == {
        "lm_15_x",
        "angle_left_elbow",
        "left_arm_ratio",
    }


def test_accepts_float32_landmarks_without_visibility(spark):
    xyz_type = pa.struct([(name, pa.float32()) for name in "xyz"])
    (row,) = compute_features(
        spark,
        [landmark[:3] for landmark in make_pose(0, BODY_LANDMARKS)],
        landmark=xyz_type,
    )
    assert [row[name] for name in LANDMARK_FEATURES[:4]] == [0.5, -0.5, 0.25, 1.0]


def test_positions_are_translation_and_scale_invariant_and_angles_are_rotation_invariant(
    spark,
):
    original = np.array(make_pose(1))
    scaled_and_shifted = original * (3, 3, 3, 1) + (5, -2, 0, 0)
    rotated = np.c_[original[:, :2] @ [[0.6, 0.8], [-0.8, 0.6]], original[:, 2:]]
    a, b, c = compute_features(
        spark,
        *(list(map(tuple, pose)) for pose in (original, scaled_and_shifted, rotated)),
    )
    assert [b[name] for name in LANDMARK_FEATURES] == pytest.approx(
        [a[name] for name in LANDMARK_FEATURES]
    )
    assert [c[name] for name in ANGLES] == pytest.approx([a[name] for name in ANGLES])
    assert b["shoulder_width"] == pytest.approx(3 * a["shoulder_width"])


def test_output_columns_match_feature_table(spark, tiny_dir):
    poses_df = read_table(spark, tiny_dir, "pose_detections").selectExpr(
        "get(poses, 0) AS pose"
    )
    assert (
        features.feature_columns(poses_df).columns
        == read_table(spark, tiny_dir, "pose_features").columns[3:]
    )
    assert features.landmark_columns(poses_df).columns == list(FEATURES[:132])
