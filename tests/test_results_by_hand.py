"""Test queries against hand-computed results on a small synthetic dataset with ties, nulls and duplicates."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from posewright.queries import poses, preparation
from posewright.skeleton import FEATURES, JOINTS
from tests.builders import (
    DETECTIONS_SCHEMA,
    IMAGES_SCHEMA,
    NAN,
    PREDICTIONS_SCHEMA,
    day,
    table,
)
from tests.comparing import assert_rows

# Maps (run, model, split, fold) to each sample's actual and predicted label; "-" denotes null.
PREDICTION_LOG = {
    (1, "SVM", "cv", 0): "aa bb",
    (1, "SVM", "cv", 1): "aa ab bb ba a-",
    (1, "SVM", "cv", None): "ab",
    (1, "SVM", "valid", None): "aa ba",
    (1, "SVM", "test", None): "aa ab ba bb -a",
    (1, "RandomForest", "valid", None): "ab bb",
    (1, "RandomForest", "test", None): "aa aa ba bb -a",
    (2, "RandomForest", "cv", 3): "aA",
    (2, "RandomForest", "valid", None): "aa",
    (2, "Boost", "valid", None): "ab",
    (2, "SVM", "test", None): "ab ca",
}
SPLITS = ("cv", "valid", "test")


def make_upright_pose(shoulder_width: float, nose: tuple | None) -> list:
    """Build a pose with the hips centred at (1, 3) and a torso length of 2."""
    shoulders = {
        11: (1 - shoulder_width / 2, 1, 0, 1),
        12: (1 + shoulder_width / 2, 1, 0, 1),
    }
    return [
        nose,
        *(shoulders.get(landmark_idx, (1, 3, 0, 1)) for landmark_idx in range(1, 33)),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    predictions = [
        (
            run,
            model,
            1000 * SPLITS.index(split) + 10 * (9 if fold is None else fold) + i,
            split,
            fold,
            *pair,
            day(1),
        )
        for (run, model, split, fold), pairs in PREDICTION_LOG.items()
        for i, pair in enumerate(
            [None if label == "-" else label for label in token]
            for token in pairs.split()
        )
    ]
    detections = [
        (1, "p", "tree", day(2), day(2), [make_upright_pose(9, None)]),
        (2, "p", "tree", day(2), day(2), [make_upright_pose(1, (1, 0, 4, 0.5)), []]),
        (3, "q", "tree", day(1), day(1), [make_upright_pose(3, (3, 1, NAN, None))]),
        (4, "r", None, day(1), day(1), [make_upright_pose(7, None)]),
        (5, "s", "tree", day(1), day(1), [None]),
        (6, "t", "tree", day(1), day(1), []),
        (7, "u", "tree", day(1), day(1), None),
    ]
    image_paths = [
        "c/a.JPG",
        "c/.png",
        "_b.jpeg",
        "c/a.jpg.bak",
        "c/a_jpg",
        "c/a.png ",
        "c.png/notes",
    ]
    feature_columns = dict.fromkeys(FEATURES, [5.0] * 6) | {
        "lm_0_x": [1, 3, None, NAN, 7, 100],
        "lm_0_y": [None, NAN, None, None, 2, None],
    }
    paths = ["a/1", "a/2", "a/3", "a/4", "b", "c/1"]
    tables = {
        "model_predictions": table(predictions + predictions[::2], PREDICTIONS_SCHEMA),
        "pose_detections": table(detections + detections[1:3], DETECTIONS_SCHEMA),
        "image_files": table(
            [(image_path, day(1), None) for image_path in image_paths], IMAGES_SCHEMA
        ),
        "pose_features": pa.table(
            {"filepath": paths, "filename": paths, "label": [*"yXxyx", None]}
            | feature_columns
        ),
        "body_joints": pa.table(
            {"joint_name": list(JOINTS), "landmark": pa.array(JOINTS.values(), "int32")}
        ),
    }
    output_dir = tmp_path_factory.mktemp("by-hand")
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


NONE = (None,) * 4


def test_first_pose_per_detection(spark, folder):
    result_df = poses.first_pose(spark, folder).selectExpr(
        "* EXCEPT (pose)", "get(pose, 12).x"
    )
    expected = [
        (1, "p", 1, 33, 5.5),
        (2, "p", 2, 33, 1.5),
        (3, "q", 1, 33, 2.5),
        (4, "r", 1, 33, 4.5),
    ]
    assert_rows(result_df, [*expected, (5, "s", 1, None, None)])


def test_geometry_profile_uses_latest_detections(spark, folder):
    result_df = poses.class_geometry_profile(spark, folder).where(
        "feature IN ('shoulder_width', 'torso_len')"
    )
    assert_rows(
        result_df,
        [
            ("tree", "shoulder_width", 2, 2, 1, 1, 3),
            ("tree", "torso_len", 2, 2, 0, 2, 2),
        ],
    )


def test_mean_skeleton_uses_latest_detections(spark, folder):
    result_df = poses.class_mean_skeleton(spark, folder).where("landmark < 2")
    assert_rows(
        result_df,
        [
            ("tree", 0, "nose", 2, 0.5, -1.25, 2.0, 0.5),
            ("tree", 1, None, 2, 0.0, 0.0, 0.0, 1.0),
        ],
    )


def test_scaling_statistics_per_collection(spark, folder):
    result_df = preparation.collection_scaling_stats(spark, folder).where(
        "feature IN ('lm_0_x', 'lm_0_y')"
    )
    expected = [
        ("a", "lm_0_x", 2, 2, 2.0, 0.5**0.5, "ok"),
        ("a", "lm_0_y", 0, 4, None, None, "empty"),
        ("b", "lm_0_x", 1, 0, 7.0, 1.0, "constant"),
        ("b", "lm_0_y", 1, 0, 2.0, 1.0, "constant"),
    ]
    assert_rows(result_df, expected)
