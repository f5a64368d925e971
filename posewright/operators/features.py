"""Compute geometric features from a ``pose`` column using only projections, with no shuffles or Python UDFs.

Each feature function replaces ``pose`` with its output and preserves the other input columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from posewright.functions import geometry
from posewright.functions.geometry import Point, finite_or_null
from posewright.functions.paths import extract_filename
from posewright.functions.sql import text
from posewright.operators.poses import complete_poses, deduplicate_detections
from posewright.operators.samples import expand_features
from posewright.skeleton import (
    ANGLES,
    FEATURES,
    GEOMETRY_FEATURES,
    JOINTS,
    LANDMARK_FEATURES,
    RATIOS,
    SEGMENTS,
)

_CENTRES = ("hip", "shoulder")


def _joint_point(name: str) -> Point:
    struct_col = "_frame" if name in _CENTRES else "_joints"
    return Point(f"{struct_col}.{name}_x", f"{struct_col}.{name}_y")


_ANGLES = {
    name: geometry.angle(*map(_joint_point, triple)) for name, triple in ANGLES.items()
}
_LENGTHS = {
    name: geometry.distance(*map(_joint_point, endpoints))
    for name, endpoints in SEGMENTS.items()
}
_RATIOS = {
    name: geometry.ratio(_LENGTHS[numer], _LENGTHS[denom])
    for name, (numer, denom) in RATIOS.items()
}
_GEOMETRY = f"array({', '.join((_ANGLES | _LENGTHS | _RATIOS)[name] for name in GEOMETRY_FEATURES)})"


def joint_distances(poses: DataFrame, joints: Mapping[str, int] = JOINTS) -> DataFrame:
    """Return one row per pair of named joints, with their distance. ``joint_a`` has the lower landmark index."""
    pairs = [
        f"struct({text(a)}, {text(b)}, {joints[a]}, {joints[b]})"
        for a, b in combinations(
            sorted(joints, key=lambda name: (joints[name], name)), 2
        )
    ]
    exploded = _explode_structs(
        poses, pairs, "joint_a: string, joint_b: string, a: int, b: int"
    )
    distance = geometry.distance(
        *(geometry.landmark_to_point(f"get(pose, {endpoint})") for endpoint in "ab")
    )
    return exploded.selectExpr("* EXCEPT (pose, a, b)", f"{distance} AS distance")


def vertex_angles(
    poses: DataFrame, triples: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per landmark triple (a, b, c), with the angle at b."""
    exploded = _explode_structs(
        poses,
        [f"struct({a:d}, {b:d}, {c:d})" for a, b, c in triples],
        "a: int, b: int, c: int",
    )
    angle = geometry.angle(
        *(geometry.landmark_to_point(f"get(pose, {vertex})") for vertex in "abc")
    )
    return exploded.selectExpr("* EXCEPT (pose)", f"{angle} AS angle")


def body_frames(poses: DataFrame) -> DataFrame:
    """Compute the hip and shoulder midpoints, the distance between them, and the normalisation scale."""
    centres = {
        f"{name}_{axis}": f"_frame.{name}_{axis}" for name in _CENTRES for axis in "xy"
    }
    return _derive_columns(
        poses, centres | {"torso_len": _LENGTHS["torso_len"], "body_scale": "_scale"}
    )


def joint_angles(poses: DataFrame) -> DataFrame:
    """Compute the elbow, shoulder, hip and knee angles."""
    return _derive_columns(poses, _ANGLES)


def segment_lengths(poses: DataFrame) -> DataFrame:
    """Compute the shoulder and hip widths, torso length and eight limb segment lengths, in image units."""
    return _derive_columns(poses, _LENGTHS)


def body_ratios(poses: DataFrame) -> DataFrame:
    """Compute the shoulder-to-hip ratio and each limb's upper-to-lower segment ratio."""
    return _derive_columns(poses, _RATIOS)


def normalized_landmarks(poses: DataFrame) -> DataFrame:
    """Return one row per landmark, centred on the hips and scaled by torso length. Depth is not centred."""
    exploded = _with_shared_geometry(poses).selectExpr(
        "*", "posexplode(pose) AS (landmark, point)"
    )
    exprs = (f"{expr} AS {name}" for name, expr in _normalized_point(poses).items())
    return exploded.selectExpr(
        "* EXCEPT (pose, _joints, _frame, _scale, point)", *exprs
    )


def landmark_vectors(poses: DataFrame) -> DataFrame:
    """Build a ``features`` array of the 132 normalised landmark values."""
    return _derive_columns(poses, {"features": _landmark_values_expr(poses)})


def geometry_vectors(poses: DataFrame) -> DataFrame:
    """Build a ``features`` array of the 16 angles, lengths and ratios."""
    return _derive_columns(poses, {"features": _GEOMETRY})


def feature_vectors(poses: DataFrame) -> DataFrame:
    """Build a ``features`` array of all 148 values. The array itself is null if ``pose`` is null."""
    return _derive_columns(
        poses, {"features": f"concat({_landmark_values_expr(poses)}, {_GEOMETRY})"}
    )


def landmark_columns(poses: DataFrame) -> DataFrame:
    """Return the normalised landmarks as columns ``lm_0_x`` to ``lm_32_vis``."""
    return expand_features(landmark_vectors(poses), LANDMARK_FEATURES)


def feature_columns(poses: DataFrame) -> DataFrame:
    """Return all 148 features as named columns."""
    return expand_features(feature_vectors(poses), FEATURES)


def poses_with_metadata(detections: DataFrame) -> DataFrame:
    """``(detection_id, filename, filepath, label, pose)`` once for each detection with a complete pose."""
    poses = deduplicate_detections(complete_poses(detections))
    return poses.selectExpr(
        "detection_id",
        f"{extract_filename('filepath')} AS filename",
        "filepath",
        "label",
        "pose",
    )


def _with_shared_geometry(poses: DataFrame) -> DataFrame:
    """Add the intermediate columns that many features share, so they are computed only once."""

    def to_struct_expr(points: Mapping[str, Point]) -> str:
        return f"struct({', '.join(f'{x} AS {name}_x, {y} AS {name}_y' for name, (x, y) in points.items())})"

    joints = {
        name: geometry.landmark_to_point(f"get(pose, {index})")
        for name, index in JOINTS.items()
    }
    centres = {
        name: geometry.midpoint(
            _joint_point(f"left_{name}"), _joint_point(f"right_{name}")
        )
        for name in _CENTRES
    }
    return (
        poses.selectExpr("*", f"{to_struct_expr(joints)} AS _joints")
        .selectExpr("*", f"{to_struct_expr(centres)} AS _frame")
        .selectExpr("*", f"{geometry.body_scale(_LENGTHS['torso_len'])} AS _scale")
    )


def _derive_columns(poses: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    exprs = (f"{expr} AS {name}" for name, expr in columns.items())
    return _with_shared_geometry(poses).selectExpr(
        "* EXCEPT (pose, _joints, _frame, _scale)", *exprs
    )


def _explode_structs(
    poses: DataFrame, structs: Sequence[str], schema: str
) -> DataFrame:
    return poses.selectExpr(
        "*", f"inline(cast(array({', '.join(structs)}) AS array<struct<{schema}>>))"
    )


def _normalized_point(poses: DataFrame) -> dict[str, str]:
    """Return SQL expressions for the four normalised values of ``point``. Visibility is 1 if not in the schema."""
    has_visibility = "visibility" in poses.schema["pose"].dataType.elementType.names
    point = geometry.landmark_to_point("point")
    centre = _joint_point("hip")
    return {
        "x": f"({point.x} - {centre.x}) / _scale",
        "y": f"({point.y} - {centre.y}) / _scale",
        "z": f"{finite_or_null('point.z')} / _scale",
        "vis": finite_or_null("point.visibility") if has_visibility else "1D",
    }


def _landmark_values_expr(poses: DataFrame) -> str:
    return f"flatten(transform(pose, point -> array({', '.join(_normalized_point(poses).values())})))"
