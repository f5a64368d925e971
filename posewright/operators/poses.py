"""Extract usable poses from the detection log, which may contain duplicate, stale and empty records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import quote
from posewright.skeleton import LANDMARK_COUNT

# True if the first element of ``poses`` has the expected number of landmarks, including null ones.
HAS_POSE = f"(array_size(get(poses, 0)) <=> {LANDMARK_COUNT})"


def deduplicate_detections(df: DataFrame) -> DataFrame:
    """Deduplicate by ``detection_id``. This triggers a shuffle, so call it where the rows are narrowest."""
    return df.dropDuplicates(["detection_id"])


def first_poses(detections: DataFrame) -> DataFrame:
    """Return the first pose of each non-empty detection, regardless of its landmark count."""
    return detections.where("array_size(poses) > 0").selectExpr(
        "detection_id",
        "filepath",
        "array_size(poses) AS pose_count",
        "array_size(get(poses, 0)) AS landmark_count",
        "get(poses, 0) AS pose",
    )


def complete_poses(detections: DataFrame) -> DataFrame:
    """Keep detections whose first pose is complete, replacing ``poses`` with that ``pose``."""
    return detections.where(HAS_POSE).selectExpr(
        "* EXCEPT (poses)", "get(poses, 0) AS pose"
    )


def flag_poses(detections: DataFrame) -> DataFrame:
    """Replace ``poses`` with a ``has_pose`` flag and the first ``pose`` (null unless complete), keeping all rows."""
    return detections.selectExpr(
        "* EXCEPT (poses)",
        f"{HAS_POSE} AS has_pose",
        f"if({HAS_POSE}, get(poses, 0), NULL) AS pose",
    )


def latest_detections(detections: DataFrame) -> DataFrame:
    """Return the latest detection per file with the columns of ``flag_poses``, breaking ties by highest ID.

    Partial aggregation runs before the shuffle, so files with many detections do not cause skew.
    Each column is aggregated separately so that unused pose data can be pruned before the shuffle.
    """
    flagged = flag_poses(detections)
    value_cols = [quote(name) for name in flagged.columns if name != "filepath"]
    return flagged.groupBy("filepath").agg(
        *(
            F.expr(f"max_by({name}, struct(detected_at, detection_id)) AS {name}")
            for name in value_cols
        )
    )
