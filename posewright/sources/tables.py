"""Readers for Parquet tables stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posewright.runtime.storage import is_file, literal_path

POSE_TYPE = "array<struct<x: double, y: double, z: double, visibility: double>>"

SCHEMAS = {
    "pose_classes": "label string, class_position int",
    "body_joints": "joint_name string, landmark int",
    "image_files": "filepath string, modified_at timestamp, content binary",
    "pose_detections": (
        "detection_id bigint, filepath string, label string, detected_at timestamp, received_at timestamp, "
        f"poses array<{POSE_TYPE}>"
    ),
    "feature_csv_files": "csv_path string, content string",
    "model_predictions": (
        "run_id bigint, model string, sample_id bigint, split string, fold int, actual string, predicted string, "
        "scored_at timestamp"
    ),
}

# Classes and joints are config tables inlined into query plans; exceeding this limit indicates bad input.
MAX_SETTING_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. The detections schema is inferred from the files because landmark visibility is optional."""
    reader = (
        spark.read.schema(SCHEMAS[name])
        if name in SCHEMAS and name != "pose_detections"
        else spark.read
    )
    return reader.parquet(f"{literal_path(data_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files in its directory."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, so match a single file with a glob.
    table_pattern = (
        f"{{{name}}}" if is_file(spark, f"{data_dir}/{name}.parquet") else name
    )
    return reader.parquet(f"{literal_path(data_dir)}/{table_pattern}.parquet")


def read_classes(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Return a mapping from class label to its directory's position in the read order."""
    return _read_setting(spark, data_dir, "pose_classes")


def read_joints(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Return a mapping from joint name to landmark index."""
    return _read_setting(spark, data_dir, "body_joints")


def _read_setting(spark: SparkSession, data_dir: str, name: str) -> dict:
    rows = read_table(spark, data_dir, name).take(MAX_SETTING_ROWS + 1)
    if len(rows) > MAX_SETTING_ROWS:
        raise ValueError(f"{name} has more than {MAX_SETTING_ROWS} rows.")
    return {key: value for key, value in rows}
