"""Queries that write, validate and read feature CSVs, and load them into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posewright.functions.sql import names
from posewright.operators.samples import assemble_features
from posewright.plans.loading import load_feature_files
from posewright.runtime.shaping import ensure_parallelism
from posewright.runtime.storage import scratch_path
from posewright.skeleton import FEATURES, IDENTITY_COLUMNS
from posewright.sources import feature_csv
from posewright.sources.csv_output import write_csv
from posewright.sources.tables import read_table


def export_features(spark: SparkSession, data_dir: str, csv_path: str) -> DataFrame:
    """Write the feature table as CSV, identity columns first, and return a DataFrame that reads the output."""
    features_df = ensure_parallelism(read_table(spark, data_dir, "pose_features"))
    return write_csv(
        features_df.selectExpr(
            *IDENTITY_COLUMNS, f"* EXCEPT ({names(IDENTITY_COLUMNS)})"
        ),
        csv_path,
    )


def write_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after a lossless CSV round trip."""
    return assemble_features(
        export_features(spark, data_dir, scratch_path(spark, "features"))
    )


def validate_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feature CSV is valid for training, with the reason for any rejection."""
    return feature_csv.validation_report(_parse_feature_files(spark, data_dir))


def read_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature cell in the valid CSVs as a numeric value."""
    return feature_csv.typed_cells(_parse_feature_files(spark, data_dir))


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSVs into one stored table of pose features, report rejected files, and return the table."""
    output_dir = scratch_path(spark, "loaded")
    loaded_df = load_feature_files(
        _parse_feature_files(spark, data_dir),
        f"{output_dir}/table",
        f"{output_dir}/refused",
    )
    return assemble_features(loaded_df, FEATURES)


def _parse_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_csv.parse_contents(
        ensure_parallelism(read_table(spark, data_dir, "feature_csv_files"))
    )
