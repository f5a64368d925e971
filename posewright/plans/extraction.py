"""Extraction job: convert labelled images to a feature CSV and report failed images separately."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from posewright.operators import images, outcomes
from posewright.operators.features import feature_columns
from posewright.operators.images import Classes
from posewright.operators.outcomes import PoseSource
from posewright.plans.reporting import write_reports
from posewright.runtime.storage import literal_path, materialize_columns
from posewright.skeleton import DEFAULT_CLASSES, IDENTITY_COLUMNS
from posewright.sources.csv_output import write_csv
from posewright.sources.image_folders import Roots, list_image_folders


@dataclass(frozen=True)
class Extraction:
    """Extraction result: ``features`` reads the output CSV, and ``outcomes`` holds each candidate image's status."""

    features: DataFrame
    outcomes: DataFrame

    def counts(self) -> DataFrame:
        return outcomes.count_outcomes(self.outcomes).drop("ignored_files")

    def report(self, csv_path: str) -> Extraction:
        """Write the outcome counts and the first failed images next to the feature CSV."""
        write_reports(
            csv_path,
            {
                "counts": self.counts(),
                "first_failures": outcomes.first_failures(self.outcomes),
            },
        )
        return self


def extract_folders(
    spark: SparkSession,
    roots: Roots,
    poses: PoseSource,
    csv_path: str,
    classes: Classes = DEFAULT_CLASSES,
    failures_path: str | None = None,
) -> Extraction:
    """Extract features from the class folders under one or more dataset roots."""
    return extract(
        list_image_folders(spark, roots, classes),
        poses,
        csv_path,
        classes,
        failures_path,
    )


def extract(
    files: DataFrame,
    poses: PoseSource,
    csv_path: str,
    classes: Classes = DEFAULT_CLASSES,
    failures_path: str | None = None,
) -> Extraction:
    """Write the 151-column feature CSV and, optionally, a CSV of failed images with their failure reasons.

    The outcomes are materialized first, so each image is decoded once regardless of the number of outputs.
    """
    outcomes_df = materialize_columns(
        outcomes.image_outcomes(images.candidates(files, classes), poses)
    )
    valid_df = outcomes_df.where("status = 'ok'").selectExpr(*IDENTITY_COLUMNS, "pose")
    features_df = write_csv(feature_columns(valid_df), csv_path)
    if failures_path:
        write_csv(failed_images(outcomes_df), failures_path)
    return Extraction(features_df, outcomes_df).report(csv_path)


def partition_by_outcome(
    files: DataFrame, poses: PoseSource, path: str, classes: Classes = DEFAULT_CLASSES
) -> DataFrame:
    """Write the candidates to ``outcome=valid`` and ``outcome=failed`` partitions at ``path`` and read them back."""
    outcomes_df = outcomes.image_outcomes(
        images.candidates(files, classes), poses
    ).selectExpr(
        "filepath",
        "label",
        "status",
        "pose",
        "if(status = 'ok', 'valid', 'failed') AS outcome",
    )
    outcomes_df.write.partitionBy("outcome").parquet(path)
    return files.sparkSession.read.schema(outcomes_df.schema).parquet(
        literal_path(path)
    )


def failed_images(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.where("status != 'ok'").selectExpr("filepath", "label", "status")
