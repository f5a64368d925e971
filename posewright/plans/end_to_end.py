"""End-to-end pipeline: extract a feature CSV from labelled images, then train and rank the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from posewright.models.learner import Learner
from posewright.models.training import LEARNERS
from posewright.operators.images import Classes
from posewright.operators.metrics import rank_models
from posewright.operators.outcomes import PoseSource
from posewright.plans.comparison import train_and_compare
from posewright.plans.extraction import extract
from posewright.skeleton import DEFAULT_CLASSES
from posewright.sources.image_folders import Roots, list_image_folders


def summarize_folders(
    spark: SparkSession,
    roots: Roots,
    poses: PoseSource,
    output_dir: str,
    classes: Classes = DEFAULT_CLASSES,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Run ``summarize_images`` on the class folders under one or more dataset roots."""
    return summarize_images(
        list_image_folders(spark, roots, classes), poses, output_dir, classes, learners
    )


def summarize_images(
    files: DataFrame,
    poses: PoseSource,
    output_dir: str,
    classes: Classes = DEFAULT_CLASSES,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Write ``features``, ``failures`` and ``summary`` to ``output_dir``; return the ranked summary and image counts.

    The extraction and training jobs share data only through the feature CSV.
    """
    extraction = extract(
        files, poses, f"{output_dir}/features", classes, f"{output_dir}/failures"
    )
    counts = extraction.counts().first()
    summary = train_and_compare(
        files.sparkSession, f"{output_dir}/features", f"{output_dir}/summary", learners
    ).summary
    return rank_models(
        summary.selectExpr(
            "*",
            f"{counts.valid_images}L AS valid_images",
            f"{counts.failed_images}L AS failed_images",
        )
    )
