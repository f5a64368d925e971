"""The command line: ``python -m posewright <command>``, with a command for each whole job."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from posewright.models.fitted import FittedModels
from posewright.models.learner import Learner
from posewright.models.training import LEARNERS, fit, with_settings
from posewright.operators.outcomes import PoseSource
from posewright.operators.pose_network import create_detector_factory
from posewright.plans.classification import classify_csv, classify_images
from posewright.plans.comparison import train_and_compare
from posewright.plans.end_to_end import summarize_folders
from posewright.plans.explanation import explain_features
from posewright.plans.extraction import extract_folders, failed_images
from posewright.plans.incremental import extract_resumably
from posewright.plans.monitoring import monthly_drift
from posewright.plans.reporting import logger, write_reports
from posewright.plans.resumable_comparison import compare_resumably
from posewright.plans.retraining import ModelStore, retrain_monthly
from posewright.plans.review import review_labels
from posewright.plans.tuning import Grid, tune
from posewright.plans.upsert import feature_store
from posewright.runtime.concurrency import FIT_MEMORY_SETTING
from posewright.runtime.session import build_session
from posewright.skeleton import DEFAULT_CLASSES
from posewright.sources.csv_output import write_csv
from posewright.sources.feature_csv import read_training_data
from posewright.sources.image_folders import list_image_folders, list_whole_roots

LEARNER_OPTIONS = {
    "max_fit_rows": "fit each classifier on a sample of N rows",
    "basis_rows": "approximate the SVM's kernel with N rows",
    "trees": "grow a forest of N trees",
    "groves": "grow a forest as N jobs, which gives the same trees on any cluster",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.WARNING if options.quiet else logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.fit_memory_mb:
        spark.conf.set(FIT_MEMORY_SETTING, options.fit_memory_mb)
    try:
        options.command(spark, options)
    except (FileNotFoundError, FileExistsError, ValueError) as refusal:
        raise SystemExit(f"error: {refusal}") from refusal


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn labelled image folders into a feature CSV."""
    poses = _resolve_pose_source(spark, options)
    if options.state:
        files = list_image_folders(spark, options.roots, options.classes)
        extraction = extract_resumably(
            files,
            poses,
            options.state,
            options.features,
            options.classes,
            images_per_step=options.images_per_step,
        )
    else:
        extraction = extract_folders(
            spark, options.roots, poses, options.features, options.classes
        )
    if options.failures:
        write_csv(failed_images(extraction.outcomes), options.failures)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the SVM and the forest on a feature CSV."""
    learners = _configure_learners(options)
    if options.state:
        samples = read_training_data(spark, options.features).samples
        compare_resumably(
            samples, "sample_id", options.state, options.summary, learners
        )
    else:
        train_and_compare(spark, options.features, options.summary, learners)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract, then compare."""
    learners = _configure_learners(options)
    summarize_folders(
        spark,
        options.roots,
        _resolve_pose_source(spark, options),
        options.output,
        options.classes,
        learners,
    )


def _fit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit both models on all labelled records of a feature CSV and save them."""
    data = read_training_data(spark, options.features)
    fit(data.samples, _configure_learners(options), features=data.features).save(
        options.models
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Try a grid of settings on a feature CSV and save each model's best."""
    data, (svm, forest) = read_training_data(
        spark, options.features
    ), _configure_learners(options, (Grid.svm, Grid.forest))
    grid = Grid(
        options.svm_costs, options.gamma_factors, options.max_depths, svm, forest
    )
    write_reports(
        options.models,
        {
            "candidates": tune(
                data.samples, "sample_id", options.models, grid, data.features
            )
        },
    )


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add whole months of detections to a stored feature table, refit, and promote a model that validates better."""
    detections = spark.read.parquet(options.detections)
    features = feature_store(spark, options.table)
    history = retrain_monthly(
        detections,
        features,
        ModelStore(spark, options.store),
        *_configure_learners(options),
    )
    write_reports(options.store, {"history": history.orderBy("month")})


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the records of a feature CSV whose label both models contradict."""
    review_labels(
        read_training_data(spark, options.features).samples,
        "sample_id",
        options.output,
        *_configure_learners(options),
    )


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rank the features of a feature CSV by how much the models rely on them."""
    data = read_training_data(spark, options.features)
    explained = explain_features(
        data.samples, "sample_id", data.features, *_configure_learners(options)
    )
    write_csv(explained.orderBy("position"), options.output)


def _drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare each month's detected poses with the labelled records of a feature CSV."""
    data = read_training_data(spark, options.features)
    drift = monthly_drift(
        data.samples, spark.read.parquet(options.detections), data.features
    )
    write_csv(drift.orderBy("month", drift.distance.desc(), "feature"), options.output)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify the records of a feature CSV with saved models."""
    write_csv(
        classify_csv(spark, options.features, FittedModels.load(spark, options.models)),
        options.output,
    )


def _classify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify all photos below some folders with saved models."""
    files = list_whole_roots(spark, options.roots)
    classify_images(
        files, _resolve_pose_source(spark, options), options.models, options.output
    )


def _configure_learners(
    options: argparse.Namespace, defaults: Sequence[Learner] = LEARNERS
) -> tuple[Learner, ...]:
    return with_settings(
        defaults, **{name: getattr(options, name) for name in LEARNER_OPTIONS}
    )


def _resolve_pose_source(
    spark: SparkSession, options: argparse.Namespace
) -> PoseSource:
    if options.detections:
        return spark.read.parquet(options.detections)
    return (
        create_detector_factory(spark, options.network)
        if options.network
        else pkgutil.resolve_name(options.detector)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="posewright",
        description="Pose features and classifier comparison on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="write the reports without printing them"
    )
    parser.add_argument(
        "--fit-memory-mb",
        type=int,
        metavar="N",
        help="memory for running fits on this machine",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function, **paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.strip("_"),
            help=function.__doc__,
            description=function.__doc__,
        )
        added.set_defaults(command=function)
        for name, purpose in paths.items():
            added.add_argument(f"--{name}", required=True, metavar="PATH", help=purpose)
        return added

    extract = command(_extract, features="feature CSV to write")
    extract.add_argument(
        "--failures", metavar="PATH", help="CSV of failed images to write"
    )
    train = command(
        _train, features="feature CSV to read", summary="summary CSV to write"
    )
    run = command(_run, output="folder for the feature, failure and summary CSVs")
    fits = command(
        _fit, features="feature CSV to read", models="folder to save the models in"
    )
    tunes = command(
        _tune,
        features="feature CSV to read",
        models="folder to save the best models in",
    )
    for name, kind in {
        "svm_costs": float,
        "gamma_factors": float,
        "max_depths": int,
    }.items():
        flag = f"--{name.replace('_', '-')}"
        tunes.add_argument(
            flag,
            nargs="+",
            type=kind,
            default=getattr(Grid, name),
            metavar="N",
            help="values to try",
        )
    command(
        _predict,
        features="feature CSV to read",
        models="folder of saved models",
        output="CSV to write",
    )
    classify = command(
        _classify,
        models="folder of saved models",
        output="new folder for predictions and failures",
    )
    log = "Parquet table of recorded detections"
    retrains = command(
        _retrain,
        detections=log,
        table="stored feature table",
        store="folder of promoted models",
    )
    reviews = command(
        _review, features="feature CSV to read", output="CSV of suspects to write"
    )
    explains = command(_explain, features="feature CSV to read", output="CSV to write")
    command(
        _drift, features="feature CSV to read", detections=log, output="CSV to write"
    )
    for learns in (train, run, fits, tunes, retrains, reviews, explains):
        for name, purpose in LEARNER_OPTIONS.items():
            learns.add_argument(
                f"--{name.replace('_', '-')}", type=int, metavar="N", help=purpose
            )
    extract.add_argument(
        "--images-per-step",
        type=int,
        metavar="N",
        help="with --state, save after every N images",
    )
    for resumable in (extract, train):
        resumable.add_argument(
            "--state", metavar="PATH", help="keep progress here and continue from it"
        )
    for labelled in (extract, run):
        labelled.add_argument(
            "--classes",
            nargs="+",
            default=DEFAULT_CLASSES,
            help="class folders, in order",
        )
    for reads_images in (extract, run, classify):
        reads_images.add_argument("roots", nargs="+", help="dataset roots")
        source = reads_images.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--network", metavar="MODEL", help="pose landmark model (.task) to run"
        )
        source.add_argument(
            "--detector", metavar="MODULE:NAME", help="your own detector factory"
        )
        source.add_argument("--detections", metavar="PATH", help=log)
    return parser
