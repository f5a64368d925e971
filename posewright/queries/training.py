"""Queries that fit, apply and compare the SVM and the random forest, always with full-size hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posewright.models.fitted import FittedModels
from posewright.models.forest import RandomForest
from posewright.models.kernel_map import kernel_features
from posewright.models.svm import KernelSvm
from posewright.models.training import class_labels, fit_table
from posewright.operators.features import poses_with_metadata
from posewright.operators.metrics import rank_models
from posewright.operators.samples import (
    feature_names,
    assemble_features,
    filter_labelled,
    list_as_features,
    with_collection,
)
from posewright.operators.splits import FOLDS, SplitDesign
from posewright.plans import (
    classification,
    comparison,
    explanation,
    retraining,
    review,
    tuning,
    upsert,
)
from posewright.plans.comparison import FINAL_FIT, assign, score_fits, write_summary
from posewright.plans.end_to_end import summarize_images
from posewright.plans.reporting import write_reports
from posewright.queries.feature_files import export_features
from posewright.queries.images import extraction_inputs
from posewright.queries.preparation import select_features
from posewright.runtime.shaping import ensure_parallelism
from posewright.runtime.storage import scratch_path
from posewright.skeleton import FEATURE_GROUPS, FEATURES
from posewright.sources.tables import read_table


def svm_rbf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM on the training split and classify every labelled sample."""
    return classification.fit_and_classify(
        select_features(spark, data_dir), "filepath", KernelSvm()
    )


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 300-tree random forest on the training split and classify every labelled sample."""
    return classification.fit_and_classify(
        select_features(spark, data_dir), "filepath", RandomForest()
    )


def svm_pair_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled sample's one-vs-one SVM margins between its own class and every other class."""
    features_df = _read_feature_table(spark, data_dir)
    margins = fit_table(features_df, [KernelSvm()]).pair_margins(features_df)
    return margins.selectExpr("label_a", "label_b", "filepath", "label", "margin")


def rbf_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the labelled samples to vectors whose dot products approximate the SVM's RBF kernel."""
    return kernel_features(
        ensure_parallelism(filter_labelled(select_features(spark, data_dir))),
        "filepath",
    )


def fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on all labelled samples, save them, then reload and describe them."""
    features_df = _read_feature_table(spark, data_dir)
    path = scratch_path(spark, "models")
    fit_table(features_df).save(path)
    return classification.describe_with_accuracy(
        FittedModels.load(spark, path), features_df
    )


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions for the unlabelled samples."""
    features_df = _read_feature_table(spark, data_dir)
    return (
        fit_table(features_df)
        .predict(features_df.where("label IS NULL"))
        .selectExpr("filepath", "model", "predicted")
    )


def classify_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw detection with a random forest fitted on the feature table."""
    forest = fit_table(_read_feature_table(spark, data_dir), [RandomForest()])
    poses = poses_with_metadata(read_table(spark, data_dir, "pose_detections")).drop(
        "filename"
    )
    return classification.classify_poses(poses, forest).drop("model")


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each image with both saved models, regardless of directory; ``status`` explains missing predictions."""
    (files, detections, _), output_dir = extraction_inputs(
        spark, data_dir
    ), scratch_path(spark, "classified")
    fit_table(_read_feature_table(spark, data_dir)).save(f"{output_dir}/models")
    return classification.classify_images(
        files, detections, f"{output_dir}/models", output_dir
    ).selectExpr(
        "filepath",
        "status",
        "classes['SVM'] AS svm_label",
        "classes['RandomForest'] AS forest_label",
    )


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search nine SVMs and three forests on one split; test and save the best of each by validation score."""
    features_df = read_table(spark, data_dir, "pose_features")
    return tuning.tune(
        assemble_features(features_df),
        "filepath",
        scratch_path(spark, "models"),
        features=feature_names(features_df),
    )


def retrain_and_promote_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models after each monthly batch of detections; return their scores and the serving model."""
    output_dir = scratch_path(spark, "retraining")
    feature_store = upsert.feature_store(spark, f"{output_dir}/features")
    model_store = retraining.ModelStore(spark, f"{output_dir}/store")
    return retraining.retrain_monthly(
        read_table(spark, data_dir, "pose_detections"), feature_store, model_store
    )


def find_mislabelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for each labelled sample and flag likely label errors."""
    return review.review_labels(
        select_features(spark, data_dir), "filepath", scratch_path(spark, "suspects")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's split-based feature importance and each model's permutation importance."""
    features_df = read_table(spark, data_dir, "pose_features")
    return explanation.explain_features(
        select_features(spark, data_dir), "filepath", feature_names(features_df)
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the training split and return both models' per-fold scores."""
    return score_fits(
        assign(select_features(spark, data_dir), "filepath"), "filepath", range(FOLDS)
    ).fold_scores()


def evaluate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' validation and test confusion matrices and scores, and write the classification reports."""
    results = _score_final_fits(spark, data_dir)
    write_reports(scratch_path(spark, "evaluation"), results.held_out_reports())
    return results.scored_matrices(
        class_labels(read_table(spark, data_dir, "pose_features"))
    )


def held_out_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' per-class precision, recall, F1 and support on the validation and test sets."""
    return _score_final_fits(spark, data_dir).class_report()


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both models by validation accuracy, reading the feature table directly without a CSV export."""
    return rank_models(
        comparison.compare_models(
            select_features(spark, data_dir), "filepath"
        ).summary()
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as CSV and run the full training job on that file."""
    output_dir = scratch_path(spark, "comparison")
    export_features(spark, data_dir, f"{output_dir}/features")
    return comparison.train_and_compare(
        spark, f"{output_dir}/features", f"{output_dir}/summary"
    ).summary


def images_to_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from images to the ranked comparison of the two models."""
    files, detections, classes = extraction_inputs(spark, data_dir)
    return summarize_images(
        files, detections, scratch_path(spark, "comparison"), classes
    )


def compare_models_numeric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model comparison, which is not pose-specific, on an embeddings table with integer labels."""
    samples = list_as_features(
        filter_labelled(read_table(spark, data_dir, "embeddings")), "embedding"
    )
    results = comparison.compare_models(samples, "vec_id")
    path = scratch_path(spark, "summary")
    write_reports(path, results.reports())
    return write_summary(results.summary(), path)


def compare_models_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model comparison per collection in a single job and write one summary CSV."""
    samples = with_collection(select_features(spark, data_dir))
    summary = comparison.compare_within_groups(samples, "filepath", ["collection"])
    return write_summary(summary, scratch_path(spark, "summary"), ["collection"])


def compare_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest on each feature group (landmarks, angles, proportions) and on all features."""
    samples = assemble_features(read_table(spark, data_dir, "pose_features"), FEATURES)
    return comparison.compare_feature_groups(
        samples, "filepath", FEATURES, FEATURE_GROUPS
    )


def _read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "pose_features"))


def _score_final_fits(spark: SparkSession, data_dir: str) -> comparison.Comparison:
    return score_fits(
        assign(select_features(spark, data_dir), "filepath", SplitDesign()),
        "filepath",
        [FINAL_FIT],
    )
