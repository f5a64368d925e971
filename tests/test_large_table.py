"""Model quality tests on a table of over 10,000 labelled rows, where the SVM basis is a small subset of the rows."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from posewright.plans.comparison import Comparison
from posewright.queries import preparation
from posewright.queries import training as queries
from posewright.skeleton import DEFAULT_CLASSES
from tests import exact_svm
from tests.comparing import rows_of, collect_sorted_tuples
from tests.test_comparison import lowest_score, get_split_sizes, expected_split_sizes
from tests.test_models import accuracy

LOW_MEMORY_COMPARISON_SCRIPT = """
import sys
from posewright.plans.comparison import compare_models
from posewright.queries.preparation import select_features
from posewright.runtime.session import build_session

spark = build_session("local[*]", {"spark.driver.memory": "1500m", "spark.sql.shuffle.partitions": "8"})
spark.sparkContext.setLogLevel("ERROR")
assert spark._jvm.Runtime.getRuntime().maxMemory() <= 1504 << 20
compare_models(select_features(spark, sys.argv[1]), "filepath").counts.write.parquet(sys.argv[2])
"""


@pytest.fixture(scope="module")
def archive(spark, large_dir):
    """Return the paths, labels and features of the labelled rows as NumPy arrays."""
    labelled_df = preparation.select_features(spark, large_dir).where(
        "label IS NOT NULL"
    )
    paths, labels, features = zip(*collect_sorted_tuples(labelled_df))
    assert len(paths) >= 10_000
    return np.array(paths), np.array(labels), np.array(features, float)


@pytest.fixture(scope="module")
def comparison(spark, large_dir, tmp_path_factory) -> Comparison:
    """Run all twelve fits once with full settings, in local mode with 1,500 MB shared by the driver and tasks."""
    counts_path = str(tmp_path_factory.mktemp("comparison") / "counts")
    command = [
        sys.executable,
        "-c",
        LOW_MEMORY_COMPARISON_SCRIPT,
        large_dir,
        counts_path,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=1500)
    return Comparison(spark.read.parquet(counts_path))


def test_summary_meets_minimum_score(comparison, archive):
    summary = rows_of(comparison.summary())
    assert [get_split_sizes(row) for row in summary] == [
        expected_split_sizes(len(archive[0]))
    ] * 2
    assert min(map(lowest_score, summary)) >= 0.86


def test_every_fold_meets_minimum_score(comparison):
    folds = rows_of(comparison.fold_scores())
    assert len(folds) == 10 and min(map(lowest_score, folds)) >= 0.85


def test_validation_and_test_splits_meet_minimum_score(comparison):
    cells = rows_of(comparison.scored_matrices(sorted(DEFAULT_CLASSES)))
    assert len(cells) == 2 * 2 * 5 * 5 and min(map(lowest_score, cells)) >= 0.86


def test_forest_meets_minimum_train_and_test_accuracy(spark, large_dir, archive):
    predictions = rows_of(queries.random_forest_classifier(spark, large_dir))
    assert len(predictions) == len(archive[0])
    assert (
        accuracy(predictions, split="train") >= 0.99
        and accuracy(predictions, split="test") >= 0.89
    )


def test_svm_generalises_and_agrees_with_exact_solver(spark, large_dir, archive):
    paths, labels, x = archive
    rows_by_path = {
        row["filepath"]: row
        for row in rows_of(queries.svm_rbf_classifier(spark, large_dir))
    }
    predictions = [rows_by_path[path] for path in paths]
    assert (
        accuracy(predictions, split="train") >= 0.87
        and accuracy(predictions, split="test") >= 0.87
    )
    train_mask = np.array([row["split"] == "train" for row in predictions])
    expected = exact_svm.predict(
        exact_svm.scaled_kernel(x, train_mask), labels, train_mask
    )
    assert np.mean([row["predicted"] for row in predictions] == expected) >= 0.95


def test_pair_margins_are_close_to_exact_solver(spark, large_dir, archive):
    paths, labels, x = archive
    train_mask = np.ones(len(x), bool)
    index_by_path = {path: index for index, path in enumerate(paths)}
    exact = exact_svm.pair_margins(
        exact_svm.scaled_kernel(x, train_mask), labels, train_mask
    )
    rows = collect_sorted_tuples(queries.svm_pair_margins(spark, large_dir))
    actual, expected = np.array(
        [(margin, exact[a, b][index_by_path[path]]) for a, b, path, _, margin in rows]
    ).T
    assert (
        len(rows) == 4 * len(x)
        and np.mean(actual * expected > 0) >= 0.97
        and np.abs(actual - expected).mean() <= 0.25
    )


def test_largest_collection_meets_minimum_score(spark, large_dir):
    summary = rows_of(
        queries.compare_models_per_collection(spark, large_dir).where("status = 'ok'")
    )
    large = [row for row in summary if sum(get_split_sizes(row)) >= 1000]
    assert {row["model"] for row in large} == {"SVM", "RandomForest"} and min(
        map(lowest_score, large)
    ) >= 0.75
