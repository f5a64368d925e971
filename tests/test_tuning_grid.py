"""Tests for the default hyperparameter grid search on the feature table, using full-size model settings."""

from __future__ import annotations

from itertools import pairwise, product
from operator import itemgetter

import pytest

from posewright.queries import training
from tests.comparing import rows_of


@pytest.fixture(scope="module")
def candidates(spark, data_dir) -> dict[str, list[dict]]:
    rows = sorted(
        rows_of(training.tune_models(spark, data_dir)), key=itemgetter("candidate")
    )
    return {
        model: [row for row in rows if row["model"] == model]
        for model in ("SVM", "RandomForest")
    }


def test_candidates_are_numbered_in_ascending_hyperparameter_order(candidates):
    get_params = itemgetter("svm_c", "gamma_factor", "max_depth")
    assert {
        model: {row["candidate"]: get_params(row) for row in rows}
        for model, rows in candidates.items()
    } == {
        "SVM": dict(enumerate(product((0.1, 1, 10), (0.25, 1, 4), [None]), 1)),
        "RandomForest": dict(enumerate(product([None], [None], (5, 10, 30)), 1)),
    }


def test_train_accuracy_increases_with_cost_or_depth(candidates):
    by_gamma = [
        [row for row in candidates["SVM"] if row["gamma_factor"] == factor]
        for factor in (0.25, 1, 4)
    ]
    for sweep in (*by_gamma, candidates["RandomForest"]):
        assert all(
            lower["train_accuracy"] < higher["train_accuracy"]
            for lower, higher in pairwise(sweep)
        ), sweep


def test_only_best_validation_candidate_is_tested_and_meets_accuracy_threshold(
    candidates,
):
    for rows in candidates.values():
        best = max(rows, key=itemgetter("valid_accuracy"))
        assert all(
            row["chosen"] == (row is best) == (row["test_accuracy"] is not None)
            for row in rows
        )
        assert best["test_accuracy"] >= 0.78
