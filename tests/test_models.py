from __future__ import annotations

import numpy as np
import pytest

from posewright.models import ensemble, training
from posewright.models import svm as svm_module
from posewright.models.fitted import FittedModels
from posewright.models.forest import RandomForest
from posewright.models.inputs import TrainingSets
from posewright.models.svm import KernelSvm
from posewright.models.training import fit, fit_table, predict_within_groups
from posewright.operators.samples import expand_features
from posewright.plans import tuning
from posewright.queries import preparation
from posewright.queries import training as queries
from posewright.queries.streams import stream_classify_poses
from posewright.runtime import shaping
from tests import exact_svm, plain_forest
from tests.builders import NAN, make_blobs, samples
from tests.comparing import assert_rows, rows_of, run_sql, collect_sorted_tuples


@pytest.fixture(scope="module")
def archive(spark, data_dir):
    """Return the paths, labels and features of the full feature table as NumPy arrays."""
    paths, labels, features = zip(
        *collect_sorted_tuples(preparation.select_features(spark, data_dir))
    )
    return (
        np.array(paths),
        np.array([label or "" for label in labels]),
        np.array(features, float),
    )


def accuracy(rows: list[dict], **filters) -> float:
    matching_rows = [
        row
        for row in rows
        if row["label"] is not None and filters.items() <= row.items()
    ]
    return np.mean([row["predicted"] == row["label"] for row in matching_rows])


def test_both_models_separate_concentric_rings(spark):
    rng = np.random.default_rng(0)
    angle = rng.uniform(0, 2 * np.pi, 600)
    ring = np.arange(600) % 2
    x = (
        np.c_[np.cos(angle), np.sin(angle)]
        * (1 + 2 * ring + rng.normal(0, 0.1, 600))[:, None]
    )
    rings_df = samples(spark, x * [1, 1000], ring * 8 + 2)
    predictions = rows_of(
        fit(rings_df.where("id < 400")).predict(rings_df.where("id >= 400"))
    )
    assert accuracy(predictions, model="SVM") == 1
    assert accuracy(predictions, model="RandomForest") > 0.97


def test_large_training_set_is_downsampled_per_class_and_fully_scored(spark):
    x, y = make_blobs(4500, noise=1.5)
    x[:1500], y[:1500], y[-1] = x[0], 0, 3
    df = samples(spark, x, y)
    learners = KernelSvm(max_fit_rows=450), RandomForest(trees=30, max_fit_rows=450)
    training_sets = TrainingSets.of(df, [])
    sampled_df = training_sets.rows_to_fit(df, learners[0])
    assert collect_sorted_tuples(sampled_df.groupBy("label_id").count()) == [
        (0, 250),
        (1, 100),
        (2, 99),
        (3, 1),
    ]
    assert sorted(sampled_df.collect()) == sorted(
        training_sets.rows_to_fit(df.repartition(3), learners[0]).collect()
    )
    scored = rows_of(fit(df, learners).predict(df))
    assert (
        len(scored) == 2 * 4500
        and min(accuracy(scored, model=learner.name) for learner in learners) > 0.97
    )


def test_svm_has_fixed_size_and_scoring_avoids_shuffle(spark, capsys):
    df = samples(spark, *make_blobs(3000))
    models = fit(df, [KernelSvm(basis_rows=64, max_rounds=3), RandomForest(trees=3)])
    ((svm_model,),) = models.models[0].voters.value.values()
    assert (svm_model.basis.shape, svm_model.weights.shape) == ((64, 6), (3, 65))
    models.predict(df).explain()
    assert "Exchange" not in capsys.readouterr().out.replace("BroadcastExchange", "")


def test_extreme_values_are_not_clamped(spark):
    df = samples(spark, [[1e19], [2e19], [1e30], [2e30]] * 10, "abcd" * 10)
    assert accuracy(rows_of(fit(df, [RandomForest(trees=9)]).predict(df))) == 1
    outlier_df = fit(samples(spark, *make_blobs(30, width=1)), [KernelSvm()]).predict(
        samples(spark, [[1e308]], [0])
    )
    assert rows_of(outlier_df)[0]["predicted"] in (0, 1, 2)


@pytest.mark.parametrize("kept", [True, False])
def test_degenerate_groups_are_fitted_alongside_normal_groups(spark, monkeypatch, kept):
    x = (
        [[0, NAN], [0.1, NAN], [9, NAN], [9.1, NAN]]
        + [[1, 2], [3, 4]]
        + [[NAN, NAN]] * 5
    )
    sites = ["ordinary"] * 4 + [None] * 2 + ["no values"] * 5
    df = samples(spark, x, "aabb" + "cc" + "deeee", site=sites)
    if kept:
        predictions_df = fit(df, by=["site"]).predict(df)
    else:
        monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(svm_module, "COHORT_BYTES", 300)
        monkeypatch.setattr(training, "LOAD_PER_PART", 8)
        monkeypatch.setattr(ensemble, "HELD_BYTES", 20_000)
        svm_df, rf_df = (
            predict_within_groups(df, df, learner, ["site"])
            for learner in (KernelSvm(), RandomForest())
        )
        predictions_df = svm_df.unionByName(rf_df)
    expected = [
        (i, name, label)
        for i, label in enumerate("aabbcceeeee")
        for name in ("SVM", "RandomForest")
    ]
    assert_rows(predictions_df.select("id", "model", "predicted"), expected)


def test_model_is_independent_of_partitioning_and_other_groups(spark):
    x, y = make_blobs(900, noise=4)
    x[3] = x[0]
    df = samples(spark, x, y, site=np.where(np.arange(900) < 200, "small", "large"))
    test_df = samples(spark, *make_blobs(500, seed=1, noise=4), site=["small"] * 500)

    def fit_and_score(train_df):
        models = fit(train_df, [KernelSvm(), RandomForest(trees=10)], ["site"])
        return collect_sorted_tuples(models.predict(test_df)), collect_sorted_tuples(
            models.pair_margins(test_df)
        )

    assert fit_and_score(df.repartition(5)) == fit_and_score(
        df.where("site = 'small'").coalesce(1)
    )


def test_grouped_forest_matches_reference_forest(spark, archive):
    _, labels, x = (column[archive[1] != ""] for column in archive)
    df = samples(spark, x, labels.tolist(), site=["one"] * len(x))
    result_df = predict_within_groups(
        df.where("id % 2 = 0"),
        df.where("id % 2 = 1"),
        RandomForest(trees=100),
        ["site"],
    )
    predictions = [row.predicted for row in sorted(result_df.collect())]
    assert (
        np.mean(
            predictions
            == plain_forest.predictions(x, labels, np.arange(len(x)) % 2 == 0)
        )
        > 0.93
    )


def test_reloaded_models_preserve_predictions_and_match_features_by_name(
    spark, tmp_path
):
    x, y = make_blobs(600, width=3, noise=4)
    df = expand_features(samples(spark, x, y), ["p", "q.1", "r"]).withColumnRenamed(
        "id", "filepath"
    )
    with pytest.raises(FileNotFoundError):
        FittedModels.load(spark, str(tmp_path))
    fit_table(df.where("label < 2"), [KernelSvm()]).save(str(tmp_path))
    learners = KernelSvm(cost=3), RandomForest(trees=7)
    models = fit(samples(spark, x, y), learners, features=["p", "q.1", "r"])
    models.save(str(tmp_path))
    loaded = FittedModels.load(spark, str(tmp_path))
    assert loaded.learners == models.learners
    assert_rows(
        loaded.predict(df.select("r", "filepath", "`q.1`", "label", "p")),
        collect_sorted_tuples(models.predict(df)),
    )


def test_invalid_inputs_are_rejected(spark):
    df = samples(spark, *make_blobs(30))
    with pytest.raises(ValueError, match="name"):
        fit(df, [KernelSvm(), KernelSvm(cost=2)])
    for invalid_params in ({"trees": 0}, {"max_depth": 31}, {"groves": -1}):
        with pytest.raises(ValueError, match=next(iter(invalid_params))):
            RandomForest(**invalid_params)
    with pytest.raises(ValueError, match="cost"):
        KernelSvm(cost=NAN)
    with pytest.raises(Exception, match="number of features"):
        fit(df, [KernelSvm()]).predict(
            samples(spark, *make_blobs(3, width=2))
        ).collect()


def test_both_models_support_high_cardinality_labels(spark):
    df = samples(spark, np.arange(1200.0)[:, None], range(1200))
    learners = KernelSvm(basis_rows=2, max_rounds=1), RandomForest(trees=1, max_depth=3)
    assert (
        fit(df, learners[:1])
        .predict(df.where("id < 5"))
        .where("predicted >= 0")
        .count()
        == 5
    )
    assert fit(df, learners[1:]).predict(df).count() == 1200


def test_svm_query_matches_exact_svm(spark, data_dir, archive):
    paths, labels, x = archive
    actual = {
        row["filepath"]: row
        for row in rows_of(queries.svm_rbf_classifier(spark, data_dir))
    }
    train_mask = np.array(
        [path in actual and actual[path]["split"] == "train" for path in paths]
    )
    expected = dict(
        zip(
            paths,
            exact_svm.predict(
                exact_svm.scaled_kernel(x, train_mask), labels, train_mask
            ),
        )
    )
    assert set(actual) == set(paths[labels != ""])
    assert (
        np.mean([row["predicted"] == expected[path] for path, row in actual.items()])
        > 0.995
    )
    assert accuracy(list(actual.values()), split="test") > 0.78


def test_pair_margins_match_exact_svm(spark, data_dir, archive):
    paths, labels, x = archive
    margins_by_pair = exact_svm.pair_margins(
        exact_svm.scaled_kernel(x, labels != ""), labels, labels != ""
    )
    expected = {
        (*pair, paths[i], labels[i]): margins[i]
        for pair, margins in margins_by_pair.items()
        for i in np.flatnonzero(np.isin(labels, pair))
    }
    actual = collect_sorted_tuples(queries.svm_pair_margins(spark, data_dir))
    assert sorted(row[:4] for row in actual) == sorted(expected)
    actual_margins, exact_margins = np.array(
        [(row[4], expected[row[:4]]) for row in actual]
    ).T
    assert (
        np.mean(actual_margins * exact_margins > 0) >= 0.99
        and np.abs(actual_margins - exact_margins).mean() <= 0.1
    )


def test_kernel_features_approximate_the_kernel(spark, data_dir, archive):
    paths, labels, x = (column[archive[1] != ""] for column in archive)
    mapped_by_path = {
        row["filepath"]: row["mapped"]
        for row in rows_of(queries.rbf_kernel_features(spark, data_dir))
    }
    mapped = np.array([mapped_by_path[path] for path in paths])
    assert len(mapped_by_path) == len(paths) and mapped.shape[1] <= 1024
    assert (
        np.abs(mapped @ mapped.T - exact_svm.scaled_kernel(x, labels != "")).mean()
        < 0.01
    )
    assert (
        len(np.unique(mapped, axis=0))
        <= len(np.unique(np.nan_to_num(x, nan=-999), axis=0))
        < len(x)
    )


def test_fit_models_returns_training_summary(spark, data_dir, archive):
    forest, svm = collect_sorted_tuples(queries.fit_models(spark, data_dir))
    labeled_count = (archive[1] != "").sum()
    assert svm[:5] == ("SVM", labeled_count, 148, 5, True) and svm[5] > 0.85
    assert (
        forest[:5] == ("RandomForest", labeled_count, 148, 5, False)
        and forest[5] > 0.99
    )


def test_unlabeled_samples_get_a_prediction_from_each_model(spark, data_dir, archive):
    paths, labels, x = archive
    labeled_mask = labels != ""
    expected = {
        "SVM": exact_svm.predict(
            exact_svm.scaled_kernel(x, labeled_mask), labels, labeled_mask
        )[~labeled_mask],
        "RandomForest": plain_forest.predictions(x, labels, labeled_mask),
    }
    predictions = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(queries.predict_labels(spark, data_dir))
    }
    assert len(predictions) == 2 * (~labeled_mask).sum()
    for name, min_agreement in (("SVM", 0.98), ("RandomForest", 0.9)):
        assert (
            np.mean(
                [predictions[path, name] for path in paths[~labeled_mask]]
                == expected[name]
            )
            >= min_agreement
        )


def test_tuning_selects_by_validation_accuracy_and_saves_best_models(
    spark, data_dir, tmp_path
):
    df = preparation.select_features(spark, data_dir)
    grid = tuning.Grid((10, 0.1, 1), [1], (30, 3), forest=RandomForest(trees=50))
    results = sorted(tuning.tune(df, "filepath", str(tmp_path), grid).collect())
    saved_learners = {
        learner.name: learner
        for learner in FittedModels.load(spark, str(tmp_path)).learners
    }
    assert [row[:5] for row in results] == [
        *(
            ("RandomForest", candidate_id, None, None, depth)
            for candidate_id, depth in enumerate((3, 30), 1)
        ),
        *(
            ("SVM", candidate_id, cost, 1, None)
            for candidate_id, cost in enumerate((0.1, 1, 10), 1)
        ),
    ]
    for candidates, param_name, column in (
        (results[:2], "max_depth", "max_depth"),
        (results[2:], "cost", "svm_c"),
    ):
        best = max(candidates, key=lambda row: row.valid_accuracy)
        assert np.diff([row.train_accuracy for row in candidates]).min() > 0
        assert all(
            row.chosen == (row is best) == (row.test_accuracy is not None)
            for row in candidates
        )
        assert (
            best.test_accuracy >= 0.78
            and getattr(saved_learners[best.model], param_name) == best[column]
        )


@pytest.mark.parametrize("query", [queries.classify_detections, stream_classify_poses])
def test_raw_detections_are_classified_exactly_once(spark, data_dir, query):
    predictions = rows_of(query(spark, data_dir))
    complete_ids = run_sql(
        "SELECT DISTINCT detection_id FROM pose_detections WHERE len(poses[1]) = 33",
        data_dir,
    )
    assert sorted(row["detection_id"] for row in predictions) == sorted(
        complete_ids[0].to_pylist()
    )
    assert accuracy(predictions) > 0.84
