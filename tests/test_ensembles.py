"""Tests for ensemble estimators and for scoring with broadcast and stored ensembles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector

from posewright.models import ensemble, forest, tree_growth
from posewright.models.fitted import FittedModels
from posewright.models.forest import RandomForest
from posewright.models.learner import TrainingSetStats
from posewright.models.machines import Machines
from posewright.models.matrices import to_list_array, quantize
from posewright.models.svm import KernelSvm
from posewright.models.training import fit
from posewright.models.tree_growth import grow_trees
from posewright.models.trees import Trees
from tests.builders import make_blobs, samples
from tests.comparing import collect_sorted_tuples

LEARNERS = KernelSvm(basis_rows=30, max_rounds=4), RandomForest(
    trees=6, max_depth=4, groves=3
)


@pytest.fixture(scope="module")
def sites(spark):
    """Return samples for two sites, with 25 and 3 classes, and the models fitted per site."""
    x, y = make_blobs(400, classes=25, noise=2)
    is_large_site = np.arange(400) < 300
    df = samples(
        spark,
        x,
        np.where(is_large_site, y, y % 3),
        site=np.where(is_large_site, "large", "small"),
    )
    return df, fit(df, LEARNERS, ["site"])


def test_flattened_trees_match_mllib_votes_and_feature_importances(spark):
    x, y = make_blobs(300, classes=4, noise=4)
    df = (
        samples(spark, x, y)
        .withColumn("features", array_to_vector("features"))
        .coalesce(1)
    )
    model = RandomForestClassifier(numTrees=7, maxDepth=5, seed=1).fit(df)
    trees = Trees.of_mllib(spark, model, 4)
    expected = [
        row.rawPrediction.toArray() for row in sorted(model.transform(df).collect())
    ]
    assert trees.features.min() < -1 and np.allclose(
        trees.votes(x), expected, atol=1e-4
    )
    assert np.allclose(trees.importance / 7, model.featureImportances.toArray())


def test_subforest_count_scales_with_cluster_size():
    stats = TrainingSetStats(20_000, 5, 148)
    plans = {
        cores: RandomForest().tree_numbers(stats, cores) for cores in (2, 16, 40, 1000)
    }
    assert [len(plan) for plan in plans.values()] == [6, 8, 20, 30]
    assert all(
        sorted(tree for subforest in plan for tree in subforest) == list(range(300))
        for plan in plans.values()
    )
    assert RandomForest(groves=7).tree_numbers(stats, 2) == RandomForest(
        groves=7
    ).tree_numbers(stats, 1000)
    assert (
        max(map(len, RandomForest().tree_numbers(stats._replace(classes=500), 2))) <= 3
    )


def test_only_forests_with_large_trees_are_kept_off_the_driver(spark, monkeypatch):
    monkeypatch.setattr(forest, "MOST_GROVE_BYTES", 1 << 20)
    monkeypatch.setattr(forest, "MOST_BUSHY_BYTES", 1 << 20)
    (x, y), learner = make_blobs(600), RandomForest(trees=25, groves=2)
    assert isinstance(
        fit(samples(spark, x, y), [learner]).models[0], ensemble.BroadcastEnsemble
    )
    monkeypatch.delattr(forest, "RandomForestClassifier")
    random_labels_df = samples(
        spark, x, np.random.default_rng(0).integers(10, size=600)
    )
    models = fit(random_labels_df, [learner])
    assert models.models[0].total(
        lambda trees: np.array([trees.count], float)
    ).tolist() == [25]
    assert models.predict(random_labels_df).where("predicted = label").count() >= 590


def test_decision_stump_selects_minimum_impurity_split():
    rng = np.random.default_rng(3)
    x = rng.integers(8, size=(200, 1)).astype(float)
    y = rng.integers(3, size=200)
    weights = np.random.default_rng(0).multinomial(200, np.full(200, 1 / 200), 20)

    def gini_impurity(weight: np.ndarray, threshold: float) -> float:
        child_counts = (
            np.bincount(y, weight * mask)
            for mask in (x[:, 0] <= threshold, x[:, 0] > threshold)
        )
        return sum(
            counts.sum() - counts @ counts / counts.sum() for counts in child_counts
        )

    expected = [
        min(np.arange(0.5, 7), key=lambda threshold: gini_impurity(weight, threshold))
        for weight in weights
    ]
    assert (
        grow_trees(x, y, 20, 8, 1, np.random.default_rng(0)).thresholds[:20].tolist()
        == expected
    )


def test_trees_grow_to_purity_with_limited_histogram_memory(monkeypatch):
    monkeypatch.setattr(tree_growth, "HISTOGRAM_CELLS", 2000)
    x, y = make_blobs(300, classes=5, noise=5)
    trees = grow_trees(np.c_[x, np.ones(300)], y, 30, 64, 30, np.random.default_rng(0))
    votes = trees.votes(np.c_[x, np.ones(300)])
    assert (
        np.allclose(votes.sum(axis=1), 30) and np.mean(votes.argmax(axis=1) == y) > 0.99
    )
    assert trees.importance.sum() == pytest.approx(30) and trees.importance[-1] == 0


def test_votes_after_swaps_match_votes_on_permuted_features():
    (x, y), rng = make_blobs(120, noise=3), np.random.default_rng(0)
    pairs = np.array([(0, 1), (0, 2), (1, 2)])
    weights = quantize(rng.normal(size=(3, 21)) * np.r_[[1] * 20, 0], 15)
    for estimator in (
        grow_trees(x, y, 9, 16, 5, rng),
        Machines(3, 0.05, quantize(x[:20]), pairs, weights),
    ):
        estimator, permuted = ensemble.deserialize_estimator(
            type(estimator), ensemble.pack(estimator)
        ), rng.permutation(x)
        expected = np.stack(
            [
                estimator.votes(np.where(np.arange(6) == i, permuted, x))
                for i in range(6)
            ],
            axis=1,
        )
        assert np.array_equal(estimator.votes_after_swaps(x, permuted), expected)
        assert (expected != estimator.votes(x)[:, None]).any()


def test_small_models_score_large_table_in_all_partitions_without_shuffle(
    spark, sites, capsys
):
    site_expr = "if(id % 3 = 0, 'small', 'large') AS site"
    features_expr = "array_repeat(id % 7 - 3D, 6) AS features"
    scored_df = sites[1].predict(
        spark.range(0, 120_000, 1, 24).selectExpr("id", site_expr, features_expr)
    )
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out.replace("BroadcastExchange", "")
    counts_df = (
        scored_df.where("predicted >= 0")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert dict(counts_df.collect()) == dict.fromkeys(range(24), 2 * 5000)


def test_stored_ensembles_match_broadcast_ensembles(
    spark, sites, monkeypatch, tmp_path
):
    df, broadcast = sites
    monkeypatch.setattr(ensemble, "HELD_BYTES", 3000)
    monkeypatch.setattr(ensemble, "ROWS_PER_BLOCK", 200)
    fit(df, LEARNERS, ["site"]).save(f"{tmp_path}/models")
    stored = FittedModels.load(spark, f"{tmp_path}/models")
    assert {type(model) for model in stored.models} == {ensemble.StoredEnsemble}
    monkeypatch.setattr(ensemble, "HELD_BYTES", 30_000)
    for score_fn in (FittedModels.predict, FittedModels.pair_margins):
        assert collect_sorted_tuples(score_fn(stored, df)) == collect_sorted_tuples(
            score_fn(broadcast, df)
        )
    assert np.array_equal(
        *(
            models.models[1].total(lambda trees: trees.importance)
            for models in (stored, broadcast)
        )
    )


def test_forest_predicts_top_voted_class_without_python_udf(spark, capsys):
    rng = np.random.default_rng(1)
    builder = ensemble.EnsembleBuilder(spark, Trees)
    expected = []
    # Half-integer test values fall exactly on the split thresholds between integer training values.
    x_train = rng.integers(-2, 3, size=(300, 9)) * 1.0
    x_test = rng.integers(-5, 6, size=(400, 9)) / 2
    for set_id, num_classes, depth in (
        ("mixed leaves", 5, 3),
        ("tied votes", 2, 30),
        ("no splits", 1, 30),
    ):
        subforests = [
            grow_trees(
                x_train, rng.integers(num_classes, size=300), count, 8, depth, rng
            )
            for count in (1, 3)
        ]
        for subforest in subforests:
            builder.add(
                set_id, ensemble.deserialize_estimator(Trees, ensemble.pack(subforest))
            )
        expected += [
            (i, set_id, label)
            for i, label in enumerate(
                sum(trees.votes(x_test) for trees in subforests).argmax(1)
            )
        ]
    df = spark.createDataFrame(pa.table({"id": range(400), "x": to_list_array(x_test)}))
    df = df.selectExpr(
        "*", "explode(array('mixed leaves', 'tied votes', 'no splits')) AS set_id"
    )
    scored_df = builder.finish().answer(df, ensemble.PREDICTED_LABEL_QUERY)
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert sorted(map(tuple, scored_df.collect())) == sorted(expected)
