"""Tests for multiclass SVM training, which solves blocks of class pairs in memory-bounded batches."""

from __future__ import annotations

from contextlib import closing
from itertools import combinations

import numpy as np
import pyarrow as pa

from posewright.cli import main
from posewright.models import svm as svm_module
from posewright.models.forest import RandomForest
from posewright.models.hinge import (
    HINGE_SMOOTHING,
    KernelRowCache,
    CandidateWeights,
    compute_hinge_sums,
)
from posewright.models.inputs import TrainingSets
from posewright.models.kernel_map import make_distance_fn, squared_distances
from posewright.models.learner import TrainingSetStats
from posewright.models.machines import kernel_values
from posewright.models.matrices import to_list_array, quantize
from posewright.models.svm import KernelSvm
from posewright.models.training import fit
from posewright.plans.comparison import compare_models
from tests import exact_svm
from tests.builders import make_blobs, samples
from tests.comparing import rows_of, collect_sorted_tuples


def test_batches_cover_each_pair_once_within_memory_limit():
    svm = KernelSvm()
    stats = {
        "many": TrainingSetStats(10**6, 130, 148),
        "few": TrainingSetStats(50, 3, 148),
    }
    batches = svm.waves(stats, svm_module.WAVE_BYTES)
    pairs = [
        (block.set_id, *pair)
        for batch in batches
        for block in batch
        for pair in block.pairs.tolist()
    ]
    assert sorted(pairs) == [
        (name, *pair)
        for name in sorted(stats)
        for pair in combinations(range(stats[name][1]), 2)
    ]
    batch_bytes = [
        sum(svm.state_bytes(block, stats[block.set_id]) for block in batch)
        for batch in batches
    ]
    assert len(batches) > 4 and max(batch_bytes) <= svm_module.WAVE_BYTES


def test_returns_one_gradient_per_pair_regardless_of_partition_count(spark):
    x, y = make_blobs(300, classes=4, width=2, noise=0.5)
    x = quantize(x / 4)
    pairs = np.array([(0, 1), (0, 3), (1, 3)])
    df = spark.createDataFrame(
        pa.table({"set_id": ["s"] * 300, "label_id": y, "x": to_list_array(x)})
    )
    candidate = CandidateWeights(
        "s", pairs, quantize(np.random.default_rng(0).normal(size=(3, 11)), 15)
    )
    results = []
    for num_partitions in (1, 16):
        with closing(
            KernelRowCache(df.repartition(num_partitions), {"s": x[:10]}, 1.0)
        ) as kernel_cache:
            results.append(
                kernel_cache.totals_by_pair([candidate]).sort_by("pair").to_pydict()
            )
    assert results[0] == results[1] and results[1]["pair"] == [0, 1, 2]

    kernel = np.c_[np.exp(-np.square(x[:, None] - x[:10]).sum(axis=2)), np.ones(300)]
    for (label_a, label_b), weights, sums in zip(
        pairs, candidate.weights, results[1]["sums"]
    ):
        signs = (y == label_a) * 1.0 - (y == label_b)
        slopes = np.clip(
            (1 + HINGE_SMOOTHING - signs * (kernel @ weights)) / (2 * HINGE_SMOOTHING),
            0,
            1,
        )
        assert np.allclose(sums[:-1], -(signs * slopes) @ kernel, atol=0.02)


def test_kernel_values_are_cached_in_small_chunks_and_summed_exactly(spark):
    x, y = make_blobs(1500, width=2)
    x = quantize(x / 4)
    weights = quantize(np.random.default_rng(0).normal(size=(3, 1024)) / 8, 15)
    df = spark.createDataFrame(
        pa.table({"set_id": ["s"] * 1500, "label_id": y, "x": to_list_array(x)})
    )
    candidate = CandidateWeights("s", np.array([(0, 1), (0, 2), (1, 2)]), weights)
    with closing(
        KernelRowCache(df.coalesce(1), {"other": x[:5], "s": x[:1023]}, 1.0)
    ) as kernel_cache:
        (sums,) = kernel_cache.hinge_sums([candidate])
        chunk_bytes = [len(row.getAs("slab")) for row in kernel_cache._slabs.collect()]
    assert sum(chunk_bytes) == 1500 * 1023 * 2 and max(chunk_bytes) < 512 << 10
    assert np.array_equal(
        sums,
        compute_hinge_sums(
            kernel_values(squared_distances(x, x[:1023]), 1.0), y, candidate
        ),
    )


def test_margins_from_multiple_batches_are_close_to_exact_solver(spark, monkeypatch):
    monkeypatch.setattr(svm_module, "CLASSES_PER_RANGE", 3)
    monkeypatch.setattr(svm_module, "WAVE_BYTES", 450_000)
    x, y = make_blobs(210, classes=7, noise=3)
    df = samples(spark, x, y)
    train_mask = np.ones(210, bool)
    assert (
        len(KernelSvm().waves({"": TrainingSetStats(210, 7, 6)}, svm_module.WAVE_BYTES))
        == 2
    )
    models = fit(df, [KernelSvm()])
    kernel = exact_svm.scaled_kernel(x, train_mask)
    exact = exact_svm.pair_margins(kernel, y, train_mask)
    margins = rows_of(models.pair_margins(df))
    assert len(margins) == 210 * 6
    assert (
        np.mean(
            [
                abs(row["margin"] - exact[row["label_a"], row["label_b"]][row["id"]])
                for row in margins
            ]
        )
        < 0.1
    )
    predictions = [row.predicted for row in sorted(models.predict(df).collect())]
    assert np.mean(predictions == exact_svm.predict(kernel, y, train_mask)) > 0.97


def test_fits_100_classes_with_full_basis(spark):
    df = samples(spark, *make_blobs(2000, classes=100, width=148))
    models = fit(df.where("id < 1500"), [KernelSvm()])
    sizes = models.models[0].total(
        lambda svms: np.array([len(svms.pairs), svms.weights.size])
    )
    assert sizes.tolist() == [4950, 4950 * 1025]
    assert (
        models.predict(df.where("id >= 1500")).where("predicted = label").count() == 500
    )


def test_compares_models_on_40_classes_with_full_basis(spark):
    df = samples(spark, *make_blobs(2000, classes=40, width=148))
    summary = rows_of(
        compare_models(df, "id", [KernelSvm(), RandomForest(trees=20)]).summary()
    )
    assert sorted((row["model"], row["train_size"]) for row in summary) == [
        ("RandomForest", 1400),
        ("SVM", 1400),
    ]
    assert (
        min(
            row[metric]
            for row in summary
            for metric in ("cv_mean_f1_macro", "test_f1_macro")
        )
        > 0.97
    )


def test_cli_compares_models_on_40_classes(spark, tmp_path):
    lines = (
        ",".join(map(str, [label, *values]))
        for values, label in zip(*make_blobs(600, 40, 16, noise=0.3))
    )
    (tmp_path / "features.csv").write_text(
        "\n".join([",".join(["label", *"abcdefghijklmnop"]), *lines])
    )
    path_args = f"--features={tmp_path}/features.csv", f"--summary={tmp_path}/summary"
    main(["--quiet", "train", *path_args, "--trees=20", "--basis-rows=200"])
    summary_df = spark.read.csv(f"{tmp_path}/summary", header=True)
    assert collect_sorted_tuples(
        summary_df.selectExpr("model", "test_accuracy > 0.9")
    ) == [("RandomForest", True), ("SVM", True)]


def test_balanced_partitions_skip_shuffle_and_give_same_weights(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(svm_module, "MOST_ROWS_PER_TASK", 1024)
    num_tasks = spark.sparkContext.defaultParallelism + 1
    weights = []
    stats = {"s": TrainingSetStats(1024 * num_tasks, 2, 2)}
    svm = KernelSvm(basis_rows=20, max_rounds=3)
    columns = (
        "'s' AS set_id",
        "int(id % 2) AS label_id",
        "array(sin(id), id % 2 + cos(id)) AS x",
    )
    for num_partitions in (1, num_tasks):
        df = spark.range(0, 1024 * num_tasks, 1, num_partitions).selectExpr(
            *columns, f"id / {1024 * num_tasks} AS draw"
        )
        svm_module._partition_batch_rows(
            df, svm.waves(stats, svm_module.WAVE_BYTES)[0], stats
        )[0].explain()
        assert ("Exchange" in capsys.readouterr().out) == (num_partitions == 1)
        weights.append(svm.fit(df, stats).total(lambda svms: svms.weights))
    assert weights[0].any() and np.array_equal(*weights)


def test_precomputed_basis_gives_exact_distances_across_chunks():
    x = quantize(make_blobs(90)[0] / 4)
    distances = np.vstack(list(map(make_distance_fn(x[:20]), np.array_split(x, 7))))
    assert np.array_equal(distances, np.square(x[:, None] - x[:20]).sum(axis=2))


def test_skewed_class_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(svm_module, "MOST_ROWS_PER_TASK", 2048)
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id < 400, id, 3) AS label", "array(sin(id)) AS features"
    )
    training_sets = TrainingSets.of(df, [])
    svm = KernelSvm()
    train_df = training_sets.rows_to_fit(df, svm)
    batches = svm.waves(training_sets.shapes, svm_module.WAVE_BYTES)
    partitioned_df, _ = svm_module._partition_batch_rows(
        train_df, batches[0], training_sets.shapes
    )
    counts_df = (
        partitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in counts_df.collect()) < 3 * 2048
    assert partitioned_df.where("label_id = 3").count() == 59_601
    assert (
        svm_module._partition_batch_rows(train_df, batches[-1], training_sets.shapes)[1]
        == 1
    )
