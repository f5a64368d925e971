from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from posewright.models.forest import RandomForest
from posewright.models.svm import KernelSvm
from posewright.models.training import fit
from posewright.operators import metrics
from posewright.plans import comparison
from posewright.queries import preparation
from posewright.queries import training as queries
from tests.builders import NAN, make_blobs, samples
from tests.comparing import (
    assert_rows,
    read_reports,
    rows_of,
    run_sql,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.filterwarnings("ignore:.*fewer training rows")

SMALL_LEARNERS = (KernelSvm(), RandomForest(trees=15))
SUMMARY_HEADER = (
    "model,train_size,valid_size,test_size,cv_mean_accuracy,cv_std_accuracy,cv_mean_f1_macro,cv_std_f1_macro,"
    "valid_accuracy,valid_f1_macro,test_accuracy,test_f1_macro"
)


def reference_scores(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float]:
    class_masks = [
        (actual == label, predicted == label) for label in {*actual, *predicted}
    ]
    f1 = [
        2 * sum(true_mask & pred_mask) / (sum(true_mask) + sum(pred_mask))
        for true_mask, pred_mask in class_masks
    ]
    return np.mean(actual == predicted), np.mean(f1)


def lowest_score(row: dict) -> float:
    return min(
        value
        for name, value in row.items()
        if name.endswith(("accuracy", "f1_macro")) and "std" not in name
    )


def get_split_sizes(row: dict) -> tuple:
    return row["train_size"], row["valid_size"], row["test_size"]


def expected_split_sizes(count: int) -> tuple:
    test_size = -(-count // 5)
    valid_size = -(-(count - test_size) // 8)
    return count - test_size - valid_size, valid_size, test_size


@pytest.fixture(scope="module")
def labelled_count(data_dir) -> int:
    return run_sql("SELECT count(label) FROM pose_features", data_dir)[0][0].as_py()


def test_scores_and_reports_match_hand_computed_values(spark):
    predictions_df = spark.createDataFrame(
        list(zip([0, 0, 0, 0, 1, 1, 10], [0, 0, 0, 1, 1, 0, 1])),
        "actual int, predicted int",
    )
    counts_df = metrics.confusion_counts(predictions_df, [])
    assert_rows(metrics.scores(counts_df, []), [(7, 3, 4 / 7, 1.15 / 3)])
    matrix_df = metrics.wide_confusion_matrix(counts_df)
    assert matrix_df.columns == ["actual", "0", "1", "10"]
    assert matrix_df.collect() == [(0, 3, 1, 0), (1, 1, 1, 0), (10, 0, 1, 0)]
    expected = [
        ("class", "0", 0.75, 0.75, 0.75, 4),
        ("class", "1", 1 / 3, 0.5, 0.4, 2),
        ("class", "10", 0.0, 0.0, 0.0, 1),
        ("accuracy", "accuracy", None, None, 4 / 7, 7),
        ("macro_avg", "macro_avg", 13 / 36, 1.25 / 3, 1.15 / 3, 7),
        ("weighted_avg", "weighted_avg", 11 / 21, 4 / 7, 3.8 / 7, 7),
    ]
    assert_rows(metrics.classification_report(counts_df, []), expected)


def test_summary_matches_six_independent_fits(spark):
    x, y = make_blobs(240, noise=4)
    x[::7, 1], x[:, 2] = NAN, x[:, 2] ** 3
    samples_df = samples(spark, x, y)
    assignments = sorted(
        rows_of(comparison.assign(samples_df, "id")), key=lambda row: row["id"]
    )
    split, fold = (
        np.array([row[name] for row in assignments]) for name in ("split", "fold")
    )

    def fit_and_score(
        train_mask: np.ndarray, eval_mask: np.ndarray
    ) -> tuple[float, float]:
        model = fit(
            samples(spark, x[train_mask], y[train_mask]).coalesce(1), [KernelSvm()]
        )
        predictions = sorted(
            model.predict(samples(spark, x[eval_mask], y[eval_mask])).collect()
        )
        return reference_scores(
            y[eval_mask], np.array([row.predicted for row in predictions])
        )

    fold_scores = np.array(
        [fit_and_score((split == "train") & (fold != k), fold == k) for k in range(5)]
    )
    cv_stats = np.c_[fold_scores.mean(axis=0), fold_scores.std(axis=0)].ravel()
    held_out_scores = (
        *fit_and_score(split == "train", split == "valid"),
        *fit_and_score(split == "train", split == "test"),
    )
    assert_rows(
        comparison.compare_models(samples_df, "id", [KernelSvm()]).summary(),
        [("SVM", 168, 24, 48, *cv_stats, *held_out_scores)],
    )


def test_task_retries_do_not_change_scores(spark):
    if "," not in spark.sparkContext.master:
        pytest.skip("This session does not retry tasks.")

    def fail_on_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    def flaky_scan(batches):
        yield from batches
        fail_on_first_attempt()

    def make_flaky_learner(learner_type):
        class FlakyLearner(learner_type):
            def fit(self, df, training_sets):
                return super().fit(df.mapInArrow(flaky_scan, df.schema), training_sets)

        return FlakyLearner

    samples_df = samples(spark, *make_blobs(150, noise=4)).coalesce(2)
    learners = make_flaky_learner(KernelSvm)(), make_flaky_learner(RandomForest)(
        trees=15
    )
    retried_result = comparison.compare_models(
        samples_df.mapInArrow(flaky_scan, samples_df.schema), "id", learners
    )
    assert_rows(
        retried_result.counts,
        collect_sorted_tuples(
            comparison.compare_models(samples_df, "id", SMALL_LEARNERS).counts
        ),
    )


def test_training_job_writes_summary_and_reports(spark, tmp_path):
    x, y = make_blobs(100, width=2)
    lines = [f"{a},class {label},{b}" for (a, b), label in zip(x, y)]
    (tmp_path / "features.csv").write_text("\n".join(["a,label,b", *lines, "1,,2"]))
    comparison.train_and_compare(
        spark, f"{tmp_path}/features.csv", f"{tmp_path}/summary", SMALL_LEARNERS[::-1]
    )
    (part_file,) = (tmp_path / "summary").glob("*.csv")
    header, first, second = part_file.read_text().splitlines()
    assert header == SUMMARY_HEADER
    assert first.startswith("SVM,70,10,20,") and second.startswith(
        "RandomForest,70,10,20,"
    )
    reports = read_reports(tmp_path / "summary")
    assert reports["dataset"] == [{"sample_count": "101", "feature_count": "2"}]
    assert sorted(row["sample_count"] for row in reports["classes"]) == [
        "33",
        "33",
        "34",
    ]
    assert reports["split_sizes"] == [
        {"train_size": "70", "valid_size": "10", "test_size": "20"}
    ]
    assert [
        (row["fit_rows"], row["scored_rows"]) for row in reports["fold_scores"]
    ] == [("56", "14")] * 10
    assert len(reports["confusion_matrices"]) == 2 * 2 * 9
    assert (
        sum(int(row["sample_count"]) for row in reports["confusion_matrices"]) == 2 * 30
    )
    assert [
        row["support"]
        for row in reports["class_reports"]
        if row["row_type"] == "accuracy"
    ] == ["20", "10"] * 2
    assert [row["model_rank"] for row in reports["ranking"]] == ["1", "2"]


def test_groups_are_evaluated_independently(spark):
    x, y = make_blobs(230, noise=4)
    sites = ["big"] * 120 + ["fair"] * 70 + ["tiny"] * 10 + ["one class"] * 30
    samples_df = samples(spark, x, np.where(np.arange(230) < 200, y, 0), site=sites)
    all_groups_df = comparison.compare_within_groups(
        samples_df, "id", ["site"], SMALL_LEARNERS
    )
    single_group_df = comparison.compare_within_groups(
        samples_df.where("site = 'fair'"), "id", ["site"], SMALL_LEARNERS
    )
    assert_rows(
        all_groups_df.where("site = 'fair' AND status = 'ok'"),
        collect_sorted_tuples(single_group_df),
    )
    ungrouped_df = comparison.compare_models(
        samples_df.where("site = 'fair'"), "id", [KernelSvm()]
    ).summary()
    assert_rows(
        single_group_df.where("model = 'SVM'").drop("site", "status"),
        collect_sorted_tuples(ungrouped_df),
    )
    expected = [
        (site, learner.name, "too_small", *[None] * 11)
        for site in ("tiny", "one class")
        for learner in SMALL_LEARNERS
    ]
    assert_rows(all_groups_df.where("status != 'ok'"), expected)


def test_does_not_raise_when_all_groups_are_too_small(spark):
    samples_df = samples(spark, *make_blobs(4), site=["p", "p", "p", "q"])
    summary_df = comparison.compare_within_groups(
        samples_df, "id", ["site"], [KernelSvm()]
    )
    assert collect_sorted_tuples(summary_df.select("site", "status")) == [
        ("p", "too_small"),
        ("q", "too_small"),
    ]


def test_both_models_meet_score_thresholds_on_feature_table(
    spark, data_dir, labelled_count
):
    summary = {
        row["model"]: row
        for row in rows_of(queries.train_and_compare_models(spark, data_dir))
    }
    folds = rows_of(queries.cross_validate(spark, data_dir))
    train_size = expected_split_sizes(labelled_count)[0]
    assert set(summary) == {"SVM", "RandomForest"}
    for model, row in summary.items():
        assert (
            get_split_sizes(row) == expected_split_sizes(labelled_count)
            and lowest_score(row) > 0.75
        )
        accuracies = [fold["accuracy"] for fold in folds if fold["model"] == model]
        assert np.mean(accuracies) == pytest.approx(row["cv_mean_accuracy"])
    for fold in folds:
        assert lowest_score(fold) >= 0.72
        assert (
            fold["scored_rows"]
            == train_size // 5 + (fold["fold"] < train_size % 5)
            == train_size - fold["fit_rows"]
        )


def test_csv_round_trip_preserves_scores(spark, awkward_dir):
    direct_df = queries.compare_models(spark, awkward_dir).drop("model_rank")
    assert_rows(
        direct_df,
        collect_sorted_tuples(queries.train_and_compare_models(spark, awkward_dir)),
    )


def test_held_out_confusion_matrices_are_dense_and_match_scores(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        queries, "scratch_path", lambda spark, purpose: f"{tmp_path}/{purpose}"
    )
    cells = rows_of(queries.evaluate_split(spark, data_dir))
    split_sizes = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(preparation.split_sizes(spark, data_dir))
    }
    report = {
        row[:4]: row[4:]
        for row in collect_sorted_tuples(queries.held_out_class_report(spark, data_dir))
    }
    saved_report = read_reports(tmp_path / "evaluation")["class_reports"]
    assert {
        (*row.values(),)[:4]: float(row["f1"]) for row in saved_report
    } == pytest.approx({key: scores[2] for key, scores in report.items()})
    assert len(cells) == 2 * 2 * 5 * 5 and min(map(lowest_score, cells)) >= 0.75
    for model, split, *scores in {
        (c["model"], c["split"], c["accuracy"], c["f1_macro"]) for c in cells
    }:
        matrix_cells = [c for c in cells if (c["model"], c["split"]) == (model, split)]
        actual, predicted = np.array(
            [
                (c["actual"], c["predicted"])
                for c in matrix_cells
                for _ in range(c["sample_count"])
            ]
        ).T
        assert scores == pytest.approx(reference_scores(actual, predicted))
        assert scores == pytest.approx(
            [
                report[model, split, row_type, row_type][2]
                for row_type in ("accuracy", "macro_avg")
            ]
        )
        assert all(
            count == split_sizes[split, label]
            for label, count in Counter(actual).items()
        )


def test_end_to_end_from_images_to_ranked_summary(spark, data_dir):
    best, runner_up = sorted(
        rows_of(queries.images_to_model_summary(spark, data_dir)),
        key=lambda row: row["model_rank"],
    )
    assert best["valid_accuracy"] >= runner_up["valid_accuracy"]
    assert (
        get_split_sizes(best)
        == get_split_sizes(runner_up)
        == expected_split_sizes(best["valid_images"])
    )
    assert (
        best["failed_images"] > 0
        and min(lowest_score(best), lowest_score(runner_up)) > 0.7
    )


def test_accuracy_is_low_for_unpredictable_labels(spark, tiny_dir):
    summary = rows_of(queries.compare_models_numeric_table(spark, tiny_dir))
    assert len(summary) == 2 and all(
        max(row["cv_mean_accuracy"], row["test_accuracy"]) < 0.3 for row in summary
    )


def test_summary_has_one_row_per_collection_and_model(spark, data_dir):
    sql = "SELECT split_part(filepath, '/', 1), count(*) FROM pose_features WHERE label IS NOT NULL GROUP BY 1"
    counts = dict(zip(*run_sql(sql, data_dir).to_pydict().values()))
    summary = rows_of(queries.compare_models_per_collection(spark, data_dir))
    assert sorted(row["collection"] for row in summary) == sorted([*counts] * 2)
    assert {row["status"] for row in summary} == {"ok", "too_small"}
    assert all(
        get_split_sizes(row) == expected_split_sizes(counts[row["collection"]])
        for row in summary
        if row["status"] == "ok"
    )
    for model in ("SVM", "RandomForest"):
        ok_rows = [
            row for row in summary if (row["model"], row["status"]) == (model, "ok")
        ]
        assert np.mean([row["cv_mean_accuracy"] for row in ok_rows]) > 0.5


def test_proportions_are_least_predictive_feature_group(
    spark, data_dir, labelled_count
):
    groups = {
        row["feature_group"]: row
        for row in rows_of(queries.compare_feature_groups(spark, data_dir))
    }
    assert [
        groups[name]["feature_count"]
        for name in ("landmarks", "angles", "proportions", "all")
    ] == [132, 8, 8, 148]
    assert {row["train_size"] for row in groups.values()} == {
        expected_split_sizes(labelled_count)[0]
    }
    assert (
        0.4
        < groups.pop("proportions")["test_accuracy"]
        < 0.75
        < min(map(lowest_score, groups.values()))
    )
