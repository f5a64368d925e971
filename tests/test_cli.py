from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from posewright.cli import main
from tests.builders import DETECTIONS_SCHEMA, day, make_solid_png, make_pose, table
from tests.comparing import collect_sorted_tuples


def test_end_to_end_from_image_folders_to_predictions(spark, tmp_path):
    detections = []
    for image_id in range(40):
        label = ("up", "down")[image_id % 2]
        (tmp_path / "gym" / label).mkdir(parents=True, exist_ok=True)
        (tmp_path / f"gym/{label}/{image_id}.png").write_bytes(
            make_solid_png() if image_id else b""
        )
        pose = make_pose(image_id % 2, {0: (image_id / 40, 0.5, 0, 1)})
        detections.append(
            (image_id, f"gym/{label}/{image_id}.png", label, day(1), day(1), [pose])
        )
    pq.write_table(table(detections, DETECTIONS_SCHEMA), tmp_path / "log.parquet")

    def run_cli(command: str) -> None:
        main(
            ["--quiet", *(arg.replace("@", f"{tmp_path}/") for arg in command.split())]
        )

    def read_csv(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.csv(f"{tmp_path}/{name}", header=True).selectExpr(*columns)
        )

    image_args = "@gym --classes up down --detections @log.parquet"
    run_cli(f"run {image_args} --output @out")
    assert read_csv("out/summary", "model", "test_accuracy") == [
        ("RandomForest", "1.0"),
        ("SVM", "1.0"),
    ]
    run_cli(
        f"extract {image_args} --features @again --failures @failed --state @state --images-per-step 15"
    )
    assert len(list(tmp_path.glob("state/commit_no=*"))) == 3
    assert read_csv("again", "*") == read_csv("out/features", "*")
    assert (
        read_csv("failed", "*")
        == read_csv("out/failures", "*")
        == [("gym/up/0.png", "up", "missing_or_empty")]
    )
    run_cli("fit --features @again --models @models --max-fit-rows 20")
    run_cli("predict --features @again --models @models --output @predicted")
    assert read_csv("predicted", "count_if(predicted = label)") == [(2 * 39,)]
    run_cli(
        "tune --features @again --models @models --svm-costs 1 --gamma-factors 1 --max-depths 2"
    )
    run_cli("classify @gym --detections @log.parquet --models @models --output @sorted")
    predictions = spark.read.parquet(f"{tmp_path}/sorted/predictions").collect()
    assert len(predictions) == 39
    assert all(
        set(row.classes.values()) == {row.filepath.split("/")[1]} for row in predictions
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/sorted/failures")) == [
        ("gym/up/0.png", "missing_or_empty")
    ]


def test_training_with_state_skips_fitting_on_rerun(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        "label,a\n" + "".join(f"{n % 2},{n % 2 + n / 100}\n" for n in range(40))
    )
    paths = {"features": "features.csv", "summary": "summary", "state": "state"}
    for _ in range(2):
        main(
            [
                "--quiet",
                "train",
                *(f"--{option}={tmp_path}/{name}" for option, name in paths.items()),
            ]
        )
        assert len(list(tmp_path.glob("state/*/counts/commit_no=*"))) == 4
    assert (
        collect_sorted_tuples(
            spark.read.csv(f"{tmp_path}/summary", header=True).select("test_accuracy")
        )
        == [("1.0",)] * 2
    )


def test_invalid_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        main(
            [
                "--quiet",
                "train",
                "--features",
                f"{tmp_path}/absent.csv",
                "--summary",
                f"{tmp_path}/summary",
            ]
        )


def test_maintenance_commands_write_outputs(spark, tmp_path):
    detections = [
        (
            n,
            f"gym/{n}.png",
            "ab"[n % 2],
            day(1),
            day(1),
            [make_pose(n % 2, {0: (n / 60, 0.5, 0, 1)})],
        )
        for n in range(60)
    ]
    pq.write_table(table(detections, DETECTIONS_SCHEMA), tmp_path / "log.parquet")
    # Record 7 has the wrong label.
    lines = (
        f"{n}.png,{'ab'[n % 2 and n != 7]},{100 + 50 * (n % 2)},1" for n in range(40)
    )
    (tmp_path / "features.csv").write_text(
        "\n".join(["filepath,label,hip_width,torso_len", *lines])
    )

    def run_and_read_csv(command: str, output: str, *columns: str) -> list[tuple]:
        main(
            ["--quiet", *(arg.replace("@", f"{tmp_path}/") for arg in command.split())]
        )
        return collect_sorted_tuples(
            spark.read.csv(f"{tmp_path}/{output}", header=True).selectExpr(*columns)
        )

    common_args = "--features @features.csv --trees 5"
    assert run_and_read_csv(
        f"review {common_args} --output @suspects",
        "suspects",
        "sample_id",
        "suggested_label",
    ) == [("7.png", "b")]
    assert run_and_read_csv(
        f"explain {common_args} --output @why", "why", "position", "feature"
    )[0] == ("1", "hip_width")
    drift_command = (
        "drift --features @features.csv --detections @log.parquet --output @drift"
    )
    assert (
        run_and_read_csv(drift_command, "drift", "month", "drifted")
        == [("2025-01-01", "true")] * 2
    )
    retrain_command = (
        "retrain --detections @log.parquet --table @table --store @store --trees 5"
    )
    assert run_and_read_csv(
        retrain_command, "store-reports/run=0/history", "sample_count", "serving_model"
    ) == [("60", "SVM")]
