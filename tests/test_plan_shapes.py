"""Tests for the physical plan properties that determine query cost at scale."""

from __future__ import annotations

import re

import pytest

from posewright.operators import features
from posewright.operators.poses import complete_poses
from posewright.plans.upsert import monthly_batches
from posewright.queries import evaluation, feature_files, poses, preparation
from posewright.sources import feature_csv
from posewright.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> list[str]:
    """Return the input columns of each hash-partitioned exchange in the plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning", plan
    )


def test_feature_extraction_avoids_shuffles_and_python_udfs(spark, tiny_dir, plan_of):
    plan = plan_of(
        features.feature_columns(
            complete_poses(read_table(spark, tiny_dir, "pose_detections"))
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("transform(") == 1


def test_csv_is_parsed_once_without_shuffles_or_python_udfs(spark, tiny_dir, plan_of):
    files_df = read_table(spark, tiny_dir, "feature_csv_files")
    plan = plan_of(feature_csv.typed_cells(feature_csv.parse_contents(files_df)))
    assert not re.search("Exchange|Python", plan)
    assert len(re.findall(r"array_remove\(regexp_extract_all", plan)) == 1


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (preparation.class_distribution, "label:string"),
        (preparation.train_valid_test_split, "filepath:string,label:string"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, plan_of, query, columns):
    assert set(
        re.findall("ReadSchema: struct<(.*)>", plan_of(query(spark, tiny_dir)))
    ) == {columns}


def test_filters_are_pushed_down_to_scan(spark, tiny_dir, plan_of):
    confusion_df = evaluation.confusion_matrix(spark, tiny_dir)
    assert re.search(
        r"PushedFilters: .*In\(split, \[test,valid\]\)", plan_of(confusion_df)
    )
    batch_df = next(monthly_batches(read_table(spark, tiny_dir, "pose_detections")))
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan_of(batch_df))


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (poses.point_distance, 1),
        (poses.class_mean_skeleton, 2),
        (feature_files.validate_feature_files, 0),
        (preparation.standard_scale, 0),
        (preparation.encode_labels, 0),
        (evaluation.confusion_matrix, 3),
        (evaluation.cv_summary, 3),
        (evaluation.model_agreement, 2),
    ],
)
def test_queries_scan_once_with_bounded_shuffles_and_no_cross_joins(
    spark, tiny_dir, plan_of, query, most
):
    plan = plan_of(query(spark, tiny_dir))
    assert plan.count("ReadSchema") == 1 and len(get_shuffled_columns(plan)) <= most
    assert not re.search("NestedLoop|Cartesian", plan)
