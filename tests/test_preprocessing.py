from __future__ import annotations

import math

import numpy as np
import pytest

from posewright.operators import scaling
from posewright.operators.samples import (
    LabelEncoding,
    assemble_features,
    list_as_features,
    expand_features,
)
from posewright.operators.scaling import Scaler
from posewright.queries import poses, preparation
from posewright.skeleton import FEATURES
from tests.builders import INF, NAN, samples
from tests.comparing import assert_rows, rows_of, collect_sorted_tuples


def test_imputation_and_scaling_match_hand_computed_values(spark):
    scaler = Scaler.fit(
        samples(
            spark, [[1, 5, NAN], [NAN, 5, None], [3, 5, NAN], [None, 5, NAN]], "abab"
        )
    )
    test_df = samples(spark, [[NAN, 7, 1], [4, None, None]], "ab")
    imputed_df = expand_features(scaler.impute(test_df), ["x", "y.1", "z"])
    assert_rows(imputed_df, [(0, "a", 2.0, 7.0, None), (1, "b", 4.0, 5.0, None)])
    assert_rows(
        scaler.standardize(test_df),
        [(0, "a", [0, 2, None]), (1, "b", [2 / math.sqrt(0.5), 0, None])],
    )
    assert_rows(
        scaler.for_kernel(test_df),
        [(0, "a", [0, 2]), (1, "b", [2 / math.sqrt(0.5), 0])],
    )


def test_kernel_width_handles_constant_and_all_missing_features(spark):
    train_df = samples(
        spark,
        [[1, 2, 3, 0.1, NAN], [2, 9, 0, 0.1, NAN], [NAN] * 5],
        "aba",
        site=["p", "q", "r"],
    )
    expected = [
        ("*", 3, 4, 0.75, 1 / 3),
        ("p", 1, 4, 0.0, 1.0),
        ("q", 1, 4, 0.0, 1.0),
        ("r", 1, 0, None, None),
    ]
    assert_rows(scaling.kernel_widths(train_df, "site", "*"), expected)


def test_infinite_values_are_rejected_in_fit_and_impute(spark):
    finite_df = samples(spark, [[1.0], [2.0]], "ab")
    infinite_df = samples(spark, [[1.0], [-INF]], "ab")
    with pytest.raises(Exception, match="infinite"):
        Scaler.fit(infinite_df)
    with pytest.raises(Exception, match="infinite"):
        Scaler.fit(finite_df).impute(infinite_df).collect()


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_each_fold_is_scaled_with_out_of_fold_statistics(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    raw_features = {
        row["filepath"]: row["features"]
        for row in rows_of(preparation.select_features(spark, input_dir))
    }
    scaled_rows = rows_of(preparation.out_of_fold_scaling(spark, input_dir))
    x = np.array([raw_features[row["filepath"]] for row in scaled_rows], float)
    folds = np.array([row["fold"] for row in scaled_rows])
    expected = np.full_like(x, NAN)
    for fold, col_idx in np.ndindex(5, x.shape[1]):
        train_values = x[folds != fold, col_idx]
        observed = train_values[~np.isnan(train_values)]
        if len(observed):
            scale = (
                np.nan_to_num(train_values, nan=observed.mean()).std()
                if np.ptp(observed)
                else 1
            )
            expected[folds == fold, col_idx] = np.nan_to_num(
                (x[folds == fold, col_idx] - observed.mean()) / scale
            )
    np.testing.assert_allclose(
        np.array([row["features"] for row in scaled_rows], float), expected, atol=1e-9
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    labeled_rows = [
        row
        for row in rows_of(preparation.select_features(spark, input_dir))
        if row["label"] is not None
    ]
    actual = collect_sorted_tuples(
        preparation.approx_feature_quantiles(spark, input_dir)
    )
    assert len(actual) == len({row["label"] for row in labeled_rows}) * len(FEATURES)
    for label, feature, count, *quantiles in actual:
        raw_values = (
            row["features"][FEATURES.index(feature)]
            for row in labeled_rows
            if row["label"] == label
        )
        values = sorted(value for value in raw_values if value is not None)
        assert count == len(values)
        for prob, quantile in zip((0.05, 0.5, 0.95), quantiles):
            allowed = values[
                max(0, math.floor((prob - 0.01) * count) - 1) : math.ceil(
                    (prob + 0.01) * count
                )
                + 1
            ]
            assert quantile in (allowed or [None])


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (poses.flatten_landmarks, 132),
        (poses.pose_feature_table, 148),
        (preparation.impute_mean, 148),
        (preparation.standard_scale, 148),
        (preparation.out_of_fold_scaling, 148),
    ],
)
def test_named_columns_match_feature_array(spark, tiny_dir, query, count):
    wide_df = query(spark, tiny_dir, named=True)
    assert wide_df.columns[-count:] == list(FEATURES[:count])
    assert_rows(
        assemble_features(wide_df, FEATURES[:count]),
        collect_sorted_tuples(query(spark, tiny_dir)),
    )


def test_numeric_labels_are_ordered_by_value_and_can_be_decoded(spark):
    df = spark.createDataFrame([(2,), (10,), (1,), (None,), (10,)], "label int")
    encoding = LabelEncoding(df)
    assert dict(collect_sorted_tuples(encoding.dictionary)) == {1: 0, 2: 1, 10: 2}
    assert collect_sorted_tuples(
        encoding.decode(encoding.encode(df).drop("label"))
    ) == [(0, 1), (1, 2), (2, 10), (2, 10)]


@pytest.mark.parametrize(
    ("columns", "message"),
    [("a int, b int", "label"), ("filepath string, label int", "feature")],
)
def test_table_missing_label_or_feature_columns_is_rejected(spark, columns, message):
    with pytest.raises(ValueError, match=message):
        assemble_features(spark.createDataFrame([], columns))


def test_short_and_null_arrays_are_padded(spark):
    df = spark.createDataFrame(
        [(1, [1.0, NAN, 3.0]), (2, [4.0]), (3, None)], "id int, vector array<float>"
    )
    assert collect_sorted_tuples(list_as_features(df, "vector")) == [
        (1, [1, None, 3]),
        (2, [4, None, None]),
        (3, [None] * 3),
    ]
