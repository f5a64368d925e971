"""Queries that prepare the feature table for training: profiling, label encoding, splitting and scaling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from posewright.operators import profiles, scaling, splits
from posewright.operators.samples import (
    LabelEncoding,
    feature_names,
    assemble_features,
    filter_labelled,
    expand_features,
    with_collection,
)
from posewright.operators.scaling import Scaler
from posewright.runtime.storage import materialize
from posewright.skeleton import FEATURES
from posewright.sources.tables import read_table

# Sentinel key for the whole table; it cannot collide with a collection name.
WHOLE_TABLE_KEY = "/"

_CELLS = f"""
    WITH samples AS (
        SELECT filepath, label, [CASE WHEN NOT isnan(v) THEN v END FOR v IN [{', '.join(FEATURES)}]] AS features
        FROM pose_features),
    cells AS (
        SELECT filepath, label, unnest(range({len(FEATURES)})) AS place, unnest(features) AS value FROM samples),
    training_cells AS (
        SELECT *, avg(value) OVER (PARTITION BY collection, place) AS fill
        FROM (SELECT *, unnest([split_part(filepath, '/', 1), '/']) AS collection FROM cells WHERE label IS NOT NULL)),
    parameters AS (
        SELECT collection, place, count(value) AS present_count, count(*) - count(value) AS missing_count,
               avg(value) AS fill_value,
               CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(coalesce(value, fill)) END AS scale,
               CASE count(DISTINCT value) WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'ok' END AS status
        FROM training_cells GROUP BY ALL)
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's path and label, with the feature columns assembled into an ordered vector."""
    return assemble_features(_read_feature_table(spark, data_dir)).selectExpr(
        "filepath", "label", "features"
    )


FEATURE_VECTORS_SQL = f"{_CELLS} SELECT * FROM samples"


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples, classes, features and missing values."""
    return profiles.dataset_profile(_read_feature_table(spark, data_dir))


DATASET_PROFILE_SQL = f"""{_CELLS}
    SELECT count(*) AS sample_count, count(label) AS labelled_count, count(DISTINCT label) AS class_count,
           {len(FEATURES)}::BIGINT AS feature_count,
           coalesce(sum(len(features) - list_count(features)), 0)::BIGINT AS missing_cells,
           count(*) FILTER (list_count(features) < len(features)) AS incomplete_rows
    FROM samples
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples in each class, ranked by descending count."""
    return profiles.class_distribution(_read_feature_table(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
    SELECT label, count(*) AS sample_count, (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS position
    FROM pose_features WHERE label IS NOT NULL GROUP BY label
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and the lower and upper quantiles of each feature per class."""
    return profiles.feature_quantiles(_read_feature_table(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an integer label ID to each labelled sample."""
    samples = _read_labels(spark, data_dir)
    return LabelEncoding(samples).encode(samples)


LABEL_CODES_SQL = """
    SELECT filepath, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_id
    FROM pose_features WHERE label IS NOT NULL
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled samples as a test set, stratified by class."""
    return splits.stratified_split(_read_labels(spark, data_dir), "filepath")


def train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled samples 70/10/20 into train, validation and test sets, stratified by class."""
    return splits.train_valid_test_split(_read_labels(spark, data_dir), "filepath")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples per class in the train, validation and test sets."""
    return splits.split_sizes(train_valid_test_split(spark, data_dir))


SPLIT_SIZES_SQL = """
    WITH classes AS (SELECT label, count(*) AS c FROM pose_features WHERE label IS NOT NULL GROUP BY label),
    before_test AS (SELECT *, sum(c) OVER () AS n, n - (n + 4) // 5 AS m FROM classes),
    after_test AS (
        SELECT label, c, c * m // n
               + (row_number() OVER (ORDER BY c * m % n DESC, label) <= m - sum(c * m // n) OVER ())::INT AS r
        FROM before_test),
    before_valid AS (SELECT *, sum(r) OVER () AS n, n - (n + 7) // 8 AS m FROM after_test),
    after_valid AS (
        SELECT label, c, r, r * m // n
               + (row_number() OVER (ORDER BY r * m % n DESC, label) <= m - sum(r * m // n) OVER ())::INT AS t
        FROM before_valid)
    SELECT split, label, size::BIGINT AS sample_count, (sum(size) OVER (PARTITION BY split))::BIGINT AS split_size
    FROM (SELECT label, unnest(['train', 'valid', 'test']) AS split, unnest([t, r - t, c - r]) AS size FROM after_valid)
"""


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/validation/test split with the training samples assigned to five stratified folds."""
    return splits.train_valid_test_split(
        _read_labels(spark, data_dir), "filepath", splits.FOLDS
    )


def approx_train_valid_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled samples approximately 70/10/20, keeping assignments stable as the table grows."""
    return splits.stable_split(_read_labels(spark, data_dir), "filepath")


def impute_mean(
    spark: SparkSession, data_dir: str, *, named: bool = False
) -> DataFrame:
    """Impute missing values in all samples using the feature means of the labelled samples."""
    return _preprocess(
        _read_feature_table(spark, data_dir),
        lambda df: Scaler.fit(filter_labelled(df)).impute(df),
        named,
    )


IMPUTED_SQL = f"""{_CELLS}
    SELECT filepath, label,
           list(CASE WHEN status != 'empty' THEN coalesce(value, fill_value) END ORDER BY place) AS features
    FROM cells JOIN parameters USING (place) WHERE collection = '/' GROUP BY ALL
"""


def standard_scale(
    spark: SparkSession, data_dir: str, *, named: bool = False
) -> DataFrame:
    """Impute and standardise all samples using the statistics of the labelled samples."""
    return _preprocess(
        _read_feature_table(spark, data_dir),
        lambda df: Scaler.fit(filter_labelled(df)).standardize(df),
        named,
    )


STANDARDIZED_SQL = f"""{_CELLS}
    SELECT filepath, label, list((coalesce(value, fill_value) - fill_value) / scale ORDER BY place) AS features
    FROM cells JOIN parameters USING (place) WHERE collection = '/' GROUP BY ALL
"""


def rbf_gamma_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SVM's RBF kernel gamma per collection and for the whole table."""
    return scaling.kernel_widths(
        with_collection(filter_labelled(select_features(spark, data_dir))),
        "collection",
        WHOLE_TABLE_KEY,
    )


KERNEL_WIDTHS_SQL = f"""{_CELLS}
    SELECT collection, count(DISTINCT filepath) AS train_rows,
           (count(DISTINCT place) FILTER (status != 'empty'))::INT AS feature_count,
           var_pop(CASE status WHEN 'constant' THEN 0 ELSE (coalesce(value, fill) - fill) / scale END) AS cell_variance,
           CASE WHEN cell_variance = 0 THEN 1 ELSE 1 / (feature_count * cell_variance) END AS gamma
    FROM training_cells JOIN parameters USING (collection, place) GROUP BY collection
"""


def collection_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics per collection, flagging empty and constant features."""
    labelled_df = filter_labelled(_read_feature_table(spark, data_dir))
    return scaling.scaling_statistics(
        with_collection(assemble_features(labelled_df)),
        feature_names(labelled_df),
        ["collection"],
    )


SCALING_STATISTICS_SQL = f"""{_CELLS}
    SELECT collection, {list(FEATURES)}[place + 1] AS feature, present_count, missing_count, fill_value, scale, status
    FROM parameters WHERE collection != '/'
"""


def out_of_fold_scaling(
    spark: SparkSession, data_dir: str, *, named: bool = False
) -> DataFrame:
    """Split the labelled samples into five folds and standardise each using the statistics of the other four."""

    def scale_out_of_fold(df: DataFrame) -> DataFrame:
        folds_df = materialize(splits.stratified_folds(df, "filepath"))
        return Scaler.fit_out_of_fold(folds_df, splits.FOLDS).standardize(folds_df)

    return _preprocess(_read_feature_table(spark, data_dir), scale_out_of_fold, named)


def _preprocess(
    features_df: DataFrame, transform: Callable[[DataFrame], DataFrame], named: bool
) -> DataFrame:
    samples = transform(
        assemble_features(features_df).selectExpr("filepath", "label", "features")
    )
    return expand_features(samples, feature_names(features_df)) if named else samples


def _read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pose_features")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(_read_feature_table(spark, data_dir)).selectExpr(
        "filepath", "label"
    )
