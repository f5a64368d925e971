"""Preprocess samples into model inputs. Training and scoring share these steps to stay consistent."""

from __future__ import annotations

import weakref
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.functions.sql import names, over, string_literals, uniform
from posewright.models.learner import Learner, TrainingSetStats
from posewright.operators.samples import filter_labelled
from posewright.operators.scaling import (
    RAISE_ON_INFINITE,
    feature_moments_by_set,
    scaler_table,
)
from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_java
from posewright.runtime.storage import materialize

# A set's labels are stored in one array. Higher cardinality suggests ids or measurements and is rejected.
MAX_CLASSES = 50_000
# Maximum number of training sets whose models are kept at once.
MAX_CACHED_SETS = 200_000
# Stratified sampling counts each class's rows in ``draw`` buckets of about this size.
ROWS_PER_BUCKET = 1000
INPUT_FUNCTION = "posewright_model_input"

_registered = weakref.WeakSet()


@dataclass(frozen=True)
class TrainingSets:
    """Sorted ``labels`` and preprocessing parameters for each group of the ``by`` columns, keyed by ``set_id``."""

    by: tuple[str, ...]
    parameters: Lookup
    known_shapes: dict[str, TrainingSetStats] | None = None

    @classmethod
    def of(cls, samples: DataFrame, by: Sequence[str]) -> TrainingSets:
        """Compute each group's class counts and preprocessing parameters from all its labelled samples."""
        training_df = filter_labelled(samples).selectExpr(
            _set_id_expr(by), "label", "features"
        )
        counts_df = training_df.groupBy("set_id", "label").agg(
            F.expr("count(*) AS size")
        )
        counts_df = counts_df.selectExpr(
            "*", "row_number() OVER (PARTITION BY set_id ORDER BY label) AS number"
        )
        counts_df = counts_df.where(
            f"if(number > {MAX_CLASSES}, raise_error('There are over {MAX_CLASSES} classes.'), true)"
        )
        classes_df = counts_df.groupBy("set_id").agg(
            F.expr("sort_array(collect_list(struct(label, size))) AS classes")
        )
        classes_df = classes_df.selectExpr(
            "set_id", "classes.label AS labels", "classes.size AS class_rows"
        )
        sets_df = scaler_table(feature_moments_by_set(training_df), ["set_id"]).join(
            classes_df.hint("merge"), "set_id"
        )
        return cls(
            tuple(by),
            Lookup.of(
                sets_df,
                ["set_id"],
                "train_rows",
                largest="coalesce(max(train_rows), 0)",
            ),
        )

    @cached_property
    def shapes(self) -> dict[str, TrainingSetStats]:
        if self.known_shapes is not None:
            return self.known_shapes
        shares_expr = "transform(class_rows, size -> size / train_rows)"
        columns = (
            "set_id",
            "train_rows",
            "size(labels)",
            "greatest(feature_count, 1)",
            shares_expr,
        )
        if (
            len(
                rows := self.parameters.table.selectExpr(*columns).take(
                    MAX_CACHED_SETS + 1
                )
            )
            > MAX_CACHED_SETS
        ):
            raise ValueError(
                f"Models can be kept for at most {MAX_CACHED_SETS} groups at a time."
            )
        return {set_id: TrainingSetStats(*stats) for set_id, *stats in sorted(rows)}

    def only(self, set_ids: Sequence[str]) -> TrainingSets:
        """Return a copy restricted to ``set_ids``. Samples from other sets are excluded from training and scoring."""
        table = filter_by_set_ids(self.parameters.table, set_ids)
        return TrainingSets(
            self.by,
            self.parameters.narrowed(table),
            {set_id: self.shapes[set_id] for set_id in set_ids},
        )

    def rows_to_fit(self, samples: DataFrame, learner: Learner) -> DataFrame:
        """Build the input for ``Learner.fit``.

        Sets larger than ``max_fit_rows`` are downsampled, preserving class proportions and at least one row per class.
        """
        draw_expr = uniform(str(learner.seed), names(samples.columns))
        input_expr = model_input_expr(samples.sparkSession, learner)
        keyed_df = filter_labelled(samples).selectExpr(
            _set_id_expr(self.by), "label", "features", f"{draw_expr} AS draw"
        )
        # Training rows may be exact duplicates, so use the partition id to distinguish them.
        df = self.parameters.attach(keyed_df, "spark_partition_id()")
        df = df.selectExpr("*", f"{label_id_expr('label')} AS label_id")
        if self.parameters.totals["largest"] <= learner.max_fit_rows:
            return df.selectExpr("set_id", "label_id", "draw", input_expr)

        quota_expr = f"greatest(1, floor(class_rows[label_id] * least(1D, {learner.max_fit_rows} / train_rows)))"
        # Prefilter at nine standard deviations above the quota; rows beyond that are effectively never selected.
        threshold_expr = (
            "least(1D, (quota + 9 * sqrt(quota) + 40) / class_rows[label_id])"
        )
        candidates_df = df.selectExpr("*", f"{quota_expr} AS quota").where(
            f"draw < {threshold_expr}"
        )
        candidates_df = candidates_df.selectExpr(
            "set_id",
            "label_id",
            f"draw / {threshold_expr} AS draw",
            input_expr,
            "quota",
        )
        return _sample_by_class_quota(materialize(candidates_df))

    def rows_to_score(self, samples: DataFrame) -> DataFrame:
        """Join each sample's features to its set's parameters, nesting all other columns in the ``sample`` struct."""
        other_columns = [name for name in samples.columns if name != "features"]
        keyed_df = samples.selectExpr(
            _set_id_expr(self.by),
            f"struct({names(other_columns)}) AS sample",
            "features",
        )
        return self.parameters.attach(keyed_df, "sample")


def filter_by_set_ids(df: DataFrame, set_ids: Sequence[str]) -> DataFrame:
    return df.where(f"set_id IN ({string_literals(set_ids) or 'NULL'})")


def label_id_expr(label: str) -> str:
    """Return SQL for a label's index in its set's sorted ``labels``, or -1 if absent."""
    return f"int(array_position(labels, {label}) - 1)"


def model_input_expr(spark: SparkSession, learner: Learner) -> str:
    """Return SQL for column ``x``: the preprocessed features that had training values, or a single zero if none did."""
    if spark not in _registered:
        result_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
            "array<double>"
        )
        java_udf = ship_java(spark, __package__, "ModelInput").newInstance()
        spark._jsparkSession.udf().register(INPUT_FUNCTION, java_udf, result_type)
        _registered.add(spark)
    values = "cast(features AS array<double>)"
    scaling_args = "scales, sqrt(gamma)" if learner.scaled else "NULL, NULL"
    return f"""CASE
        WHEN NOT array_size(features) <=> size(fills)
            THEN raise_error('A sample has another number of features than its training set.')
        WHEN feature_count = 0 THEN array(0D)
        WHEN array_contains({values}, double('inf')) OR array_contains({values}, double('-inf')) THEN {RAISE_ON_INFINITE}
        ELSE {INPUT_FUNCTION}({values}, fills, {scaling_args}) END AS x"""


def _sample_by_class_quota(df: DataFrame) -> DataFrame:
    """Select the ``quota`` rows with the lowest ``draw`` per class. Only the bucket containing the cutoff is sorted."""
    class_keys = ["set_id", "label_id"]
    df = df.selectExpr("*", f"floor(draw * ceil(quota / {ROWS_PER_BUCKET})) AS bucket")
    sizes_df = df.groupBy(*class_keys, "quota", "bucket").agg(
        F.expr("count(*) AS size")
    )
    within_quota_df = sizes_df.selectExpr(
        "*", f"quota + size - sum(size) {over(class_keys, 'bucket')} AS room"
    ).where("room > 0")
    cutoffs_df = within_quota_df.groupBy(*class_keys, "quota").agg(
        F.expr("max(bucket) AS last_bucket"), F.expr("min(room) AS room")
    )
    df = Lookup.of(cutoffs_df, class_keys, "quota").attach(df.drop("quota"), "draw")
    last_bucket_df = df.where("bucket = last_bucket").selectExpr(
        "*", f"row_number() {over(class_keys, 'draw')} AS rank"
    )
    sampled_df = df.where("bucket < last_bucket").unionByName(
        last_bucket_df.where("rank <= room").drop("rank")
    )
    return sampled_df.drop("bucket", "last_bucket", "room")


def _set_id_expr(by: Sequence[str]) -> str:
    """Return SQL for ``set_id``, wrapped in a generator because a constant join key would cause nested loop joins."""
    key = f"to_json(struct({names(by)}))" if by else "''"
    return f"explode(array({key})) AS set_id"
