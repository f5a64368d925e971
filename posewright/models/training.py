"""Train classifiers, each with its own preprocessing, on one or more training sets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import quote
from posewright.models.ensemble import HELD_BYTES
from posewright.models.fitted import FittedModels
from posewright.models.forest import RandomForest
from posewright.models.grouped_forest import grow_forests
from posewright.models.inputs import MAX_CLASSES, TrainingSets, filter_by_set_ids
from posewright.models.learner import Learner
from posewright.models.small_sets import large_groups, predict_small_sets
from posewright.models.svm import KernelSvm
from posewright.operators.samples import (
    feature_names,
    assemble_features,
    filter_labelled,
)
from posewright.runtime.concurrency import get_fit_memory_bytes, together
from posewright.runtime.storage import materialize, materialize_columns

# The two models to compare, in reporting order.
LEARNERS = (KernelSvm(), RandomForest())
# Large numbers of groups are hash-partitioned into buckets of roughly this load. A group's load is its row count,
# capped at the size of a full SVM basis.
LOAD_PER_PART = 100_000
FULL_LOAD = KernelSvm.basis_rows


def with_settings(
    learners: Sequence[Learner] = LEARNERS, **settings
) -> tuple[Learner, ...]:
    """Return copies of ``learners``, each updated with the non-None ``settings`` it supports."""
    params = {name: value for name, value in settings.items() if value is not None}
    return tuple(
        replace(est, **{name: params[name] for name in params if hasattr(est, name)})
        for est in learners
    )


def fit_table(table: DataFrame, learners: Sequence[Learner] = LEARNERS) -> FittedModels:
    """Fit on the labelled rows of a table with named feature columns. The models record the feature order."""
    features = feature_names(table)
    samples = assemble_features(filter_labelled(table), features)
    if "filepath" not in samples.columns:
        samples = samples.withColumn("position", F.monotonically_increasing_id())
    return fit(materialize(samples), learners, features=features)


def fit(
    samples: DataFrame,
    learners: Sequence[Learner] = LEARNERS,
    by: Sequence[str] = (),
    *,
    features: Sequence[str] = (),
) -> FittedModels:
    """Fit every learner independently on the labelled samples of each ``by`` group. Intended for a few groups.

    Imputation and scaling use all of those samples; the classifier uses at most ``max_fit_rows``. Rows are sampled
    by hashing all columns, which should include a unique key. If one learner fails, the other fits are cancelled.
    """
    sets = _build_training_sets(samples, learners, by)
    models = together(
        samples.sparkSession,
        lambda est: est.fit(sets.rows_to_fit(samples, est), sets.shapes),
        learners,
    )
    return FittedModels(tuple(learners), tuple(models), tuple(features), sets)


def fit_and_apply(
    samples: DataFrame,
    learners: Sequence[Learner],
    by: Sequence[str],
    apply_fn: Callable[[FittedModels], DataFrame],
) -> DataFrame:
    """Fit the same models as ``fit`` in batches to limit memory use, and union the results of ``apply_fn``.

    ``apply_fn`` receives one learner's models for a few groups at a time. Its result is materialized, and those
    models are released before more are fitted. Concurrency is limited by ``get_fit_memory_bytes``.
    """
    spark = samples.sparkSession
    sets = _build_training_sets(samples, learners, by)
    # Sample each learner's rows for all groups in a single pass, regardless of the number of batches.
    sampled_dfs = dict(
        together(
            spark, lambda est: (est.name, sets.rows_to_fit(samples, est)), learners
        )
    )

    def run_job(job: tuple[Learner, list[str]]) -> DataFrame:
        learner, batch_sets = job[0], sets.only(job[1])
        model = learner.fit(
            filter_by_set_ids(sampled_dfs[learner.name], job[1]), batch_sets.shapes
        )
        return _apply_and_release(
            FittedModels((learner,), (model,), (), batch_sets), apply_fn
        )

    jobs = [
        (learner, set_ids)
        for learner in learners
        for set_ids in learner.cohorts(sets.shapes) or [[]]
    ]
    # Broadcasting a model keeps about three copies of it on the driver.
    max_workers = max(
        1,
        min(
            get_fit_memory_bytes(spark) // (3 * HELD_BYTES),
            spark.sparkContext.defaultParallelism,
        ),
    )
    return reduce(DataFrame.unionByName, together(spark, run_job, jobs, max_workers))


def predict_within_groups(
    train_df: DataFrame, test_df: DataFrame, learner: Learner, by: Sequence[str]
) -> DataFrame:
    """Compute ``fit(train_df, [learner], by).predict(test_df)`` for any number of groups, using shared Spark jobs."""
    large_lookup = large_groups(train_df, test_df, learner, by)
    dfs = (train_df, test_df)
    if not large_lookup.totals["groups"]:
        return predict_small_sets(*dfs, learner, by)
    large_preds = _predict_large_sets(
        *(large_lookup.attach(df, how="left_semi") for df in dfs), learner, by
    )
    small_preds = predict_small_sets(
        *(large_lookup.attach(df, how="left_anti") for df in dfs), learner, by
    )
    return large_preds.unionByName(small_preds)


def _predict_large_sets(
    train_df: DataFrame, test_df: DataFrame, learner: Learner, by: Sequence[str]
) -> DataFrame:
    if isinstance(learner, RandomForest):
        sets = TrainingSets.of(train_df, by)
        forests = FittedModels(
            (learner,), (grow_forests(train_df, sets, learner),), (), sets
        )
        return _apply_and_release(forests, lambda models: models.predict(test_df))

    keys = list(map(quote, by))
    load = (
        train_df.groupBy(*keys)
        .count()
        .selectExpr(f"coalesce(sum(least(count, {FULL_LOAD})), 0)")
        .first()[0]
    )
    num_buckets = 1 + load // LOAD_PER_PART
    dfs = [
        df.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
        for df in (train_df, test_df)
    ]
    if num_buckets > 1:
        # Sort before materializing so that reading one bucket can skip the others.
        dfs = [
            materialize_columns(
                df.orderBy("_part", F.xxhash64(*map(quote, df.columns)))
            )
            for df in dfs
        ]

    def predict_bucket(bucket_id: int) -> DataFrame:
        bucket_train_df, bucket_test_df = (
            df.where(F.col("_part") == bucket_id).drop("_part") for df in dfs
        )
        return fit_and_apply(
            bucket_train_df,
            [learner],
            by,
            lambda models: models.predict(bucket_test_df),
        )

    return reduce(DataFrame.union, map(predict_bucket, range(num_buckets)))


def class_labels(table: DataFrame) -> list:
    """Return the table's distinct labels in sorted order."""
    labels = filter_labelled(table).selectExpr("label").distinct().take(MAX_CLASSES + 1)
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"There are over {MAX_CLASSES} classes.")
    return sorted(row.label for row in labels)


def _build_training_sets(
    samples: DataFrame, learners: Sequence[Learner], by: Sequence[str]
) -> TrainingSets:
    if len({learner.name for learner in learners}) < len(learners):
        raise ValueError("Every learner needs a name of its own.")
    sets = TrainingSets.of(samples, by)
    if not (sets.shapes or by):
        raise ValueError("There are no labelled samples to fit on.")
    return sets


def _apply_and_release(
    models: FittedModels, apply_fn: Callable[[FittedModels], DataFrame]
) -> DataFrame:
    try:
        return materialize(apply_fn(models))
    finally:
        models.release()
