"""Retraining job: refit on a growing feature table and promote a model only if it outperforms the serving model.

A month is complete once its history record is committed, which is the last step. The latest record identifies the
serving model, so an interrupted month does not affect serving and can safely be rerun.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from posewright.models.fitted import FittedModels
from posewright.models.forest import RandomForest
from posewright.models.svm import KernelSvm
from posewright.models.training import fit
from posewright.operators.samples import assemble_features
from posewright.operators.splits import stable_split
from posewright.plans.upsert import batches_by_month, merge_detections
from posewright.runtime.concurrency import together
from posewright.runtime.storage import materialize_and_measure
from posewright.skeleton import FEATURES
from posewright.sources.stored_table import StoredTable

HISTORY_SCHEMA = (
    "month date, sample_count bigint, train_size bigint, valid_size bigint, test_size bigint, svm_accuracy double, "
    "forest_accuracy double, previous_accuracy double, serving_model string, serving_since date, test_accuracy double"
)
SPLITS = ("train", "valid", "test")


@dataclass(frozen=True)
class ModelStore:
    """Registry of all promoted models, keyed by training month, with one ``HISTORY_SCHEMA`` record per month."""

    spark: SparkSession
    path: str

    def history(self) -> DataFrame:
        return (
            self._lines.read()
            if self._lines.exists()
            else self.spark.createDataFrame([], HISTORY_SCHEMA)
        )

    def latest(self) -> Row | None:
        return (
            self._lines.read().orderBy(F.desc("month")).first()
            if self._lines.exists()
            else None
        )

    def is_finished(self, month: date) -> bool:
        return self._lines.has_commit(_month_index(month))

    def finish(self, month: date, *values) -> None:
        record = F.struct(*map(F.lit, (month, *values))).cast(
            f"struct<{HISTORY_SCHEMA}>"
        )
        self._lines.commit(
            self.spark.range(0, 1, 1, 1).select(F.inline(F.array(record))),
            _month_index(month),
        )

    def model_path(self, month: date) -> str:
        """Return the path of the model promoted in ``month``, for use with ``FittedModels.load``."""
        return f"{self.path}/models/{month:%Y-%m}"

    def serving(self) -> FittedModels:
        latest = self.latest()
        if latest is None or latest.serving_since is None:
            raise FileNotFoundError(f"No model has been promoted at {self.path}")
        return FittedModels.load(self.spark, self.model_path(latest.serving_since))

    @property
    def _lines(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/history")


def retrain_monthly(
    detections: DataFrame,
    feature_table: StoredTable,
    store: ModelStore,
    svm: KernelSvm = KernelSvm(),
    forest: RandomForest = RandomForest(),
) -> DataFrame:
    """Run ``retrain`` for each UTC month in which detections arrived, oldest first, and return the store's history."""
    for month, batch in batches_by_month(detections).items():
        retrain(month, batch, feature_table, store, svm, forest)
    return store.history()


def retrain(
    month: date,
    detections: DataFrame,
    feature_table: StoredTable,
    store: ModelStore,
    svm: KernelSvm = KernelSvm(),
    forest: RandomForest = RandomForest(),
) -> None:
    """Upsert a full month of ``detections`` into ``feature_table``, refit, and serve the best model on validation.

    Splits are stable as the table grows, so training files never leak into validation. Ties go to the serving model,
    then to the SVM. Fitting is skipped if the training set has fewer than two labels or the validation set is empty.
    Only the selected model is evaluated on the test set. Rerunning a completed month is a no-op.
    """
    month = month.replace(day=1)
    if store.is_finished(month):
        return
    latest = store.latest()
    if latest and latest.month > month:
        raise ValueError(
            f"{month:%Y-%m} cannot follow {latest.month:%Y-%m}, whose samples it would learn from."
        )

    merge_detections(feature_table, detections)
    samples = assemble_features(
        feature_table.read().select("filepath", "label", *FEATURES), FEATURES
    )
    split_df, split_stats = materialize_and_measure(
        stable_split(samples, "filepath"),
        **{split: f"count_if(split = '{split}')" for split in SPLITS},
        learnable="nvl(min(if(split = 'train', label, NULL)) != max(if(split = 'train', label, NULL)), false)",
    )
    train_df, valid_df, test_df = (
        split_df.where(F.col("split") == split) for split in SPLITS
    )

    def evaluate_candidates(fit_month: date) -> list[_CandidateModel]:
        models = (
            fit(train_df, [svm, forest], features=FEATURES)
            if fit_month == month
            else store.serving()
        )
        scores = _accuracies(models, valid_df)
        return [
            _CandidateModel(learner.name, fit_month, models, scores.get(learner.name))
            for learner in models.learners
        ]

    fit_months = [latest.serving_since] if latest and latest.serving_since else []
    fit_months += [month] if split_stats["learnable"] and split_stats["valid"] else []
    candidate_groups = together(store.spark, evaluate_candidates, fit_months)
    candidates = [candidate for group in candidate_groups for candidate in group]

    serving_info = None, None, None
    if candidates:
        best = max(candidates, key=lambda candidate: candidate.accuracy or 0)
        selected_model = best.models.only({best.name: best.name})
        if best.since == month:
            selected_model.save(store.model_path(month))
        serving_info = (
            best.name,
            best.since,
            _accuracies(selected_model, test_df).get(best.name),
        )
    for group in candidate_groups:
        group[0].models.release()

    scores = {
        candidate.name if candidate.since == month else None: candidate.accuracy
        for candidate in candidates
    }
    counts = [split_stats[split] for split in SPLITS]
    store.finish(
        month,
        sum(counts),
        *counts,
        *map(scores.get, (svm.name, forest.name, None)),
        *serving_info,
    )


@dataclass(frozen=True)
class _CandidateModel:
    """A model identified by ``name`` within ``models``, with its training month and validation accuracy, if any."""

    name: str
    since: date
    models: FittedModels
    accuracy: float | None


def _accuracies(models: FittedModels, samples: DataFrame) -> dict[str, float]:
    return dict(
        models.predict(samples)
        .groupBy("model")
        .agg(F.expr("avg(int(predicted = label))"))
        .collect()
    )


def _month_index(month: date) -> int:
    return 12 * month.year + month.month
