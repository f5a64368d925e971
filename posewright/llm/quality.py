"""Scores document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a normal distribution over the transformed statistics of a text. Its covariance is shrunk towards
the pooled covariance, and then towards a diagonal target; cross-validation selects the shrinkage. Spark
aggregates the moments and the validation losses over all labelled documents, without sampling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posewright.llm.batches import (
    RaggedArray,
    prepare_workers,
    to_struct_array,
    make_text_udf,
)
from posewright.llm.text_statistics import STATISTICS, transformed_statistics
from posewright.runtime.shaping import Lookup
from posewright.runtime.storage import materialize

NUM_FOLDS = 5
# Statistics and losses are rounded to multiples of 1 / QUANTIZATION_SCALE, so their sums are exact in any order.
QUANTIZATION_SCALE = 1024
# Added to every variance, so a statistic that was constant in training does not give other values zero likelihood.
MIN_VARIANCE = 0.05**2

_PREDICTION_SCHEMA = "score double, log_odds double"


class Shrinkage(NamedTuple):
    """Weights for shrinking a class covariance towards the pooled covariance, then towards the diagonal target."""

    pooled: float
    diagonal: float


# Ordered strongest first, so ties resolve to the strongest shrinkage.
SHRINKAGES = tuple(
    Shrinkage(*weights) for weights in product((0.9, 0.5, 0.1), (0.5, 0.1, 0.01))
)


@dataclass(frozen=True)
class QualityModel:
    """Log priors, ``means`` and lower Cholesky ``factors`` of the covariances for classes 0 and 1."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def of_moments(cls, moments: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
        """Fit a model from ``moments``, the per-class sums of the outer products of (1, statistics)."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        total = max(counts.sum(), 1)
        global_mean = sums.sum(axis=0) / total
        target = np.diag(
            np.maximum(np.diag(products.sum(axis=0)) / total - global_mean**2, 0)
            + MIN_VARIANCE
        )
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                log_priors, np.stack([global_mean] * 2), np.sqrt(np.stack([target] * 2))
            )

        means = sums / counts[:, None]
        class_covs = (
            products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        )
        blended = (1 - shrinkage.pooled) * class_covs + shrinkage.pooled * np.tensordot(
            counts / total, class_covs, 1
        )
        covariances = (1 - shrinkage.diagonal) * blended + shrinkage.diagonal * target
        return cls(log_priors, means, np.linalg.cholesky(covariances))

    def log_odds(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior log odds of class 1 against class 0."""
        whitened = np.einsum(
            "cij,cnj->cni", self._inverse_factors, statistics - self.means[:, None]
        )
        log_joint_0, log_joint_1 = (
            self._log_weights[:, None] - np.square(whitened).sum(axis=2) / 2
        )
        return log_joint_1 - log_joint_0

    @cached_property
    def _inverse_factors(self) -> np.ndarray:
        return np.linalg.inv(self.factors)

    @cached_property
    def _log_weights(self) -> np.ndarray:
        return self.log_priors - np.log(
            np.diagonal(self.factors, axis1=1, axis2=2)
        ).sum(axis=1)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize one row per input row: ``doc_id`` and the transformed ``statistics`` of its full text.

    A null text is treated as empty, and all statistics of an empty text are 0. Other columns are ignored.
    """
    return materialize(
        docs.select("doc_id", _statistics_column(docs).alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    shrinkages: Sequence[Shrinkage] = SHRINKAGES,
) -> QualityModel:
    """Fit a model on all ``doc_stats`` rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other labels, null ids and labels without a document are ignored. Conflicting labels resolve to the minimum, and
    documents are not deduplicated. If a class has no rows, as with empty tables, all texts get the same score:
    the proportion of class 1 with add-one smoothing.
    """
    if not shrinkages or not all(
        0 <= pooled <= 1 and 0 < diagonal <= 1 for pooled, diagonal in shrinkages
    ):
        raise ValueError(
            "Shrinkages lie between 0 and 1, and the diagonal one must be above 0."
        )
    prepare_workers(doc_stats.sparkSession)
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS label").where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    valid_labels = Lookup.of(
        valid_labels.groupBy("doc_id").agg(F.expr("min(label) AS label")), ["doc_id"]
    )
    examples = valid_labels.attach(doc_stats.select("doc_id", "statistics"))
    examples = materialize(
        examples.selectExpr(
            f"pmod(xxhash64(doc_id), {NUM_FOLDS}) AS fold", "label", "statistics"
        )
    )

    moments = _sum_batch_counts(examples, _moments) / QUANTIZATION_SCALE**2
    total_moments = moments.sum(axis=0)
    fold_models = [
        [QualityModel.of_moments(total_moments - held_out, s) for s in shrinkages]
        for held_out in moments
    ]

    def sum_squared_errors(
        folds: np.ndarray, classes: np.ndarray, statistics: np.ndarray
    ) -> np.ndarray:
        errors = np.zeros(len(shrinkages))
        for fold, models in enumerate(fold_models):
            scores = _sigmoid(
                np.array(
                    [model.log_odds(statistics[folds == fold]) for model in models]
                )
            )
            errors += np.rint(
                QUANTIZATION_SCALE * np.square(scores - classes[folds == fold])
            ).sum(axis=1)
        return errors

    return QualityModel.of_moments(
        total_moments,
        shrinkages[_sum_batch_counts(examples, sum_squared_errors).argmin()],
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the class 1 ``score`` (0 to 1) and its ``log_odds`` for each row, including duplicates.

    Identical texts get identical scores, and empty texts are scored like any other. No shuffle is required.
    """
    prepare_workers(doc_stats.sparkSession)
    return doc_stats.select(
        "doc_id", _prediction_column(F.col("statistics"), model).alias("found")
    ).select("doc_id", "found.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose text scores at least ``threshold``, leaving all columns unchanged."""
    return docs.where(
        _prediction_column(_statistics_column(docs), model)["score"] >= threshold
    )


def _statistics_column(docs: DataFrame) -> Column:
    return make_text_udf(docs.sparkSession, _rounded_statistics, "array<float>")("text")


def _rounded_statistics(texts: pa.Array) -> pa.Array:
    rounded = (
        np.rint(transformed_statistics(texts) * QUANTIZATION_SCALE) / QUANTIZATION_SCALE
    ).astype(np.float32)
    return RaggedArray.of_lengths(
        rounded.ravel(), np.full(len(rounded), len(STATISTICS))
    ).to_lists()


def _prediction_column(statistics: Column, model: QualityModel) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(vectors: pa.Array) -> pa.Array:
        log_odds = model.log_odds(_to_matrix(vectors))
        return to_struct_array(score=_sigmoid(log_odds), log_odds=log_odds)

    return predict(statistics)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(-1, len(STATISTICS))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _moments(
    folds: np.ndarray, classes: np.ndarray, statistics: np.ndarray
) -> np.ndarray:
    rows = QUANTIZATION_SCALE * np.column_stack([np.ones(len(statistics)), statistics])
    groups = [
        [rows[(folds == fold) & (classes == label)] for label in (0, 1)]
        for fold in range(NUM_FOLDS)
    ]
    return np.array(
        [[group.T @ group for group in fold_groups] for fold_groups in groups]
    )


def _sum_batch_counts(
    examples: DataFrame,
    agg_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``agg_fn`` to each batch's folds, labels and statistics, and sum the resulting integer-valued arrays."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subtotals = agg_fn(
                batch["fold"].to_numpy(),
                batch["label"].to_numpy(),
                _to_matrix(batch["statistics"]),
            )
            yield pa.record_batch(
                {
                    "place": np.arange(subtotals.size),
                    "amount": subtotals.ravel().astype(np.int64),
                }
            )

    totals = agg_fn(np.zeros(0), np.zeros(0), np.zeros((0, len(STATISTICS))))
    grouped = examples.mapInArrow(aggregate_batches, "place long, amount long").groupBy(
        "place"
    )
    for index, total in grouped.agg(
        F.expr("sum(cast(amount AS decimal(28)))")
    ).collect():
        totals.flat[index] = total
    return totals
