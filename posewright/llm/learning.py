"""Shared training utilities for the small models: bounded, reproducible sampling and an optimizer."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posewright.functions.sql import uniform
from posewright.runtime.storage import materialize

MAX_LABELS = 10_000
# Long texts are not cropped below this size just to fit more rows into a sample.
MIN_WINDOW_SIZE = 1024

Weights = dict[str, np.ndarray]


def balanced_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, stratified as evenly as possible by ``label``.

    Rows are selected by a sort key derived from a hash of all columns, added as ``draw``. Any prefix in ``draw``
    order is also a balanced sample. Rows with a null label are dropped.
    """
    df = df.where("label IS NOT NULL")
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    # ``draw`` approximates a row's rank within its label, so few rows beyond each label's quota need sorting.
    keyed_df = df.join(
        F.broadcast(df.sparkSession.createDataFrame(counts)), "label"
    ).select(*df.columns, F.expr(f"{uniform(str(seed), *df.columns)} * count AS draw"))
    candidates = keyed_df.where(
        F.col("draw")
        < 1.1 * _fair_share_quota(counts["count"].to_pylist(), max_rows) + 10
    )
    return candidates.orderBy("draw").limit(max_rows)


def collect_texts(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a bounded ``sample`` to the driver in ``draw`` order, with at most ``max_bytes`` of text in total.

    The byte budget is split evenly, and bytes unused by short texts are redistributed. A text over its quota is
    cropped to a window at an offset derived from ``draw``, and any ``spans`` are adjusted to match. Trailing rows
    are dropped only if minimum-size windows still exceed the budget. Warns if a label is left without any text.
    """
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    sample = materialize(sample)
    row_sizes = sample.select("label", text_bytes.alias("size")).toArrow()
    quota = max(
        int(_fair_share_quota(row_sizes["size"].to_pylist(), max_bytes)),
        min(MIN_WINDOW_SIZE, max_bytes),
    )
    cumulative_window = Window.orderBy("draw", F.xxhash64("text")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cropped_df = _crop_to_windows(sample, quota).withColumn(
        "bytes", F.sum(text_bytes).over(cumulative_window)
    )
    collected = (
        cropped_df.where(F.col("bytes") <= max_bytes).drop("bytes", "draw").toArrow()
    )
    labels_with_text = collected.filter(pc.field("text") != "")["label"]
    if missing_labels := set(row_sizes["label"].to_pylist()) - set(
        labels_with_text.to_pylist()
    ):
        warnings.warn(
            f"The training sample has no text for these labels: {sorted(missing_labels)}",
            stacklevel=3,
        )
    return collected


def _crop_to_windows(sample: DataFrame, max_bytes: int) -> DataFrame:
    start = F.col("_start")
    length = F.col("_length")
    too_long = F.octet_length("text") > max_bytes
    window = F.substring("text", start + 1, max_bytes)
    df = sample.selectExpr(
        "*",
        f"int({uniform('draw')} * greatest(length(text) - {max_bytes}, 0)) AS _start",
    )
    # A UTF-8 character takes one to four bytes, so both lengths stay within the byte limit.
    safe_lengths = F.length(window) + max_bytes - F.octet_length(window), F.lit(
        max_bytes // 4
    )
    df = df.withColumn("_length", F.greatest(*safe_lengths))

    def adjust_span(span: Column) -> Column:
        shifted = span.withField("start", F.greatest(span["start"] - start, F.lit(0)))
        return shifted.withField("end", F.least(span["end"] - start, length))

    if "spans" in sample.columns:
        overlapping = F.filter(
            "spans",
            lambda span: (span["end"] > start) & (span["start"] < start + length),
        )
        df = df.withColumn(
            "spans",
            F.when(too_long, F.transform(overlapping, adjust_span)).otherwise(
                F.col("spans")
            ),
        )
    return df.withColumn(
        "text", F.when(too_long, F.left(window, length)).otherwise(F.col("text"))
    ).select(sample.columns)


def _fair_share_quota(counts: list[int], budget: int) -> float:
    """Return the largest share in a max-min fair allocation of ``budget`` across ``counts``."""
    for num_allocated, count in enumerate(sorted(counts)):
        if count * (len(counts) - num_allocated) >= budget:
            return budget / (len(counts) - num_allocated)
        budget -= count
    return max(counts, default=0)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``weights`` in place.

    The learning rate decays linearly to zero over the last third of ``steps``.
    """

    def __init__(self, weights: Weights, rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def descend(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self._rate * min(1.0, 3 * (1 - self._done / self._steps))
        self._done += 1
        learning_rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def random_weights(rng: np.random.Generator, std: float, *shape: int) -> np.ndarray:
    return std * rng.standard_normal(shape, np.float32)
