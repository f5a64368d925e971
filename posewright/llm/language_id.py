"""Language identification with a convolutional network over UTF-8 bytes.

The network embeds bytes, applies convolutional filters of several widths, max-pools each filter's activations and
computes language probabilities with a softmax. Each text is split into overlapping fixed-length windows, which
are scored in batches and averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.llm.batches import RaggedArray, to_struct_array, make_text_udf
from posewright.llm.learning import (
    Adam,
    Weights,
    balanced_sample,
    collect_texts,
    random_weights,
)

UNDETERMINED = "und"
FILTER_WIDTHS = (2, 3, 5)
WINDOW_BYTES = 128
STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
EMBEDDING_DIM = 8
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
WINDOWS_PER_STEP = 64


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding the network weights and the language label of each output."""

    languages: tuple[str, ...]
    weights: Weights

    def __call__(self, batch: pa.Array) -> pa.Array:
        texts = RaggedArray.of_bytes(batch)
        windows = texts.windows(WINDOW_BYTES, STRIDE, PADDING_BYTE)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages and len(windows.values):
            chunks = np.split(
                windows.values,
                range(WINDOWS_PER_STEP, len(windows.values), WINDOWS_PER_STEP),
            )
            pooled = np.concatenate(
                [self._responses(self._patches(chunk)).max(axis=0) for chunk in chunks]
            )
            byte_counts = (windows.values != PADDING_BYTE).sum(axis=1, keepdims=True)
            np.add.at(
                scores[:, 1:],
                windows.owners,
                byte_counts * self._probabilities(pooled)[0],
            )
        scores[~_has_letter(batch).to_numpy(False)] = 0
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            score=scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1e-9),
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the summed cross-entropy loss and its gradients for a batch of labelled windows."""
        patches = self._patches(windows)
        activations = self._responses(patches)
        probabilities, features = self._probabilities(activations.max(axis=0))
        rows = np.arange(len(windows))
        max_positions = activations.argmax(axis=0)
        logit_grads = (
            probabilities - np.eye(len(self.languages), dtype=np.float32)[labels]
        )
        pooled_grads = logit_grads @ self.weights["output"].T * (features > 0)

        # Max pooling passes gradients only to the bytes at each filter's maximum activation.
        byte_ids = windows[
            rows[:, None, None],
            max_positions[:, :, None] + np.arange(max(FILTER_WIDTHS)),
        ].ravel()
        byte_grads = (pooled_grads[:, :, None] * self.weights["filters"].T).reshape(
            -1, EMBEDDING_DIM
        )
        filter_grads = np.einsum(
            "wfp,wf->pf", patches[max_positions, rows[:, None]], pooled_grads
        )
        return -np.log(probabilities[rows, labels] + 1e-30).sum(), {
            "embedding": np.stack(
                [np.bincount(byte_ids, grad, 256) for grad in byte_grads.T], axis=1
            ),
            "filters": filter_grads
            * _filter_mask(filter_grads.shape[1] // len(FILTER_WIDTHS)),
            "filter_bias": pooled_grads.sum(axis=0),
            "output": features.T @ logit_grads,
            "output_bias": logit_grads.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract byte-embedding patches sized for the widest filter, indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded, max(FILTER_WIDTHS) * EMBEDDING_DIM, axis=1
        )[:, ::EMBEDDING_DIM]
        return np.ascontiguousarray(patches.transpose(1, 0, 2))

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        return (
            patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        ).reshape(*patches.shape[:2], -1)

    def _probabilities(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True), features


def fit_language_model(
    docs: DataFrame,
    *,
    max_fit_rows: int = 6_000,
    max_fit_bytes: int = 24 << 20,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 42,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a language-balanced sample of ``docs``.

    The sample is capped at ``max_fit_rows`` rows and ``max_fit_bytes`` of text. Rows with no language label or
    no letters are dropped. If no rows remain, the model has no languages.
    """
    sample = balanced_sample(
        docs.select("doc_id", "text", F.col("lang").alias("label")), max_fit_rows, seed
    )
    sample = collect_texts(sample, max_fit_bytes)
    sample = sample.filter(_has_letter(sample["text"]))
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(seed)
    mask = _filter_mask(filters_per_width)
    weights = {
        "embedding": random_weights(rng, 0.5, 256, EMBEDDING_DIM),
        "filters": random_weights(rng, 0.2, *mask.shape) * mask,
        "filter_bias": np.zeros(mask.shape[1], np.float32),
        "output": random_weights(rng, 0.1, mask.shape[1], len(languages)),
        "output_bias": np.zeros(len(languages), np.float32),
    }
    model = LanguageModel(tuple(languages), weights)
    optimizer = Adam(weights, 0.01, steps)
    windows = RaggedArray.of_bytes(sample["text"]).windows(
        WINDOW_BYTES, STRIDE, PADDING_BYTE
    )
    for _ in range(steps if len(languages) > 1 else 0):
        rows = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        batch = windows.values[
            windows.offsets[rows] + rng.integers(windows.lengths[rows])
        ]
        # Randomly truncate some windows so the network also learns to classify short texts.
        batch[
            np.arange(WINDOW_BYTES)
            >= rng.integers(8, 3 * WINDOW_BYTES, (len(batch), 1))
        ] = PADDING_BYTE
        optimizer.descend(model.gradients(batch, labels[rows])[1])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and its mean probability as ``score``.

    Probabilities are averaged over all windows of a text, weighted by byte count. Ties go to the first language in
    code point order. Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    has no languages. Other columns are ignored regardless of their names, and empty input gives an empty result.
    No shuffle is required.
    """
    predict = make_text_udf(docs.sparkSession, model, "lang_pred string, score double")
    return docs.select("doc_id", predict("text").alias("language")).select(
        "doc_id", "language.*"
    )


def _filter_mask(filters_per_width: int) -> np.ndarray:
    """Build a mask that zero-pads narrower filters so all widths can be stored as columns of one matrix."""
    filter_sizes = EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, filters_per_width)
    return (np.arange(filter_sizes.max())[:, None] < filter_sizes).astype(np.float32)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)
