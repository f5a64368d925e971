"""Document toxicity scoring and toxic span detection, using the marginals of a word-level CRF tagger.

The CRF is trained on word labels. These come from annotated spans or, when only document labels are available,
are inferred from the words that discriminate toxic documents from clean ones.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posewright.llm.batches import (
    RaggedArray,
    is_utf8_char_start,
    to_struct_array,
    make_text_udf,
)
from posewright.llm.learning import balanced_sample, collect_texts
from posewright.llm.word_crf import WordCrf, TokenizedTexts, extract_word_features
from posewright.runtime.storage import materialize

# Words below this probability are excluded from the expected count, so length alone cannot make a text toxic.
SUSPECT_THRESHOLD = 0.2
# A word is labelled toxic if it occurs in at least MIN_DOCUMENTS toxic documents, is at least MIN_LIFT times as
# frequent there as in clean ones, and passes a significance test. EXPECTED_FALSE_POSITIVES bounds the expected
# number of equally frequent words that pass by chance, in the first and second pass respectively.
MIN_DOCUMENTS = 3
MIN_LIFT = 8
EXPECTED_FALSE_POSITIVES = (0.5, 0.02)
NUM_MINHASHES = 4
# Prior weights for ``_document_features``. Without training data, one toxic word makes a text toxic.
PRIOR_WEIGHTS = np.array([-4.0, 3.0, 3.0, 0.0])
PRIOR_PRECISION = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF and the logistic regression weights that turn its marginals into a document score."""

    crf: WordCrf
    weights: np.ndarray

    def __call__(self, batch: pa.Array) -> pa.Array:
        texts = RaggedArray.of_bytes(batch)
        words = TokenizedTexts.of(texts)
        marginals = self.crf.marginals(words)
        score = _sigmoid(
            _document_features(RaggedArray(marginals, words.codes.offsets))
            @ self.weights
        )
        return to_struct_array(
            score=score,
            spans=_build_toxic_spans(texts, words, np.flatnonzero(marginals >= 0.5)),
        )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_rows: int = 5_000,
    max_fit_bytes: int = 16 << 20,
    steps: int = 150,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model from document-level ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    The training sample is class-balanced and capped at ``max_fit_rows`` rows and ``max_fit_bytes`` of text. Null
    labels and labels with no matching document are ignored, and conflicting labels resolve to toxic. Toxic
    documents with no discriminative words are excluded from training. If no such words are found at all, warns
    that the model will not flag anything as toxic.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") == 1).alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    )
    sampled_labels = balanced_sample(doc_labels, max_fit_rows, seed)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = collect_texts(
        texts.orderBy("draw", F.xxhash64("text")).limit(max_fit_rows), max_fit_bytes
    )
    is_toxic = sample["label"].to_numpy().astype(bool)
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    # Correct for balanced sampling: each sampled clean text represents more documents than a toxic one does.
    clean_weight = (
        (class_counts.get(False, 0) + 1)
        / ((~is_toxic).sum() + 1)
        * (is_toxic.sum() + 1)
        / (class_counts.get(True, 0) + 1)
    )
    return _fit_from_document_labels(
        RaggedArray.of_bytes(sample["text"]), is_toxic, steps, seed, clean_weight
    )


def fit_from_spans(
    docs: DataFrame,
    spans_col: str,
    *,
    max_fit_rows: int = 5_000,
    max_fit_bytes: int = 16 << 20,
    steps: int = 150,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model from ``spans_col``, an array of ``start`` and ``end`` offsets in code points.

    A word is labelled toxic if it starts inside a span. Rows where ``spans_col`` is null are ignored. The sample
    limits are the same as in ``fit_from_labels``.
    """
    labelled = docs.select("doc_id", "text", docs[spans_col].alias("spans")).where(
        "spans IS NOT NULL"
    )
    labelled = labelled.withColumn("label", F.size("spans") > 0)
    sample = collect_texts(balanced_sample(labelled, max_fit_rows, seed), max_fit_bytes)
    texts = RaggedArray.of_bytes(sample["text"])
    in_span = RaggedArray(np.zeros(len(texts.values), bool), texts.offsets)
    for utf8, mask, spans in zip(texts, in_span, sample["spans"].to_pylist()):
        char_offsets = np.flatnonzero(is_utf8_char_start(utf8))
        for span in filter(None, spans):
            mask[char_offsets[span["start"] : span["end"]]] = True
    words = TokenizedTexts.of(texts)
    return _fit_from_word_labels(
        words, in_span.values[words.starts], np.arange(len(texts)), steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and the toxic ``spans`` (``start``, ``end``) for each input row.

    The score combines the highest word probability, the expected number of toxic words and their fraction of the
    text. A span is a run of words with toxic probability of at least 0.5, in code points with an exclusive end.
    Null texts and texts with no words score the same as those with no suspect words, and long texts are never
    truncated. Other columns are ignored regardless of name, and empty input returns no rows. Requires no shuffle.
    """
    return docs.select(
        "doc_id", _toxicity_column(docs, model).alias("toxicity")
    ).select("doc_id", "toxicity.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. Null and empty texts are kept."""
    return docs.where(_toxicity_column(docs, model)["score"] < threshold)


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    schema = "score double, spans array<struct<start: long, end: long>>"
    return make_text_udf(docs.sparkSession, model, schema)("text")


def _document_features(marginals: RaggedArray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, and log expected toxic words (total and per 1,000 words)."""
    text_ids = marginals.owners
    max_marginals = np.zeros(len(marginals))
    np.maximum.at(max_marginals, text_ids, marginals.values)
    suspect_indices = np.flatnonzero(marginals.values >= SUSPECT_THRESHOLD)
    expected_counts = np.bincount(
        text_ids[suspect_indices], marginals.values[suspect_indices], len(marginals)
    )
    toxic_ratio = expected_counts / np.maximum(marginals.lengths, 1)
    return np.column_stack(
        [
            np.ones(len(marginals)),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(1000 * toxic_ratio),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_toxic_spans(
    texts: RaggedArray, words: TokenizedTexts, toxic_indices: np.ndarray
) -> pa.Array:
    """Merge consecutive words in ``toxic_indices`` into per-text spans, with offsets in code points."""
    text_ids = np.searchsorted(words.codes.offsets, toxic_indices, "right") - 1
    # Adding the text ID creates a gap at each text boundary, so spans cannot cross texts.
    gaps = np.diff(toxic_indices + text_ids, prepend=-2, append=-2) != 1
    is_start, is_end = gaps[:-1], gaps[1:]
    byte_offsets = np.stack(
        [
            texts.offsets[text_ids[is_start]],
            words.starts[toxic_indices[is_start]],
            words.ends[toxic_indices[is_end]],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(~is_utf8_char_start(texts.values)), byte_offsets
    )
    list_offsets = np.searchsorted(
        text_ids[is_start], np.arange(len(texts) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets,
        to_struct_array(start=starts - text_starts, end=ends - text_starts),
    )


def _fit_from_document_labels(
    texts: RaggedArray, is_toxic: np.ndarray, steps: int, seed: int, clean_weight: float
) -> ToxicityModel:
    words = TokenizedTexts.of(texts)
    dedup_mask = _deduplication_mask(words.codes, is_toxic)
    is_discriminative = _find_discriminative_words(words, dedup_mask, is_toxic)
    word_labels = is_discriminative[words.codes.values] & np.repeat(
        is_toxic, words.codes.lengths
    )
    if not word_labels.any():
        warnings.warn(
            "No word sets the toxic documents apart, so the model will find nothing toxic.",
            stacklevel=3,
        )
    train_rows = np.flatnonzero(
        dedup_mask & (_has_marked_words(words, word_labels) == is_toxic)
    )
    return _fit_from_word_labels(
        words, word_labels, train_rows, steps, seed, clean_weight
    )


def _fit_from_word_labels(
    words: TokenizedTexts,
    word_labels: np.ndarray,
    train_rows: np.ndarray,
    steps: int,
    seed: int,
    clean_weight: float = 1.0,
) -> ToxicityModel:
    """Fit the CRF on the texts indexed by ``train_rows``, then fit the document weights with damped Newton steps."""
    crf = WordCrf.fit(words, word_labels, train_rows, steps, seed)
    weights = PRIOR_WEIGHTS
    features = _document_features(
        RaggedArray(crf.marginals(words), words.codes.offsets)
    )[train_rows]
    is_toxic = _has_marked_words(words, word_labels)[train_rows]
    sample_weights = np.where(is_toxic, 1.0, clean_weight) / PRIOR_PRECISION
    for _ in range(100):
        scores = _sigmoid(features @ weights)
        hessian = features.T * (
            sample_weights * scores * (1 - scores)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (scores - is_toxic))
            + weights
            - PRIOR_WEIGHTS,
        )
        weights = weights - step / max(1, 2 * np.abs(step).max())
    return ToxicityModel(crf, weights)


def _has_marked_words(words: TokenizedTexts, word_labels: np.ndarray) -> np.ndarray:
    return (
        np.diff(np.searchsorted(np.flatnonzero(word_labels), words.codes.offsets)) > 0
    )


def _deduplication_mask(codes: RaggedArray, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that share no word-trigram MinHash with an earlier text of the same label.

    This prevents near-duplicates from counting as independent evidence.
    """
    multipliers = (
        2 * np.random.default_rng(0).integers(1 << 62, size=(3, NUM_MINHASHES)) + 1
    )
    keep_mask = np.zeros(len(codes), bool)
    seen = set()
    for row, words in enumerate(codes):
        trigrams = np.lib.stride_tricks.sliding_window_view(
            np.pad(words + 1, (0, max(3 - len(words), 0))), 3
        )
        hashes = trigrams @ multipliers
        signature = {
            (is_toxic[row], minhash)
            for minhash in ((hashes ^ hashes >> 32) * multipliers[0])
            .min(axis=0)
            .tolist()
        }
        keep_mask[row] = seen.isdisjoint(signature)
        seen |= signature
    return keep_mask


def _find_discriminative_words(
    words: TokenizedTexts, include_mask: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a vocabulary mask of the words whose form or stem is significantly overrepresented in toxic texts.

    Only texts in ``include_mask`` are counted. To detect rarer words, a second pass uses only the toxic texts
    that contain no word found in the first pass.
    """
    features = extract_word_features(words.vocabulary).dictionary_encode()
    feature_ids = features.indices.to_numpy().reshape(3, -1)

    def count_texts_per_feature(row_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(features.dictionary), int)
        for codes in compress(words.codes, row_mask & include_mask):
            counts[feature_ids[:, codes]] += 1
        return counts

    clean_counts = count_texts_per_feature(~is_toxic)
    toxic_counts = count_texts_per_feature(is_toxic)
    is_discriminative = np.zeros(len(words.vocabulary), bool)
    has_min_lift = (
        toxic_counts * clean_counts.sum()
        >= MIN_LIFT * clean_counts * toxic_counts.sum()
    )
    for max_false_positives in EXPECTED_FALSE_POSITIVES:
        unmatched_counts = count_texts_per_feature(
            is_toxic & ~_has_marked_words(words, is_discriminative[words.codes.values])
        )
        if clean_counts.any() and unmatched_counts.any():
            is_significant = _is_significant(
                np.stack([clean_counts, unmatched_counts]), max_false_positives
            )
            is_discriminative |= (has_min_lift & is_significant)[feature_ids].any(
                axis=0
            )
    return is_discriminative


def _is_significant(counts: np.ndarray, max_false_positives: float) -> np.ndarray:
    """Return a mask of the features whose split between clean (row 0) and toxic (row 1) texts is significant."""
    doc_freqs = counts.sum(axis=0)
    class_ratios = counts.sum(axis=1, keepdims=True) / counts.sum()
    # Negative log of the Chernoff bound on the probability of the observed split.
    neg_log_bound = (
        counts
        * np.log(np.maximum(counts, 1) / (np.maximum(doc_freqs, 1) * class_ratios))
    ).sum(axis=0)
    return (counts[1] >= MIN_DOCUMENTS) & (
        neg_log_bound >= np.log(np.bincount(doc_freqs)[doc_freqs] / max_false_positives)
    )
