"""Finds and redacts personal data with rules for its fixed forms and a tagger that learns from labelled spans.

The tagger reads every character of every text. It adds what the rules miss: disguised addresses, national phone
numbers, a card number run together with other digits, or any further kind that the labels mark, such as names.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.llm.batches import RaggedArray, make_text_udf
from posewright.llm.char_tagger import OUTSIDE_TAG, PADDING_BYTE, CharTagger
from posewright.llm.learning import Adam, balanced_sample, collect_texts
from posewright.llm.pii_rules import (
    KINDS,
    Span,
    obfuscate_value,
    generate_non_pii_number,
    is_plausible_span,
    find_rule_spans,
)
from posewright.runtime.shaping import compute_once

TRAINING_WINDOW = 72
WINDOWS_PER_UPDATE = 48
MAX_GRADIENT = 300.0
# Number of the sample's most frequent non-ASCII characters that get their own embedding.
ALPHABET_SIZE = 8192

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)


def fit_pii_tagger(
    docs: DataFrame,
    spans_col: str | None = None,
    *,
    max_fit_rows: int = 6_000,
    max_fit_bytes: int = 24 << 20,
    hidden: int = 8,
    steps: int = 500,
    seed: int = 42,
) -> CharTagger:
    """Train a tagger on a sample of ``docs``, limited to ``max_fit_rows`` rows and ``max_fit_bytes`` of text.

    ``spans_col`` holds each text's labels as an array of ``kind``, ``start`` and ``end``; rows where it is null
    are skipped. If omitted, the rules label the sample. If no span is labelled, the tagger detects nothing.
    """
    if spans_col:
        labelled_df = docs.select(
            "doc_id", "text", docs[spans_col].alias("spans")
        ).where("spans IS NOT NULL")
        labelled_df = labelled_df.withColumn("label", F.size("spans") > 0)
    else:
        labelled_df = compute_once(docs.select("doc_id", "text"), "label", "true")
    sample = collect_texts(
        balanced_sample(labelled_df, max_fit_rows, seed), max_fit_bytes
    )
    if spans_col:
        spans = [
            [Span(s["kind"], s["start"], s["end"]) for s in row if s]
            for row in sample["spans"].to_pylist()
        ]
    else:
        spans = find_rule_spans(sample["text"].combine_chunks())

    texts = sample["text"].fill_null("").to_pylist()
    sampler = _TrainingWindowSampler(texts, spans, Random(seed))
    tagger = CharTagger.untrained(
        sampler.kinds, _build_alphabet(texts), hidden, np.random.default_rng(seed)
    )
    optimizer = Adam(tagger.weights, 0.04, steps)
    for _ in range(steps if sampler.kinds else 0):
        _, gradients = tagger.gradients(*sampler.draw(WINDOWS_PER_UPDATE, tagger))
        norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        optimizer.descend(
            {
                name: value / max(1, norm / MAX_GRADIENT)
                for name, value in gradients.items()
            }
        )
    return tagger


def find_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """Return one row per input row: ``doc_id`` and ``spans`` of ``kind``, ``start``, ``end`` and ``by_rule``.

    Offsets are in code points, end exclusive. Spans are ordered by kind (email, ip, card, phone, then any
    others) and start. All rule matches are kept, and tagger predictions outside them are added if
    plausible. Null or empty texts have no spans, and long texts are not truncated. Other columns are ignored
    regardless of name, and an empty input returns no rows. No shuffle is required.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
    )
    detect_udf = make_text_udf(
        docs.sparkSession, partial(_detect_spans_as_arrow, tagger), return_type
    )
    return docs.select("doc_id", detect_udf("text").alias("spans"))


def redact_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without spans, including nulls, and other columns are unchanged.
    """
    return docs.withColumn(
        "text",
        make_text_udf(docs.sparkSession, partial(_redact_batch, tagger), "string")(
            "text"
        ),
    )


def predict_spans(tagger: CharTagger, batch: pa.Array) -> dict[int, list[Span]]:
    """Return the spans predicted by the tagger alone, keyed by row index in ``batch``."""
    tags_by_row = tagger.tag(tagger.symbols_of(RaggedArray.of_bytes(batch)))
    return {
        row: list(_tags_to_spans(batch[row].as_py(), tags, tagger.kinds))
        for row, tags in tags_by_row.items()
    }


def _build_alphabet(texts: Sequence[str]) -> str:
    counts, ascii_bytes = Counter(), bytes(range(128))
    for text in texts:
        counts.update(text.encode().translate(None, ascii_bytes).decode())
    return "".join(sorted(dict(counts.most_common(ALPHABET_SIZE))))


def _tags_to_spans(text: str, tags: np.ndarray, kinds: Sequence[str]) -> Iterator[Span]:
    """Decode BIO ``tags`` into spans, trimming leading and trailing whitespace."""
    kind_ids = (tags + 1) // 2
    boundaries = np.flatnonzero(
        np.append(tags % 2, 1) | (np.diff(kind_ids, prepend=0, append=0) != 0)
    )
    for start, end in pairwise(boundaries.tolist()):
        if kind_ids[start] and (span_text := text[start:end]).strip():
            yield Span(
                kinds[kind_ids[start] - 1],
                end - len(span_text.lstrip()),
                start + len(span_text.rstrip()),
            )


def _detect_spans(
    tagger: CharTagger, batch: pa.Array
) -> list[list[tuple[str, int, int, bool]]]:
    spans = [[(*span, True) for span in row] for row in find_rule_spans(batch)]
    kind_order = {
        kind: index for index, kind in enumerate(dict.fromkeys((*KINDS, *tagger.kinds)))
    }
    for row, tags in tagger.tag(tagger.symbols_of(RaggedArray.of_bytes(batch))).items():
        text = batch[row].as_py()
        for _, start, end, _ in spans[row]:
            tags[start:end] = OUTSIDE_TAG
        spans[row] += [
            (*span, False)
            for span in _tags_to_spans(text, tags, tagger.kinds)
            if is_plausible_span(text, span)
        ]
        spans[row].sort(key=lambda span: (kind_order[span[0]], span[1]))
    return spans


def _detect_spans_as_arrow(tagger: CharTagger, batch: pa.Array) -> pa.Array:
    return pa.array(_detect_spans(tagger, batch), _SPANS_TYPE)


def _redact_batch(tagger: CharTagger, batch: pa.Array) -> pa.Array:
    texts, detections = batch.to_pylist(), enumerate(_detect_spans(tagger, batch))
    # A placeholder can expose a new match by separating it from adjacent digits, so rerun the rules on changed rows.
    while spans_by_row := {row: spans for row, spans in detections if spans}:
        for row, spans in spans_by_row.items():
            texts[row] = _replace_with_placeholders(texts[row], spans)
        detections = zip(
            spans_by_row,
            find_rule_spans(pa.array([texts[row] for row in spans_by_row])),
        )
    return pa.array(texts, pa.string())


def _replace_with_placeholders(text: str, spans: Sequence[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class _TrainingWindowSampler:
    """Samples tagged training windows from labelled texts, around spans (balanced by kind) and at random offsets."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], rng: Random
    ):
        self._random = rng
        self._texts = []
        self._examples = defaultdict(list)
        for text, text_spans in zip(texts, spans):
            valid_spans = (
                span
                for span in text_spans
                if None not in span and 0 <= span.start < span.end <= len(text)
            )
            text_spans = sorted(valid_spans, key=lambda span: span.end)
            self._texts.append((text, text_spans))
            for span in text_spans:
                self._examples[span.kind].append((text, text_spans, span))
        self.kinds = tuple(sorted(self._examples))

    def draw(self, count: int, tagger: CharTagger) -> tuple[np.ndarray, np.ndarray]:
        texts, tags = zip(*(self._excerpt() for _ in range(count)))
        mask = (
            np.arange(TRAINING_WINDOW)
            < np.array([len(text) for text in texts])[:, None]
        )
        windows = np.full(mask.shape, PADDING_BYTE, np.uint16)
        targets = np.full(mask.shape, OUTSIDE_TAG)
        windows[mask] = tagger.symbols_of(RaggedArray.of_bytes(texts)).values
        targets[mask] = [tag for row in tags for tag in row]
        return windows, targets

    def _excerpt(self) -> tuple[str, list[int]]:
        rng = self._random
        if rng.random() < 0.35:
            text, spans, span = self._example()
            start = max(0, span.start - rng.randrange(TRAINING_WINDOW // 2))
        else:
            text, spans = rng.choice(self._texts)
            start = rng.randrange(len(text) + 1)
        end = min(len(text), start + TRAINING_WINDOW)
        parts = []
        for span in spans[bisect_left(spans, start + 1, key=lambda span: span.end) :]:
            if span.start >= end:
                break
            parts += [(None, text[start : span.start]), *self._values(text, span)]
            start = span.end
        suffix = text[start:end]
        if not parts and rng.random() < 0.55:
            # Insert a value into a new context to avoid overfitting when there are few labels.
            split_at = suffix.rfind(" ", 0, rng.randrange(TRAINING_WINDOW // 2)) + 1
            parts = [(None, suffix[:split_at]), *self._values(*self._example()[::2])]
            suffix = f" {suffix[split_at:]}"
        if rng.random() < 0.3:
            suffix = (
                rng.choice(".,!\n") + suffix
                if parts
                else suffix.replace(" ", f" {generate_non_pii_number(rng)} ", 1)
            )
        elif parts and rng.random() < 0.1:
            suffix = ""

        excerpt, tags = "", []
        for kind, part in (*parts, (None, suffix)):
            begin_tag = 2 * self.kinds.index(kind) + 1 if kind else OUTSIDE_TAG
            excerpt += part
            tags += (
                [begin_tag, *[begin_tag + 1] * (len(part) - 1)]
                if kind
                else [OUTSIDE_TAG] * len(part)
            )
        return excerpt[:TRAINING_WINDOW], tags[:TRAINING_WINDOW]

    def _example(self) -> tuple[str, Sequence[Span], Span]:
        return self._random.choice(self._examples[self._random.choice(self.kinds)])

    def _values(self, text: str, span: Span) -> list[tuple[str | None, str]]:
        """Return a span's kind and text with randomized digits, sometimes obfuscated or followed by another value."""
        rng = self._random
        value = re.sub(
            "[0-9]", lambda _: rng.choice(string.digits), text[span.start : span.end]
        )
        obfuscated = rng.random() < 0.4 and obfuscate_value(span.kind, value, rng)
        extra_parts = (
            [(None, " "), *self._values(*self._example()[::2])]
            if rng.random() < 0.2
            else []
        )
        return [(span.kind, obfuscated or value), *extra_parts]
