"""Language-agnostic text statistics that distinguish prose from lists, all-caps text, symbol noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from posewright.llm.batches import RaggedArray

SIZE_STATISTICS = ("words", "word_length", "line_length")
RATIO_STATISTICS = (
    *("capitals", "digits", "punctuation", "exclamations", "symbols", "beyond_ascii"),
    *(
        "short_words",
        "letterless_words",
        "repeated_words",
        "commonest_word",
        "stuttered_words",
        "repeated_triples",
    ),
    *("repeated_lines", "unfinished_lines"),
)
STATISTICS = (*SIZE_STATISTICS, *RATIO_STATISTICS)

# Byte classes. A non-ASCII character is one LEAD byte followed by TRAIL (UTF-8 continuation) bytes.
SPACE, LOWER, UPPER, LEAD, TRAIL, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL = range(9)
_BYTES_BY_CLASS = {
    SPACE: string.whitespace.encode(),
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    LEAD: range(0xC0, 0x100),
    TRAIL: range(0x80, 0xC0),
    DIGIT: string.digits.encode(),
    PUNCTUATION: b".,;:'\"()-",
    EXCLAMATION: b"!?",
}
_BYTE_CLASSES = np.array(
    [
        next((k for k, members in _BYTES_BY_CLASS.items() if b in members), SYMBOL)
        for b in range(256)
    ],
    np.uint8,
)
_SENTENCE_ENDS = list(b".!?\"'")


def transformed_statistics(batch: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, transformed to be closer to normally distributed.

    Sizes use a log transform and ratios use an arcsine square root transform.
    """
    stats = raw_statistics(batch)
    log_sizes = (np.log1p(stats[name]) for name in SIZE_STATISTICS)
    return np.column_stack(
        [*log_sizes, *(np.arcsin(np.sqrt(stats[name])) for name in RATIO_STATISTICS)]
    )


def raw_statistics(batch: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``STATISTICS`` for each text. Ratios with a zero denominator are 0."""
    # Append a newline to each text so that words and lines cannot span text boundaries.
    raw_texts = RaggedArray.of_bytes(batch)
    texts = RaggedArray.of_lengths(
        np.insert(raw_texts.values, raw_texts.offsets[1:], ord("\n")),
        raw_texts.lengths + 1,
    )
    byte_classes = _BYTE_CLASSES.take(texts.values)
    num_texts = len(texts)
    class_counts = np.bincount(
        texts.owners * (SYMBOL + 1) + byte_classes, minlength=num_texts * (SYMBOL + 1)
    ).reshape(-1, SYMBOL + 1)
    num_chars = (
        class_counts.sum(axis=1) - class_counts[:, SPACE] - class_counts[:, TRAIL]
    )

    word_boundaries = np.flatnonzero(np.diff(byte_classes != SPACE, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    num_words = np.diff(np.searchsorted(starts, texts.offsets))
    text_ids = np.repeat(np.arange(num_texts), num_words)
    codes = _codes(texts.values, starts, ends)
    letters_before = np.concatenate(
        [
            [0],
            np.cumsum((byte_classes >= LOWER) & (byte_classes <= LEAD), dtype=np.int32),
        ]
    )
    word_text_ids, word_counts = _count_pair_occurrences(text_ids, codes)
    max_word_counts = np.zeros(num_texts, int)
    np.maximum.at(max_word_counts, word_text_ids, word_counts)

    # Dictionary-encode bigrams first, so that a trigram code and its text ID can be packed into one int64.
    bigrams = (
        pa.array(codes[:-1] << 32 | codes[1:])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    trigram_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = (
        pa.array(bigrams[trigram_starts] << 32 | codes[trigram_starts + 2])
        .dictionary_encode()
        .indices.to_numpy()
    )
    trigram_text_ids, trigram_counts = _count_pair_occurrences(
        text_ids[trigram_starts], trigrams
    )

    line_boundaries = np.unique(
        np.searchsorted(starts, np.append(0, np.flatnonzero(texts.values == ord("\n"))))
    )
    first_words = line_boundaries[:-1]
    last_words = line_boundaries[1:] - 1
    num_lines = np.bincount(text_ids[first_words], minlength=num_texts)
    line_text_ids, line_counts = _count_pair_occurrences(
        text_ids[first_words],
        _codes(texts.values, starts[first_words], ends[last_words]),
    )
    is_unfinished = ~np.isin(texts.values[ends[last_words] - 1], _SENTENCE_ENDS)

    def sum_per_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, num_texts)

    ratios = {
        "words": (num_words, 1),
        "word_length": (num_chars, num_words),
        "line_length": (num_words, num_lines),
        "capitals": (class_counts[:, UPPER], num_chars),
        "digits": (class_counts[:, DIGIT], num_chars),
        "punctuation": (class_counts[:, PUNCTUATION], num_chars),
        "exclamations": (class_counts[:, EXCLAMATION], num_chars),
        "symbols": (class_counts[:, SYMBOL], num_chars),
        "beyond_ascii": (class_counts[:, LEAD], num_chars),
        "short_words": (sum_per_text(text_ids, ends - starts <= 3), num_words),
        "letterless_words": (
            sum_per_text(text_ids, letters_before[starts] == letters_before[ends]),
            num_words,
        ),
        "repeated_words": (sum_per_text(word_text_ids, word_counts - 1), num_words),
        "commonest_word": (max_word_counts, num_words),
        "stuttered_words": (
            sum_per_text(
                text_ids[1:], (np.diff(codes) == 0) & (np.diff(text_ids) == 0)
            ),
            num_words,
        ),
        "repeated_triples": (
            sum_per_text(trigram_text_ids, trigram_counts - 1),
            num_words - 2,
        ),
        "repeated_lines": (sum_per_text(line_text_ids, line_counts - 1), num_lines),
        "unfinished_lines": (
            sum_per_text(text_ids[first_words], is_unfinished),
            num_lines,
        ),
    }
    return {
        name: numerator / np.maximum(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def _codes(utf8: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Dictionary-encode byte spans so that identical spans share a code. Spans must be in ascending offset order."""
    with_gaps = RaggedArray(
        utf8, np.append(np.column_stack([starts, ends]), len(utf8))
    ).to_binary()
    return (
        with_gaps.take(2 * np.arange(len(starts)))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _count_pair_occurrences(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ID and occurrence count of each distinct (text ID, code) pair."""
    pairs, counts = np.unique(text_ids << 32 | codes, return_counts=True)
    return pairs >> 32, counts
