"""Tokenizer file loading, and a cache that lets a worker tokenize each distinct word once.

BPE tokenizers pre-tokenize text with a pattern, and no token crosses the resulting boundaries. Texts can therefore
be split into words in bulk, at boundaries common to all such patterns, and only cache misses need tokenizing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from posewright.llm.batches import RaggedArray

MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 4_000

_ALPHANUMERIC, _SPACE, _STOP = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[byte for byte in range(128) if chr(byte).isalnum()]] = _ALPHANUMERIC
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[list(b".,;:!?")] = _STOP


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON file as text. A bare ``name`` is resolved against ``folder``, or else $TOKENIZER_DIR."""
    path = (
        Path(name)
        if os.path.dirname(name)
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )
    return path.read_text(encoding="utf-8")


def split_words(texts: RaggedArray) -> RaggedArray:
    """Split UTF-8 texts at the start of each whitespace run, and between an ASCII alphanumeric and ``.,;:!?``."""
    utf8 = texts.values
    byte_classes = _BYTE_CLASSES.take(utf8)
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) & (byte_classes[:-1] != _SPACE)
    # All non-ASCII whitespace starts with one of these lead bytes; avoid splitting a run that began with one.
    is_boundary[2:] &= utf8[:-1] != 0xC2
    is_boundary[3:] &= (utf8[:-2] < 0xE1) | (utf8[:-2] > 0xE3)
    is_boundary[1:-1] |= (byte_classes[1:] == _STOP) & (
        byte_classes[:-1] == _ALPHANUMERIC
    )
    is_boundary[texts.offsets] = True
    return RaggedArray(utf8, np.flatnonzero(is_boundary))


class WordCache:
    """Maps texts to their concatenated per-word results, computing only the words that are not cached.

    ``compute`` returns, for each word, the bytes of an array of ``dtype``. When the cache exceeds ``MEMO_BYTES``,
    the least frequently used half is evicted. Eviction costs time but never changes a result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], dtype):
        self._compute, self._dtype = compute, dtype
        self._words = self._results = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)
        # Sorted word hashes and their entry indices. Arrays use a tenth of the memory of a dict.
        self._hashes = np.zeros(0, np.int64)
        self._entries = np.zeros(0, np.int32)

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        words = split_words(texts)
        encoded = words.to_binary().dictionary_encode()
        results = RaggedArray.of_bytes(
            self._results_of(encoded.dictionary).take(encoded.indices), self._dtype
        )
        return RaggedArray(
            results.values,
            results.offsets[np.searchsorted(words.offsets, texts.offsets)],
        )

    def _results_of(self, distinct_words: pa.Array) -> pa.Array:
        hashes = np.fromiter(
            map(hash, distinct_words.to_numpy(False)), np.int64, len(distinct_words)
        )
        order = np.argsort(hashes)
        entries = np.empty(len(distinct_words), np.int32)
        entries[order] = self._find(distinct_words.take(order), hashes[order])
        misses = order[entries[order] < 0]
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses), hashes[misses])
        self._uses[entries] += 1
        results = self._results.take(entries)
        while self._words.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget_half()
        return results

    def _find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's entry index, or -1 on a miss. A hash collision counts as a miss and is recomputed."""
        if not len(self._words):
            return np.full(len(words), -1)
        entries = self._entries.take(np.searchsorted(self._hashes, hashes), mode="clip")
        return np.where(pc.equal(self._words.take(entries), words), entries, -1)

    def _learn(self, words: pa.Array, hashes: np.ndarray) -> None:
        """Compute and cache the results for ``words``, which must be sorted by their ``hashes``."""
        strings = words.cast(pa.large_string())
        results = [
            pa.array(
                self._compute(
                    strings[start : start + WORDS_PER_CALL].to_numpy(False).tolist()
                ),
                pa.large_binary(),
            )
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._entries = np.insert(
            self._entries, positions, len(self._words) + np.arange(len(words))
        )
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, *results])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int32)])

    def _forget_half(self) -> None:
        positions = np.sort(
            np.argsort(-self._uses[self._entries], kind="stable")[
                : len(self._uses) // 2
            ]
        )
        retained = self._entries[positions]
        self._words, self._results, self._uses = (
            self._words.take(retained),
            self._results.take(retained),
            self._uses[retained],
        )
        self._hashes, self._entries = self._hashes[positions], np.arange(
            len(retained), dtype=np.int32
        )
