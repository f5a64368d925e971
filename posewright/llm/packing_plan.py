"""Plans sequence packing from a histogram of piece lengths, using exact complements first and best fit otherwise.

The plan lists how many sequences use each combination of lengths. Identical sequences are planned together, so the
runtime and plan size depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with pieces of these ``lengths`` and ``gap`` unused tokens."""

    gap: int
    lengths: tuple[int, ...]
    repeats: int


class SubsetSumIndex:
    """Tracks the available pieces and the number of singles, pairs and triples that add up to each sum.

    ``_ways[k, s]`` counts the combinations of ``k`` available lengths that sum to ``s``. The table is a product of
    one generating polynomial per length, so when a length runs low, its old factor is divided out and the updated
    factor is multiplied in.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` pieces of ``length``, or remove pieces if ``count`` is negative."""
        old_count = min(self.available[length], MAX_COMPLEMENT_PIECES)
        self.available[length] += count
        new_count = min(self.available[length], MAX_COMPLEMENT_PIECES)
        if old_count != new_count:
            self._combine(length, old_count, range(1, MAX_COMPLEMENT_PIECES + 1), -1)
            self._combine(length, new_count, range(MAX_COMPLEMENT_PIECES, 0, -1), 1)

    def take_complement(self, gap: int) -> list[int]:
        """Remove the fewest pieces that fill ``gap`` exactly and return their lengths, or an empty list if none do.

        The lengths are as even as possible, which saves short pieces for gaps that nothing else fits.
        """
        for num_pieces in range(1, MAX_COMPLEMENT_PIECES + 1):
            if self._ways[num_pieces, gap]:
                return self._take(num_pieces, gap)
        return []

    def _take(self, num_pieces: int, total: int) -> list[int]:
        if not num_pieces:
            return []
        candidates = np.arange(total // num_pieces, 0, -1)
        for length in candidates[
            (self.available[candidates] > 0)
            & (self._ways[num_pieces - 1, total - candidates] > 0)
        ].tolist():
            self.add(length, -1)
            if self._ways[num_pieces - 1, total - length]:
                return [*self._take(num_pieces - 1, total - length), length]
            self.add(length, 1)
        raise AssertionError("The index counted a combination that is not available.")

    def _combine(
        self, length: int, max_copies: int, update_order: range, sign: int
    ) -> None:
        for num_pieces in update_order:
            for copies in range(1, min(max_copies, num_pieces) + 1):
                self._ways[num_pieces, copies * length :] += (
                    sign * self._ways[num_pieces - copies, : -copies * length]
                )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece in ``histogram`` (length to count) exactly once.

    Uses best-fit decreasing: each piece not already used in an exact complement goes into the smallest gap it fits,
    or starts a new sequence. Whenever up to three available pieces fill the remaining gap exactly, they are added to
    complete the sequence.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold 1 to {capacity} tokens.")
    index = SubsetSumIndex(histogram, capacity)
    patterns = []
    for length in sorted(histogram, reverse=True):
        while remaining := int(index.available[length]):
            best_fit = bisect_left(patterns, (length,))
            pattern = (
                patterns.pop(best_fit)
                if best_fit < len(patterns)
                else PackingPattern(capacity, (), remaining)
            )
            added = _fill_gap(index, length, pattern.gap)
            added_counts = Counter(added)
            extra_repeats = min(
                pattern.repeats - 1,
                *(
                    int(index.available[size]) // count
                    for size, count in added_counts.items()
                ),
            )
            for size, count in added_counts.items():
                index.add(size, -count * extra_repeats)
            insort(
                patterns,
                PackingPattern(
                    pattern.gap - sum(added),
                    (*pattern.lengths, *added),
                    1 + extra_repeats,
                ),
            )
            if pattern.lengths and pattern.repeats > 1 + extra_repeats:
                insort(
                    patterns,
                    pattern._replace(repeats=pattern.repeats - 1 - extra_repeats),
                )
    return patterns


def _fill_gap(index: SubsetSumIndex, length: int, gap: int) -> list[int]:
    """Fill ``gap`` with available pieces of ``length`` until an exact complement completes it or no more fit."""
    added = []
    while gap >= length and index.available[length]:
        index.add(length, -1)
        added.append(length)
        gap -= length
        if gap <= MAX_COMPLEMENT_PIECES * length and (
            complement := index.take_complement(gap)
        ):
            return added + complement
    return added
