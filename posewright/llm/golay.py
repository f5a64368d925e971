"""Fuzzy-match keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A fingerprint is split into three
segments, and a key packs the indices of their nearest codewords. Each fingerprint gets its own key plus the keys
of all its one-bit neighbours, which adds at most five per segment. Two fingerprints within distance 2 share a
neighbour and therefore a key. For larger distances, keys use subsets of the segments: by the pigeonhole principle,
some pair of segments contains at most two of four bit errors, and some single segment at most two of eight.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# Bit positions of each segment. Segments are zero-padded to the word length.
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
MAX_DISTANCE = 8


def segment_combinations(max_distance: int) -> list[tuple[range, ...]]:
    """Return segment subsets such that at least one contains at most two of any ``max_distance`` bit errors."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be 0 to {MAX_DISTANCE} bits.")
    return list(
        combinations(
            SEGMENTS, 3 if max_distance <= 2 else 2 if max_distance <= 4 else 1
        )
    )


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of keys and fingerprints. Fingerprints within ``max_distance`` bits share a key."""
    decoded = {
        segment: _find_nearby_codewords(fingerprints, segment) for segment in SEGMENTS
    }
    keys, key_fingerprints = [], []
    for combination_id, segments in enumerate(segment_combinations(max_distance)):
        base_keys = np.full(
            len(fingerprints), combination_id << len(SEGMENTS) * INDEX_BITS
        )
        for position, segment in enumerate(segments):
            base_keys |= decoded[segment][0] << position * INDEX_BITS
        keys.append(base_keys)
        key_fingerprints.append(fingerprints)
        for position, segment in enumerate(segments):
            nearest, rows, neighbours = decoded[segment]
            keys.append(
                base_keys[rows] ^ (nearest[rows] ^ neighbours) << position * INDEX_BITS
            )
            key_fingerprints.append(fingerprints[rows])
    return np.concatenate(keys), np.concatenate(key_fingerprints)


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index (the lowest 12 bits) of each word's nearest codeword."""
    high_syndromes, errors = _build_syndrome_tables()
    syndromes = high_syndromes[words >> CHECK_BITS] ^ (words & (1 << CHECK_BITS) - 1)
    return (words ^ errors[syndromes]) & (1 << INDEX_BITS) - 1


def _find_nearby_codewords(
    fingerprints: np.ndarray, segment: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one segment of each fingerprint, along with its one-bit neighbours.

    Returns the nearest codeword indices, then the rows and indices of the other codewords reached by one bit flip.
    """
    words = fingerprints >> segment.start & (1 << len(segment)) - 1
    nearest = decode(words)
    neighbours = np.sort(decode(words[:, None] ^ 1 << np.arange(len(segment))))
    rows, columns = np.nonzero(
        (neighbours != nearest[:, None]) & (np.diff(neighbours, prepend=-1) > 0)
    )
    return nearest, rows, neighbours[rows, columns]


@cache
def _build_syndrome_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from a word's upper 12 bits to their syndrome, and from syndrome to error pattern."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    return (
        _polynomial_remainder(np.arange(1 << INDEX_BITS) << CHECK_BITS),
        errors[np.argsort(_polynomial_remainder(errors))],
    )


def _polynomial_remainder(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> shift + CHECK_BITS & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words
