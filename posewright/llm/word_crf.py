"""A linear-chain conditional random field (Lafferty et al., 2001) for binary word tagging, in NumPy.

There are two states, and every text starts and ends in the untagged state. The four transition weights then reduce
to a bias and one tagged-to-tagged weight. A word's features are its lowercase form and two prefix stems.
Features are looked up exactly rather than hashed, so a benign word never shares a weight through a collision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from posewright.llm.batches import RaggedArray, lookup_indices
from posewright.llm.learning import Adam, Weights

STEM_LENGTHS = (7, 5)
# Feature values for the word, long stem and short stem. A stem alone is weaker evidence.
FEATURE_VALUES = np.array([1.0, 0.7, 0.7])
# Log-odds of a word with no known features. Fixed rather than learned, as no such word occurs in training.
BIAS = -8.0
TEXTS_PER_UPDATE = 96
WORDS_PER_STEP = 1 << 15

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 prefixes of non-ASCII punctuation, symbols and emoji: (lead byte, second bytes, sequence length).
_SEPARATORS = (
    (0xC2, range(0x80, 0xC0), 2),
    (0xE2, range(0x80, 0xB0), 3),
    (0xE3, [0x80], 3),
    (0xF0, [0x9F], 4),
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as word ``codes`` into ``vocabulary``, with each word's start and end byte offsets."""

    codes: RaggedArray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> TokenizedTexts:
        """Tokenize ``texts`` into lowercased runs of letters and digits."""
        utf8 = texts.values
        in_word = _IS_WORD_BYTE.take(utf8)
        for lead_byte, second_bytes, length in _SEPARATORS:
            positions = np.flatnonzero(utf8 == lead_byte)
            in_word[
                positions[np.isin(utf8[positions + 1], second_bytes), None]
                + np.arange(length)
            ] = False
        continues_word = np.zeros(len(utf8) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        raw_words = (
            RaggedArray.of_lengths(utf8[in_word], ends - starts)
            .to_binary()
            .dictionary_encode()
        )
        lowercased = pc.utf8_lower(
            raw_words.dictionary.cast(pa.string())
        ).dictionary_encode()
        codes = lowercased.indices.take(raw_words.indices).to_numpy()
        return cls(
            RaggedArray(codes, np.searchsorted(starts, texts.offsets)),
            lowercased.dictionary,
            starts,
            ends,
        )


@dataclass(frozen=True)
class WordCrf:
    """A CRF tagger. ``weights["features"]`` aligns with ``features``; ``weights["stay"]`` is the transition weight."""

    features: pa.Array
    weights: Weights

    @classmethod
    def fit(
        cls,
        words: TokenizedTexts,
        is_tagged: np.ndarray,
        train_indices: np.ndarray,
        steps: int,
        seed: int,
    ) -> WordCrf:
        """Fit the per-word ``is_tagged`` labels by maximum likelihood, using the texts at ``train_indices``."""
        features = extract_word_features(words.vocabulary).dictionary_encode()
        weights = {"features": np.zeros(len(features.dictionary)), "stay": np.zeros(1)}
        model = cls(features.dictionary, weights)
        optimizer = Adam(weights, 0.3, steps)
        feature_ids = features.indices.to_numpy().reshape(3, -1)
        labels = RaggedArray(is_tagged, words.codes.offsets)
        rng = np.random.default_rng(seed)
        for _ in range(steps if is_tagged.any() else 0):
            batch = rng.choice(train_indices, TEXTS_PER_UPDATE)
            optimizer.descend(
                model.gradients(
                    feature_ids, words.codes.take(batch), labels.take(batch).values
                )
            )
        return model

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each word is tagged, given its whole text."""
        features = extract_word_features(words.vocabulary).dictionary_encode()
        feature_ids = lookup_indices(self.features, features.dictionary)[
            features.indices.to_numpy()
        ]
        scores = FEATURE_VALUES @ np.append(self.weights["features"], 0)[
            feature_ids
        ].reshape(3, -1)
        batches = np.array_split(
            np.arange(len(words.codes)), 1 + len(words.codes.values) // WORDS_PER_STEP
        )
        chains = (
            RaggedArray(scores[codes.values], codes.offsets)
            for codes in map(words.codes.take, batches)
        )
        return np.concatenate(
            [chain_marginals(chain, self.weights["stay"][0])[0] for chain in chains]
        )

    def gradients(
        self, feature_ids: np.ndarray, codes: RaggedArray, is_tagged: np.ndarray
    ) -> Weights:
        """Return the gradients of the negative log-likelihood: expected minus observed feature counts."""
        ids = feature_ids[:, codes.values]
        scores = RaggedArray(
            FEATURE_VALUES @ self.weights["features"][ids], codes.offsets
        )
        marginals, expected_pairs = chain_marginals(scores, self.weights["stay"][0])
        errors = marginals - is_tagged
        text_ids = codes.owners
        observed_pairs = np.count_nonzero(
            is_tagged[1:] & is_tagged[:-1] & (text_ids[1:] == text_ids[:-1])
        )
        return {
            "features": np.bincount(
                ids.ravel(),
                np.outer(FEATURE_VALUES, errors).ravel(),
                len(self.features),
            ),
            # A standard normal prior stops this weight from propagating a tag across unknown words.
            "stay": expected_pairs - observed_pairs + self.weights["stay"],
        }


def chain_marginals(
    scores: RaggedArray, transition_weight: float
) -> tuple[np.ndarray, float]:
    """Run forward-backward to get each word's tag probability and the expected number of adjacent tagged pairs.

    All texts form one chain, separated by positions that cannot be tagged. Messages are the odds of being tagged.
    """
    unary = np.insert(np.exp(np.minimum(scores.values + BIAS, 50)), scores.offsets, 0)
    pairwise = np.exp(transition_weight)
    ones = np.ones_like(unary)
    forward = _solve_recurrence(unary, unary * pairwise, ones)[:-1]
    backward = _solve_recurrence(unary[::-1], unary[::-1] * pairwise, ones)[-2::-1]
    joint = forward * backward * pairwise
    total = 1 + forward + backward + joint
    return (
        np.delete(
            (backward + joint) / total, scores.offsets[1:] + np.arange(len(scores))
        ),
        (joint / total).sum(),
    )


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Scan ``x = (p + q * x) / (1 + r * x)`` from 0. Two steps compose into one, so each recursion halves the chain."""
    if len(p) < 2:
        return p
    even = slice(0, len(p) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (1 + r[odd] * p[even])
    values = np.empty_like(p)
    values[odd] = _solve_recurrence(
        (p[odd] + q[odd] * p[even]) * scale,
        (p[odd] * r[even] + q[odd] * q[even]) * scale,
        (r[even] + r[odd] * q[even]) * scale,
    )
    values[0], previous = p[0], values[1:-1:2]
    values[2::2] = (p[2::2] + q[2::2] * previous) / (1 + r[2::2] * previous)
    return values


def extract_word_features(words: pa.Array) -> pa.Array:
    """Concatenate all words, their long stems and their short stems, in that order."""
    stems = (
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), str(n), "-")
        for n in STEM_LENGTHS
    )
    return pa.concat_arrays([words, *stems])
