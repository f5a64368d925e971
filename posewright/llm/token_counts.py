"""Exact byte-level BPE token counts for every prefix of a text, computed with dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. A prefix's encoding is therefore a
shorter prefix's encoding plus the unique token that ends at this position and can follow that encoding's last token.
A single pass yields the count for every prefix, so truncation and token budget queries become lookups.
Counts are not monotonic in prefix length: an extra character can merge two tokens into one.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache, partial
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from posewright.llm.batches import (
    RaggedArray,
    is_utf8_char_start,
    to_struct_array,
    make_text_udf,
)
from posewright.llm.vocabulary import WordCache, read_tokenizer, split_words

PAIR_CACHE_SIZE = 1 << 18


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    budgets: Sequence[int] = (),
    *,
    keep_prefixes: bool = False,
) -> DataFrame:
    """Count tokens per text, matching the ``tokenizer`` file's library output without added special tokens.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``fit_chars``.
    For each of the ``budgets``, ``fit_chars`` holds the length in code points of the longest prefix within it.
    With ``keep_prefixes``, ``prefix_tokens[i]`` is the token count of the first ``i + 1`` code points; persist it
    to query later with ``tokens_in_prefix`` and ``longest_prefix``. Null text is treated as empty, and long texts
    are never truncated. Requires no shuffle.
    """
    counts = _token_counts_column(docs, tokenizer, budgets, keep_prefixes)
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def truncate_to_budget(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """Truncate each text in ``docs`` to its longest prefix of at most ``budget`` tokens. Nulls are preserved."""
    counts = _token_counts_column(docs, tokenizer, [budget], keep_prefixes=False)
    return docs.withColumn("text", F.left("text", counts["fit_chars"][0].cast("int")))


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if it is shorter."""
    last_index = F.least(F.lit(n_chars), F.size(prefix_tokens)).cast("int") - 1
    return F.coalesce(F.get(prefix_tokens, last_index), F.lit(0))


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def _token_counts_column(
    docs: DataFrame, tokenizer: str, budgets: Sequence[int], keep_prefixes: bool
) -> Column:
    definition = read_tokenizer(tokenizer)
    _require_byte_level(json.loads(definition))
    schema = (
        "n_bytes long, n_tokens long, fit_chars array<long>"
        + ", prefix_tokens array<int>" * keep_prefixes
    )
    return make_text_udf(
        docs.sparkSession,
        partial(_count, definition, tuple(budgets), keep_prefixes),
        schema,
    )("text")


def _count(
    definition: str, budgets: Sequence[int], keep_prefixes: bool, batch: pa.Array
) -> pa.Array:
    texts = RaggedArray.of_bytes(batch)
    prefix_counts = [
        _build_prefix_counts(utf8, deltas)
        for utf8, deltas in zip(texts, _make_word_cache(definition)(texts))
    ]
    fit_chars = [
        [_max_prefix_length(counts, budget) for budget in budgets]
        for counts in prefix_counts
    ]
    fields = {
        "n_bytes": texts.lengths,
        "n_tokens": np.array(
            [counts[-1] if len(counts) else 0 for counts in prefix_counts], np.int64
        ),
        "fit_chars": pa.array(fit_chars, pa.list_(pa.int64())),
    }
    if keep_prefixes:
        fields["prefix_tokens"] = pa.array(prefix_counts, pa.list_(pa.int32()))
    return to_struct_array(**fields)


def _build_prefix_counts(utf8: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Accumulate per-byte deltas into the token count after each code point."""
    is_char_end = np.ones(len(utf8), bool)
    is_char_end[:-1] = is_utf8_char_start(utf8[1:])
    return np.cumsum(deltas, dtype=np.int32)[is_char_end]


def _max_prefix_length(prefix_counts: np.ndarray, budget: int) -> int:
    if not len(prefix_counts) or prefix_counts[-1] <= budget:
        return len(prefix_counts)
    return int(np.flatnonzero(prefix_counts <= budget).max(initial=-1)) + 1


@lru_cache(maxsize=1)
def _make_word_cache(definition: str) -> WordCache:
    counter = PrefixTokenCounter(json.loads(definition))
    return WordCache(lambda words: [counter.steps(word) for word in words], np.int32)


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        model["type"] != "BPE"
        or definition["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or len(
            split_words(
                RaggedArray.of_bytes([token["content"] for token in added_tokens])
            )
        )
        != len(added_tokens)
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer, without a normalizer or added spaces."
        )


class PrefixTokenCounter:
    """Counts the tokens in every prefix of a word using dynamic programming.

    Tokens use the vocabulary's byte-level representation, with one symbol per byte.
    """

    def __init__(self, definition: dict):
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in definition["model"]["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._made = {symbol: (-1, "", "") for symbol in ByteLevel.alphabet()}
        for rank, (left, right) in enumerate(merges):
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made[left + right] = (rank, left, right)
        self._tokens = ahocorasick.Automaton()
        for token in self._made:
            self._tokens.add_word(token, (token, len(token) - 1))
        self._tokens.make_automaton()
        self._can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def steps(self, word: str) -> bytes:
        """Return the token count delta for each byte of ``word``, packed as 32-bit integers."""
        *segments, remainder = self._specials.split(word)
        counts = [0]
        for plain_text, special_token in zip(segments[::2], segments[1::2]):
            # A special token is tokenized as ordinary text until its last byte.
            start = len(counts) - 1 + len(plain_text.encode())
            self._extend(counts, plain_text + special_token[:-1])
            counts += [counts[start] + 1] * len(special_token[-1].encode())
        self._extend(counts, remainder)
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each byte of ``text``, which must not contain special tokens."""
        prev_piece, prev_start, total = "", 0, counts[-1]
        for piece, (start, end) in self._split(text):
            offset = len(counts)
            counts += self._piece_counts(piece, total)
            total = counts[-1]
            # The pre-tokenizer looks ahead, so partial contractions and whitespace runs split differently in a prefix.
            if piece in ("'re", "'ve", "'ll"):
                counts[offset + 1] = counts[offset] + 1
            elif start and text[start - 1 : start + 1].isspace():
                if len(run := self._split(text[prev_start : start + 1])) == 1:
                    run_offset = offset - len(prev_piece)
                    counts[run_offset : run_offset + len(run[0][0])] = (
                        self._piece_counts(run[0][0], counts[run_offset - 1])
                    )
            prev_piece, prev_start = piece, start

    def _piece_counts(self, piece: str, base_count: int) -> list[int]:
        last_tokens = [""]
        counts = [base_count]
        last_end = -1
        for end, (token, lookback) in self._tokens.iter(piece):
            if end > last_end and (
                end == lookback or self._can_follow(last_tokens[end - lookback], token)
            ):
                last_tokens.append(token)
                counts.append(counts[end - lookback] + 1)
                last_end = end
        return counts[1:]

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between the two tokens.

        Undoes the tokens' merges in reverse order, checking the pair at the boundary after each one.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
