from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posewright.llm import batches, queries, token_counts, vocabulary
from posewright.llm.batches import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    table,
    with_conflicting_columns,
)

NAME = queries.COUNTING_TOKENIZER
TOKENIZER_DEFINITION = vocabulary.read_tokenizer(NAME)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
EDGE_CASE_FRAGMENTS = (
    *" \n\t\x1c\x85\u00a0\u2003\u3000aelr'1.,!é日😀",
    "'re",
    "'ll",
    "the",
    "aaa",
    "<|",
    "<|endoftext|>",
)


def count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=30)
)
def test_prefix_counts_match_encoding_each_prefix_separately(text):
    (counts,) = token_counts._count(
        TOKENIZER_DEFINITION, (0, 3), True, pa.array([text])
    ).to_pylist()
    expected = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts["prefix_tokens"] == expected[1:]
    assert counts["fit_chars"] == [
        max(end for end, n in enumerate(expected) if n <= budget) for budget in (0, 3)
    ]


def test_query_matches_reference_tokenizer(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in table(tiny_dir, "documents")}
    rows = queries.document_token_counts(spark, tiny_dir).collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (doc_id, len(text.encode()), count(text), count(text) > 1024)
        for doc_id, text in texts.items()
    )
    assert all(
        count(texts[row.doc_id][: row.fit_chars]) == min(row.n_tokens, 1024)
        for row in rows
    )


def test_counts_tokens_for_edge_case_rows(spark):
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)), NAME
    )
    assert sort_rows(counts_df) == sort_rows(
        (row[0], len((row[1] or "").encode()), count(row[1]), [])
        for row in EDGE_CASE_DOCUMENTS
    )
    assert (
        token_counts.count_tokens(create_documents_df(spark, []), NAME).collect() == []
    )


def test_stored_prefix_counts_support_lookups_without_text(spark):
    text = "Unbelievably, they're here"
    docs_df = create_documents_df(spark, [(1, text), (2, None)])
    counts_df = token_counts.count_tokens(docs_df, NAME, keep_prefixes=True)
    prefix_col = F.col("prefix_tokens")
    count_cols = (token_counts.tokens_in_prefix(prefix_col, n) for n in (0, 9, 99))
    result_df = counts_df.select(
        "doc_id", token_counts.longest_prefix(prefix_col, 5), *count_cols
    )
    max_chars = max(end for end in range(len(text)) if count(text[:end]) <= 5)
    assert sort_rows(result_df) == [
        (1, max_chars, 0, count(text[:9]), count(text)),
        (2, 0, 0, 0, 0),
    ]
    assert sort_rows(
        token_counts.truncate_to_budget(docs_df, NAME, 5).select("doc_id", "text")
    ) == [(1, text[:max_chars]), (2, None)]


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            create_documents_df(spark, []), queries.PACKING_TOKENIZER
        )


def test_word_cache_is_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 200)
    cache = vocabulary.WordCache(
        lambda words: [word.upper().encode() for word in words], np.uint8
    )
    for start in range(0, 60, 7):
        texts = [" ".join(f"w{n}," for n in range(start, start + 20)), "", "w1"]
        assert [
            row.tobytes().decode() for row in cache(RaggedArray.of_bytes(texts))
        ] == [text.upper() for text in texts]


@pytest.mark.parametrize(
    "hashed_by", [hash, len], ids=["distinct hashes", "colliding hashes"]
)
def test_word_cache_recomputes_only_on_hash_collision(monkeypatch, hashed_by):
    monkeypatch.setattr(vocabulary, "hash", hashed_by, raising=False)
    computed = []
    cache = vocabulary.WordCache(
        lambda words: computed.extend(words) or [w.upper().encode() for w in words],
        np.uint8,
    )
    for text in (" ab cd efg", " cd hi ab", "", " efg jkl hi"):
        assert (
            cache(RaggedArray.of_bytes([text])).values.tobytes().decode()
            == text.upper()
        )
    assert (len(computed) == len(set(computed))) == (hashed_by is hash)


def test_batches_are_bounded_and_complete(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 10)
    texts = pa.array(["skipped", "aaaa", None, "b" * 25, "cc", "", "dddddddddd", "e"])[
        1:
    ]
    actual = [
        texts[batch_slice].to_pylist()
        for batch_slice in batches.iter_batch_slices(texts)
    ]
    assert actual == [["aaaa", None, "b" * 25], ["cc"], ["", "dddddddddd"], ["e"]]
