from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from posewright.llm import lexical_search, queries
from posewright.llm.k2_treap import TopKColumnSearch, K2Treap
from posewright.llm.lexical_search import (
    Bm25,
    build_lexical_index,
    search_lexical_index,
)
from posewright.runtime import shaping
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
GRID_SIZES = st.integers(1, 70)


def count_terms(text: str | None) -> Counter:
    lowercased = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased))


def reference_ranking(docs, items, k: int, k1: int, b: int) -> list[tuple]:
    corpus = [
        (row[0], terms)
        for row in docs
        if row[0] is not None and (terms := count_terms(row[1]))
    ]
    doc_freqs = Counter(term for _, terms in corpus for term in terms)
    total_terms = sum(terms.total() for _, terms in corpus)
    terms_by_item, results = defaultdict(Counter), []
    for item_id, text in items:
        terms_by_item[item_id] += count_terms(text)

    def compute_bm25(query_terms: Counter, terms: Counter) -> int:
        norm = 100 - b + b * terms.total() * len(corpus) // total_terms
        idf = {
            t: math.floor(
                1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[t] + 1))
            )
            for t in query_terms & terms
        }
        return sum(
            query_terms[t] * w * (10**9 * terms[t] // (1000 * terms[t] + k1 * norm))
            for t, w in idf.items()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-compute_bm25(query_terms, terms), doc_id) for doc_id, terms in corpus
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sort_rows(results)


def search_grid(
    grid: np.ndarray, query_weights: np.ndarray, prior_scores: np.ndarray
) -> TopKColumnSearch:
    treap = K2Treap.from_bytes(
        K2Treap.of_points(*np.nonzero(grid), grid[grid > 0]).to_bytes()
    )
    query_mask = query_weights * grid.any(axis=1) > 0
    return TopKColumnSearch(
        treap, *np.nonzero(query_mask), query_weights[query_mask], prior_scores
    )


@settings(deadline=None, max_examples=150)
@given(
    GRID_SIZES,
    GRID_SIZES,
    st.sampled_from([0.02, 0.3, 1]),
    st.sampled_from([2, 10**6]),
    st.integers(1, 9),
)
def test_treap_top_k_columns_match_brute_force(height, width, density, max_weight, k):
    rng = np.random.default_rng([height, width, k])
    grid = rng.integers(1, max_weight + 1, (height, width)) * (
        rng.random((height, width)) < density
    )
    grid[-1, -1] = 1
    query_weights = rng.integers(0, 4, (5, height)) * (rng.random((5, height)) < 0.4)
    scores = query_weights @ grid
    prior_scores = rng.integers(0, scores.max() // 2 + 1, (5, k)) * rng.integers(
        0, 2, (5, 1)
    )
    thresholds = np.maximum(np.sort(np.hstack([scores, prior_scores]))[:, [-k]], 1)
    expected = [
        (item, column, scores[item, column])
        for item, column in zip(*np.nonzero(scores >= thresholds))
    ]
    assert (
        sorted(zip(*search_grid(grid, query_weights, prior_scores).run())) == expected
    )


def test_search_prunes_ranges_below_top_k_threshold():
    grid = np.random.default_rng(0).integers(1, 100, (64, 4096))
    grid[:8, 1000:1005] += 10_000
    search = search_grid(
        grid, (np.arange(64) < 8).astype(int)[None], np.zeros((1, 5), int)
    )
    assert sorted(search.run()[1]) == list(range(1000, 1005))
    assert search.cells_visited < 0.02 * 8 * 4096


def test_serialized_treap_is_smaller_than_raw_points():
    rng = np.random.default_rng(0)
    rows, columns = np.nonzero(
        rng.random((2000, 2000)) < 1 / np.arange(1, 2001)[:, None] ** 0.5
    )
    assert len(
        K2Treap.of_points(rows, columns, rng.integers(10**6, size=len(rows))).to_bytes()
    ) < 4.5 * len(rows)


def test_ranking_matches_reference_across_shards_and_item_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lexical_search, "POSTINGS_PER_SHARD", 300)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", 6000)
    monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
    rows = [
        (1000 - n, generate_text(5 + n % 60, n) if n % 3 else generate_text(30, 0))
        for n in range(600)
    ]
    items = [(n, generate_text(1 + n % 12, n)) for n in range(30)]
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, 25)
    try:
        build_lexical_index(
            create_documents_df(spark, rows).repartition(3), Bm25(9, 40)
        ).write.parquet(f"{tmp_path}/index")
    finally:
        spark.conf.unset(conf_key)
    index = spark.read.parquet(f"{tmp_path}/index")
    assert index.count() > 15
    results_df = search_lexical_index(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), 7
    )
    assert sort_rows(results_df) == reference_ranking(rows, items, 7, 9, 40)


def test_search_handles_edge_case_documents_and_items(spark):
    items = [
        *[
            (1, "ONE plain, plain sentence"),
            (2, None),
            (3, ""),
            (4, "?!"),
            (5, "unheard"),
            (None, "text id"),
        ],
        *[
            (6, "GRÖßE größe 😀 İ X nul"),
            (7, "a" * 30_000),
            (8, generate_text(20_000, 3)),
        ],
        *[(9, "more"), (9, "same more")],
    ]
    index = build_lexical_index(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
    items_df = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA)
    ).selectExpr("*", "1 AS term", "2 AS doc_id")
    assert sort_rows(search_lexical_index(index, items_df, 3)) == reference_ranking(
        EDGE_CASE_DOCUMENTS, items, 3, 12, 75
    )


def test_empty_inputs_return_no_rows_and_invalid_parameters_raise(spark):
    items_df, empty_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([(1, "word")], [])
    )
    assert (
        search_lexical_index(
            build_lexical_index(create_documents_df(spark, [])), items_df, 3
        ).count()
        == 0
    )
    index = build_lexical_index(create_documents_df(spark, [(1, "word"), (2, "other")]))
    assert search_lexical_index(index, empty_df, 3).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        search_lexical_index(index, items_df, 0)
    with pytest.raises(ValueError, match="between"):
        Bm25(b_hundredths=101)


def test_length_norms_do_not_overflow_on_large_corpus():
    assert Bm25(12, 25).length_norms(
        np.array([10**8]), 10**11, 10**14
    ).tolist() == [75 + 25 * 10**5]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_matches(spark, data_dir),
        queries.BENCHMARK_MATCHES_SQL,
        data_dir,
    )
