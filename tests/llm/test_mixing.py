from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from posewright.llm import cube, mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    CONFLICTING_COLUMNS,
    sort_rows,
    create_documents_df,
    table,
    with_conflicting_columns,
)


def count_words(text: str | None) -> int:
    return len(re.findall(mixing.WORD_PATTERN, text or ""))


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_allocation_redistributes_excess_over_limit():
    weights = {"a": 3, "b": 1, None: 2}
    limits = {"a": 20, "b": 500, None: 50, "unweighted": 90}
    assert mixing.allocate_by_weight(120, weights, limits) == {
        "a": 20,
        "b": 50,
        None: 50,
        "unweighted": 0,
    }
    assert mixing.allocate_by_weight(9999, weights, limits) == {
        "a": 20,
        "b": 500,
        None: 50,
        "unweighted": 0,
    }
    with pytest.raises(ValueError, match="negative"):
        mixing.allocate_by_weight(1, {"a": -1}, limits)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [[900, 500, 40, 40, 40, 40, 7, 3, 0, 0], np.ones(10)]
    )
    initial_probs = rng.uniform(0.1, 0.9, 10)
    final_probs = []
    for _ in range(2000):
        final_probs.append(initial_probs.copy())
        cube.run_flight_phase(final_probs[-1], balancing_vars, rng, 2)
    assert np.allclose(
        np.array(final_probs) @ balancing_vars, initial_probs @ balancing_vars
    )
    assert (np.array(final_probs) % 1 > 0).sum(axis=1).max() <= 2
    assert np.abs(np.mean(final_probs, axis=0) - initial_probs).max() < 0.04


def test_landing_phase_compensates_for_outlier():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        balancing_vars = np.column_stack(
            [[8000, *rng.lognormal(5.5, 1, 200).round()], np.ones(201)]
        )
        cube.run_landing_phase(probs := np.full(201, 0.5), balancing_vars, rng)
        assert set(probs) == {0, 1}
        assert (np.abs((probs - 0.5) @ balancing_vars) <= [60, 4]).all()


def test_query_meets_target_for_every_source(spark, data_dir):
    plan = queries.source_mix(spark, data_dir).collect()
    docs = table(data_dir, "documents")
    assert sort_rows(row[:2] for row in plan) == sort_rows(
        (row["doc_id"], count_words(row["text"])) for row in docs
    )
    rows_by_source = group_by_source(plan)
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    target_weight_ratios = set()
    for i, source in enumerate(sorted(rows_by_source)):
        rows, target = rows_by_source[source], rows_by_source[source][0].target
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.02)
        if target < 2 * rows[0].source_size:
            target_weight_ratios.add(round(target / (3, 1, 2)[i % 3], 6))
    assert len(target_weight_ratios) == 1


def test_multilevel_balancing_handles_skewed_source_deterministically(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "UNITS_PER_BLOCK", 200)
    monkeypatch.setattr(mixing, "BLOCKS_POOLED", 5)
    docs = spark.range(5000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(pmod(hash(id), 90))) AS text",
        "if(id % 5 > 0, 'hot', 'cold') AS source",
    )
    plan = mixing.plan_mix(docs, {"hot": 1, "cold": 1}, 0.7, 3).collect()
    for rows in group_by_source(plan).values():
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            rows[0].target, abs=5
        )
        assert sum(
            row.copies - row.target / row.source_size for row in rows
        ) == pytest.approx(0, abs=3)
    assert sort_rows(plan) == sort_rows(
        mixing.plan_mix(docs.repartition(3), {"hot": 1, "cold": 1}, 0.7, 3)
    )


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    plan = mixing.plan_mix(docs, queries.repeating_weights, 1.5, 2).collect()
    assert sort_rows(row[:3] for row in plan) == sort_rows(
        (row[0], row[3], count_words(row[1])) for row in EDGE_CASE_DOCUMENTS
    )
    mixed_df = mixing.mix_sources(docs, queries.repeating_weights, 1.5, 2)
    rows = mixed_df.collect()
    assert mixed_df.columns == docs.columns and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_mix_meets_target_with_duplicate_documents(spark):
    docs = spark.range(1001).selectExpr(
        "7 AS doc_id", "repeat('w ', 10) AS text", "'a' AS source", "id % 3 AS shelf"
    )
    plan = mixing.plan_mix(docs, {"a": 1}, 1.5, 2).collect()
    assert len(plan) == 1001 and {row.copies for row in plan} == {1, 2}
    assert abs(sum(row.size * row.copies for row in plan) - 15_015) <= 10
    shelf_counts = Counter(
        row.shelf for row in mixing.mix_sources(docs, {"a": 1}, 1.5, 2).collect()
    )
    assert shelf_counts.total() == sum(row.copies for row in plan) and all(
        333 <= count <= 668 for count in shelf_counts.values()
    )


def test_targets_match_iterative_redistribution(spark):
    rows = [
        (n, "w " * (n % 9) * (1 + n % 5) ** 2, "en", ["b", "a", None, "é", "Z"][n % 5])
        for n in range(200)
    ]
    sorted_sources = ["Z", "a", "b", "é", None]
    sizes = np.array(
        [
            sum(count_words(row[1]) for row in rows if row[3] == source)
            for source in sorted_sources
        ]
    )
    weights = np.array([3, 1, 2, 3, 1])
    targets = np.zeros(5)
    while (remaining := 1.5 * sizes.sum() - targets.sum()) > 1e-6:
        uncapped_weights = weights * (targets < 2 * sizes)
        targets = np.minimum(
            targets + remaining * uncapped_weights / uncapped_weights.sum(), 2 * sizes
        )
    plan = group_by_source(
        mixing.plan_mix(
            create_documents_df(spark, rows), queries.repeating_weights, 1.5, 2
        ).collect()
    )
    assert [plan[source][0].source_size for source in sorted_sources] == sizes.tolist()
    assert [plan[source][0].target for source in sorted_sources] == pytest.approx(
        targets
    ) and (targets == 2 * sizes).any()


def test_empty_input_returns_empty_plan(spark):
    assert (
        mixing.plan_mix(
            create_documents_df(spark, []), queries.repeating_weights
        ).collect()
        == []
    )
