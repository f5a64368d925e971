from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from posewright.llm.pii_rules import find_rule_spans
from posewright.runtime.storage import materialize_columns
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_sequences, expected_pieces
from tests.llm.test_simhash import brute_force_clusters


@pytest.fixture
def stage_results(monkeypatch) -> list:
    """Capture the DataFrame materialized by each pipeline stage."""
    results = []

    def materialize_and_capture(df):
        results.append(materialize_columns(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_columns", materialize_and_capture)
    return results


def test_each_stage_produces_expected_output(spark, data_dir, stage_results):
    corpus_pipeline.run(spark, data_dir)
    non_toxic, deduped, redacted, mixed, packed = (
        result.collect() for result in stage_results
    )

    labels = table(data_dir, "labels")
    retained_ids = {row.doc_id for row in non_toxic}
    retained_counts = Counter(
        row["toxic"] for row in labels if row["doc_id"] in retained_ids
    )
    total_counts = Counter(row["toxic"] for row in labels)
    assert (
        retained_counts[0] >= 0.99 * total_counts[0]
        and retained_counts[1] <= 0.4 * total_counts[1]
    )

    assert sorted(row.doc_id for row in deduped) == sorted(
        {cluster_id for _, _, cluster_id in brute_force_clusters(non_toxic)}
    )
    assert set(deduped) < set(non_toxic)

    pii_ids = {
        row.doc_id
        for row, spans in zip(
            deduped, find_rule_spans(pa.array([r.text for r in deduped]))
        )
        if spans
    }
    assert (
        len(redacted) == len(deduped)
        and {row.doc_id for row in set(redacted) - set(deduped)} == pii_ids != set()
    )
    assert not any(find_rule_spans(pa.array([row.text for row in redacted])))
    assert all(row.n_chars == len(row.text) for row in redacted)

    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.005)

    assert sort_rows(row[:5] for row in packed) == sort_rows(
        expected_pieces(mixed, 2048)
    )
    assert validate_sequences(packed, 2048)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["awkward", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(
    spark, tmp_path, stage_results, rows
):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "nullif(0, doc_id % 2) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(result.dtypes == docs.dtypes for result in stage_results[:-1])
    assert [result.count() for result in stage_results[:3]] == (
        [12, 7, 7] if rows else [0, 0, 0]
    )
    assert sort_rows(row[:5] for row in packed) == sort_rows(
        expected_pieces(stage_results[3].collect(), 2048)
    )
