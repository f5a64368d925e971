"""These tests use made-up words as placeholders for insults."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from posewright.llm import queries, toxicity, word_crf
from posewright.llm.batches import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ("blarg", "snorf", "Wübble")


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(30, seed)} {INSULTS[seed % 3]}, {generate_text(30, -seed)} {INSULTS[seed % 2]}!"


@pytest.fixture(scope="module")
def model(spark):
    duplicate_text = generate_toxic_text(1000) + " bystander " + generate_text(20, 5)
    rows = [
        (
            n,
            (
                generate_toxic_text(n)
                if n < 60
                else duplicate_text if n < 100 else generate_text(60, n)
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n < 100)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (200, None),
        (999, 1),
        (300, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.fit_from_labels(
        with_conflicting_columns(create_documents_df(spark, [*rows, (300, None)])),
        with_conflicting_columns(labels),
    )


def test_predicts_held_out_labels(spark, large_dir):
    labels_by_id = {row["doc_id"]: row["toxic"] for row in table(large_dir, "labels")}
    scores = queries.toxicity_scores(spark, large_dir).collect()
    assert sort_rows(row[:2] for row in scores) == sort_rows(
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in range(len(scores))
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    positive_rates = [
        np.mean(
            [
                r.predicted
                for r in scores
                if r.held_out and labels_by_id.get(r.doc_id) == toxic
            ]
        )
        for toxic in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.88


def test_toxic_spans_use_code_point_offsets(spark, model):
    texts = [
        "😀é ta “BLARG snorf” ri wübble",
        "blarg",
        generate_text(5000, 1) + " snorf, ta blarg" * 20,
    ]
    scores = sorted(
        toxicity.score_toxicity(
            create_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert all(row.score > 0.5 for row in scores)
    assert [
        [text[start:end] for start, end in row.spans]
        for text, row in zip(texts, scores)
    ] == [
        ["BLARG snorf", "wübble"],
        ["blarg"],
        ["snorf", *["blarg snorf"] * 19, "blarg"],
    ]


def test_duplicate_training_texts_and_unknown_words_cause_no_false_positives(model):
    scores = model(
        pa.array(["bystander bystander", generate_text(50_000, 1, "qx zj wv шо")])
    ).field("score")
    assert max(scores.to_pylist()) < 0.1


def test_edge_case_rows_are_non_toxic_and_retained(spark, model):
    clean_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    scores = toxicity.score_toxicity(clean_df, model).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score < 0.1 and not row.spans for row in scores
    )
    assert sort_rows(
        toxicity.drop_toxic(
            with_conflicting_columns(
                create_documents_df(
                    spark, [*EDGE_CASE_DOCUMENTS, (9, generate_toxic_text(77))]
                )
            ),
            model,
        )
    ) == sort_rows(clean_df)
    assert (
        toxicity.score_toxicity(create_documents_df(spark, []), model).collect() == []
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_a_class_is_missing(spark, labels):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    with pytest.warns(UserWarning, match="find nothing toxic"):
        fallback_model = toxicity.fit_from_labels(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS), labels
        )
    assert (
        max(
            fallback_model(
                pa.array([generate_toxic_text(1), EDGE_CASE_DOCUMENTS[0][1], None])
            )
            .field("score")
            .to_pylist()
        )
        < 0.5
    )


def test_unmatched_labels_and_oversized_text_do_not_exhaust_training_budget(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(60, n))
        for n in range(200)
    ] + [(201, generate_text(40_000, 1)[:199_000])]
    labels_df = spark.range(1_000_000).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    )
    fitted_model = toxicity.fit_from_labels(
        create_documents_df(spark, rows), labels_df, max_fit_bytes=200_000
    )
    scores = fitted_model(
        pa.array(
            [
                text
                for n in range(500, 520)
                for text in (generate_toxic_text(n), generate_text(60, n))
            ]
        )
    ).field("score")
    assert [score > 0.5 for score in scores.to_pylist()] == [True, False] * 20


def test_score_is_logistic_function_of_per_text_marginals(model):
    texts = [generate_toxic_text(1), generate_text(30, 2), "", "blarg " * 5]
    for text, score in zip(texts, model(pa.array(texts)).field("score").to_pylist()):
        marginals = model.crf.marginals(
            word_crf.TokenizedTexts.of(RaggedArray.of_bytes([text]))
        ).tolist()
        expected_count = sum(
            prob for prob in marginals if prob >= toxicity.SUSPECT_THRESHOLD
        )
        features = [
            1,
            max(marginals, default=0),
            np.log1p(expected_count),
            np.log1p(1000 * expected_count / max(len(marginals), 1)),
        ]
        assert score == pytest.approx(1 / (1 + np.exp(-model.weights @ features)))


def test_fit_from_annotated_spans(spark):
    rows = [
        (
            n,
            f"é {INSULTS[n % 3]} {generate_text(40, n)}",
            [(2, 2 + len(INSULTS[n % 3]))],
        )
        for n in range(30)
    ]
    rows += [(n, generate_text(40, n), []) for n in range(30, 60)] + [
        (60, "blarg", None),
        (61, None, [None]),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, marks array<struct<start: int, end: int>>"
    )
    toxic, clean = toxicity.fit_from_spans(docs_df, "marks")(
        pa.array(["ta snorf ri", "é ta ri"])
    ).to_pylist()
    assert (
        toxic["spans"] == [{"start": 3, "end": 8}]
        and toxic["score"] > 0.5 > clean["score"]
    )


def test_marginals_match_brute_force_enumeration():
    scores = RaggedArray.of_lengths(
        np.random.default_rng(0).normal(size=13) - word_crf.BIAS,
        np.array([0, 5, 1, 0, 7, 0]),
    )
    expected_marginals, expected_pairs = [], 0
    for row in scores:
        label_sequences = np.array(list(itertools.product((0, 1), repeat=len(row))))
        toxic_pair_counts = (label_sequences[:, 1:] * label_sequences[:, :-1]).sum(
            axis=1
        )
        weights = np.exp(
            label_sequences @ (row + word_crf.BIAS) + 1.3 * toxic_pair_counts
        )
        expected_marginals += list(weights @ label_sequences / weights.sum())
        expected_pairs += weights @ toxic_pair_counts / weights.sum()
    assert word_crf.chain_marginals(scores, 1.3) == (
        pytest.approx(expected_marginals),
        pytest.approx(expected_pairs),
    )
