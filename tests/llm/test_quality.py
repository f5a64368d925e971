"""The low-quality texts in these tests are synthetic."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from posewright.llm import model_files, quality, queries
from posewright.llm.text_statistics import STATISTICS, raw_statistics
from posewright.runtime import shaping
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> dict[str, float]:
    utf8 = (text or "").encode()
    words = utf8.split()
    lines = [line.strip() for line in utf8.split(b"\n") if line.strip()]
    characters = b"".join(words).decode()
    trigrams = list(zip(words, words[1:], words[2:]))
    punctuation = ".,;:'\"()-"

    def fraction_matching(items, predicate) -> float:
        return sum(map(predicate, items)) / max(len(items), 1)

    def duplicate_ratio(items) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    return {
        "words": len(words),
        "word_length": len(characters) / max(len(words), 1),
        "line_length": len(words) / max(len(lines), 1),
        "capitals": fraction_matching(
            characters, lambda c: c in string.ascii_uppercase
        ),
        "digits": fraction_matching(characters, lambda c: c in string.digits),
        "punctuation": fraction_matching(characters, lambda c: c in punctuation),
        "exclamations": fraction_matching(characters, lambda c: c in "!?"),
        "symbols": fraction_matching(
            characters,
            lambda c: c.isascii() and not c.isalnum() and c not in punctuation + "!?",
        ),
        "beyond_ascii": fraction_matching(characters, lambda c: not c.isascii()),
        "short_words": fraction_matching(words, lambda word: len(word) <= 3),
        "letterless_words": fraction_matching(
            words, lambda word: word.isascii() and word.lower() == word.upper()
        ),
        "repeated_words": duplicate_ratio(words),
        "commonest_word": max(Counter(words).values(), default=0) / max(len(words), 1),
        "stuttered_words": sum(a == b for a, b in zip(words, words[1:]))
        / max(len(words), 1),
        "repeated_triples": duplicate_ratio(trigrams),
        "repeated_lines": duplicate_ratio(lines),
        "unfinished_lines": fraction_matching(
            lines, lambda line: line[-1] not in b".!?\"'"
        ),
    }


def generate_labelled_texts(count: int) -> list[tuple[int, str, int]]:
    def corrupt_text(text: str, variant: int) -> str:
        return [
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
            "ta " * len(text),
        ][variant % 3]

    texts = (
        generate_text(40 + doc_id % 90, doc_id).capitalize() + "."
        for doc_id in range(count)
    )
    return [
        (n, corrupt_text(text, n // 4), 0) if n % 4 == 0 else (n, text, 1)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def learnt(spark):
    rows = generate_labelled_texts(200)
    stats_df = quality.compute_document_statistics(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    labels_df = spark.createDataFrame([row[::2] for row in rows], LABELS_SCHEMA)
    return stats_df, labels_df, quality.fit_quality_model(stats_df, labels_df)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaB1.!#é日 \n\t", max_size=40), max_size=6))
def test_statistics_match_reference_implementation(texts):
    actual = raw_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {name: actual[name][i] for name in STATISTICS} == pytest.approx(
            reference_statistics(text)
        )


def test_log_odds_match_gaussian_densities_with_covariance_shrinkage(learnt):
    stats_df, labels_df, _ = learnt
    x = np.array([row.statistics for row in sorted(stats_df.collect())])
    y = np.array([row.quality for row in sorted(labels_df.collect())])
    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = np.average(class_covs, 0, np.bincount(y))
    target_cov = np.diag(x.var(axis=0) + quality.MIN_VARIANCE)
    log_densities = []
    for label in (0, 1):
        covariance = (
            0.8 * (0.7 * class_covs[label] + 0.3 * pooled_cov) + 0.2 * target_cov
        )
        centered = x - x[y == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        log_densities.append(
            np.log((y == label).sum() + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    model = quality.fit_quality_model(
        stats_df, labels_df, [quality.Shrinkage(0.3, 0.2)]
    )
    scores = sorted(quality.score_quality(stats_df, model).collect())
    assert [row.log_odds for row in scores] == pytest.approx(
        log_densities[1] - log_densities[0]
    )
    assert [row.score >= 0.5 for row in scores] == list(y == 1)


def test_cross_validation_selects_per_class_covariances_when_only_variance_differs(
    spark,
):
    y = np.arange(600) % 2
    x = (
        np.rint(
            np.random.default_rng(0).normal(size=(600, len(STATISTICS)))
            * np.where(y, 200, 900)[:, None]
        )
        / 1024
    )
    stats_df = spark.createDataFrame(
        enumerate(x.tolist()), "doc_id long, statistics array<float>"
    )
    labels_df = spark.createDataFrame(enumerate(y.tolist()), LABELS_SCHEMA)
    model = quality.fit_quality_model(
        stats_df, labels_df, [quality.Shrinkage(1, 0.1), quality.Shrinkage(0, 0.1)]
    )
    assert np.mean((model.log_odds(x) > 0) == y) > 0.99


def test_model_is_unaffected_by_partitioning_and_invalid_labels(
    spark, monkeypatch, learnt
):
    stats_df, labels_df, model = learnt
    monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
    invalid_df = spark.createDataFrame(
        [(None, 0), (1, None), (2, 7), (0, 1), (3, 1)], LABELS_SCHEMA
    )
    unmatched_df = spark.range(1000, 101_000).selectExpr("id", "int(id % 2)")
    refitted = quality.fit_quality_model(
        stats_df.repartition(5),
        with_conflicting_columns(labels_df.union(invalid_df).union(unmatched_df)),
    )
    assert np.array_equal(refitted.factors, model.factors) and np.array_equal(
        refitted.means, model.means
    )


def test_edge_case_rows_are_scored_and_columns_are_preserved(spark, learnt):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).selectExpr("*", "0 AS statistics", "1 AS found")
    scores = quality.score_quality(
        quality.compute_document_statistics(docs_df), learnt[2]
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 and np.isfinite(row.log_odds) for row in scores)
    for equivalent_ids in ({1, 2}, {3, 4, 5}):
        assert (
            len({row.log_odds for row in scores if row.doc_id in equivalent_ids}) == 1
        )
    assert sort_rows(quality.drop_low_quality(docs_df, learnt[2], 0)) == sort_rows(
        docs_df
    )
    assert quality.drop_low_quality(docs_df, learnt[2]).count() == sum(
        row.score >= 0.5 for row in scores
    )


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, learnt):
    stats_df, labels_df, model = learnt
    empty_df = quality.compute_document_statistics(create_documents_df(spark, []))
    assert quality.score_quality(empty_df, model).count() == 0
    for train_df, train_labels_df, prior in (
        (empty_df, labels_df, 1 / 2),
        (stats_df, labels_df.where("quality = 1"), 151 / 152),
    ):
        scores = quality.score_quality(
            stats_df, quality.fit_quality_model(train_df, train_labels_df)
        ).collect()
        assert [row.score for row in scores] == pytest.approx([prior] * 200)
    with pytest.raises(ValueError, match="Shrinkages"):
        quality.fit_quality_model(stats_df, labels_df, [quality.Shrinkage(0.5, 0)])


def test_save_load_round_trip_preserves_scores(spark, tmp_path, learnt):
    stats_df, _, model = learnt
    model_files.save_model(spark, model, f"{tmp_path}/quality")
    loaded = model_files.load_model(spark, f"{tmp_path}/quality")
    assert sort_rows(quality.score_quality(stats_df, loaded)) == sort_rows(
        quality.score_quality(stats_df, model)
    )


def test_held_out_documents_are_classified_correctly(spark, data_dir):
    scores_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scores_by_id) == len(table(data_dir, "documents"))
    held_out = [
        row for row in table(data_dir, "labels") if scores_by_id[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores_by_id[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.95
        )
