from __future__ import annotations

import zlib

import numpy as np
import pytest

from posewright.llm import language_id, learning, queries
from posewright.llm.batches import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match_numerical

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ta ri mo ke lu san dor vi", "bb": "zy ðu qwé шо xh ng pf"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(60, n, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa"] * 50 + ["bb"] * 5)
    ]
    invalid_rows = [(100, None, "cc"), (101, "123", "cc"), (None, "text", None)]
    return language_id.fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows + invalid_rows)),
        steps=120,
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(data_dir, "documents")}
    predictions = queries.predicted_languages(spark, data_dir).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def reference_probabilities(model, text: str) -> np.ndarray:
    """Compute language probabilities with explicit loops over windows, filters and positions."""
    weights = model.weights
    utf8 = text.encode()
    total = 0
    overlap = max(language_id.FILTER_WIDTHS) - 1
    widths = np.repeat(
        language_id.FILTER_WIDTHS,
        len(weights["filter_bias"]) // len(language_id.FILTER_WIDTHS),
    )
    for start in range(0, max(len(utf8) - overlap, 1), language_id.STRIDE):
        window = utf8[start : start + language_id.WINDOW_BYTES]
        embedded = weights["embedding"][
            list(window.ljust(language_id.WINDOW_BYTES, b"\xff"))
        ].astype(float)
        max_pooled = []
        for width, kernel in zip(widths, weights["filters"].T):
            patches = (
                embedded[pos : pos + width].ravel() for pos in range(language_id.STRIDE)
            )
            max_pooled.append(max(patch @ kernel[: len(patch)] for patch in patches))
        exp_logits = np.exp(
            np.maximum(max_pooled + weights["filter_bias"], 0) @ weights["output"]
            + weights["output_bias"]
        )
        total += len(window) * exp_logits / exp_logits.sum()
    return total / total.sum()


def test_batched_inference_matches_reference(spark, model):
    boundary_texts = [
        generate_text(100, size)[:size] for size in (1, 5, 124, 125, 128, 129, 252, 253)
    ]
    bilingual_texts = [
        f"{generate_text(7 * n, n)} {generate_text(40 - 7 * n, n, SYLLABLES['bb'])}"
        for n in range(6)
    ]
    texts = boundary_texts + bilingual_texts
    predictions = sorted(
        language_id.identify_languages(
            create_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        expected = reference_probabilities(model, text)
        assert row[1:] == (
            model.languages[expected.argmax()],
            pytest.approx(expected.max(), abs=1e-5),
        )


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(400, 1, SYLLABLES["aa"])
        + " "
        + generate_text(1200, 2, SYLLABLES["bb"])
    )
    (row,) = language_id.identify_languages(
        create_documents_df(spark, [(1, text)]), model
    ).collect()
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.9


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = language_id.identify_languages(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS + [(9, "12 + 3")])
        ),
        model,
    ).collect()
    assert (
        model.languages == ("aa", "bb")
        and len(predictions) == len(EDGE_CASE_DOCUMENTS) + 1
    )
    assert sort_rows(row for row in predictions if row.lang_pred == "und") == sort_rows(
        (n, "und", 0.0) for n in (3, 4, 5, 9, None)
    )
    assert all(0.5 <= row.score <= 1 for row in predictions if row.lang_pred != "und")


def test_handles_empty_and_single_language_training_data(spark):
    docs = create_documents_df(spark, [(1, "words", "aa")])
    for train_df, expected in (create_documents_df(spark, []), (1, "und", 0.0)), (
        docs,
        (1, "aa", 1.0),
    ):
        fitted_model = language_id.fit_language_model(train_df)
        assert sort_rows(language_id.identify_languages(docs, fitted_model)) == [
            expected
        ]
    assert (
        language_id.identify_languages(
            create_documents_df(spark, []), fitted_model
        ).collect()
        == []
    )


def test_gradients_match_finite_differences(model):
    scaled_model = language_id.LanguageModel(
        model.languages, {name: 0.3 * value for name, value in model.weights.items()}
    )
    windows = np.random.default_rng(1).integers(256, size=(6, 20), dtype=np.uint8)
    assert_gradients_match_numerical(
        scaled_model.weights, lambda: scaled_model.gradients(windows, np.arange(6) % 2)
    )


def test_windows_cover_every_byte():
    windows = RaggedArray.of_bytes(["abcdefgh", "", "ijkl", "m"]).windows(
        4, 3, ord(".")
    )
    assert [list(map(bytes, row)) for row in windows] == [
        [b"abcd", b"defg", b"gh.."],
        [],
        [b"ijkl"],
        [b"m..."],
    ]


def test_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 20, 'rare', id % 2 || '') AS label", "'0123456789' AS text"
    )
    sample = learning.balanced_sample(df, 420, 1)
    counts = dict(sample.groupBy("label").count().collect())
    assert (
        counts["rare"] == 20
        and sum(counts.values()) == 420
        and min(counts["0"], counts["1"]) > 160
    )
    assert sort_rows(sample) == sort_rows(
        learning.balanced_sample(df.repartition(3), 420, 1)
    )
    assert len(learning.collect_texts(sample, 1005)) == 100


def test_text_exceeding_byte_budget_is_still_used_for_training(spark):
    rows = [
        (0, generate_text(20_000, 0, SYLLABLES["bb"]), "bb"),
        *((n, generate_text(60, n), "aa") for n in range(1, 4)),
    ]
    fitted_model = language_id.fit_language_model(
        create_documents_df(spark, rows), max_fit_bytes=20_000, steps=80
    )
    test_df = create_documents_df(
        spark,
        [
            (n, generate_text(40, 9, syllables))
            for n, syllables in enumerate(SYLLABLES.values())
        ],
    )
    assert sort_rows(
        language_id.identify_languages(test_df, fitted_model).select(
            "doc_id", "lang_pred"
        )
    ) == [(0, "aa"), (1, "bb")]


def test_collect_texts_splits_budget_across_long_texts_and_realigns_spans(spark):
    def make_annotated_text(repeats: int):
        return "日本 NAME " * repeats, [(8 * n + 3, 8 * n + 7) for n in range(repeats)]

    rows = [
        (n / 4, label, *make_annotated_text(repeats))
        for n, (label, repeats) in enumerate(zip("aabc", (9000, 3, 5000, 0)))
    ]
    schema = "draw double, label string, text string, spans array<struct<start int, end int>>"
    with pytest.warns(UserWarning, match="'c'"):
        collected = learning.collect_texts(
            spark.createDataFrame(rows, schema), 10_000
        ).to_pylist()
    sizes = [len(row["text"].encode()) for row in collected]
    assert sum(sizes) <= 10_000 and sizes[1] == 36 and min(sizes[::2]) > 2000
    for row in collected[:3]:
        span_text = "".join(
            row["text"][span["start"] : span["end"]] for span in row["spans"]
        )
        assert span_text == "".join(filter(str.isupper, row["text"]))
