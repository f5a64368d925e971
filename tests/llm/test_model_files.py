from __future__ import annotations

import pyarrow as pa
import pytest

from posewright.llm import language_id, pii, toxicity
from posewright.llm.model_files import load_model, save_model
from tests.llm.corpus import create_documents_df, generate_text

# The email address and the toxic term are synthetic.
ROWS = [
    (n, generate_text(20, n) + " blärg jo@example.org" * (n % 2), "ab"[n % 2])
    for n in range(40)
]
TEXTS = pa.array([row[1] for row in ROWS] + [None])


def test_save_and_load_preserves_predictions(spark, tmp_path):
    docs = create_documents_df(spark, ROWS)
    language_model = language_id.fit_language_model(docs, steps=5)
    pii_tagger = pii.fit_pii_tagger(docs, steps=40)
    toxicity_model = toxicity.fit_from_labels(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), steps=30
    )

    def save_and_load(model):
        save_model(spark, model, path := str(tmp_path / type(model).__name__))
        return load_model(spark, path)

    assert save_and_load(language_model)(TEXTS) == language_model(TEXTS)
    assert save_and_load(toxicity_model)(TEXTS) == toxicity_model(TEXTS)
    assert (
        pii.predict_spans(save_and_load(pii_tagger), TEXTS)
        == pii.predict_spans(pii_tagger, TEXTS)
        != {}
    )
    with pytest.raises(TypeError):
        save_model(spark, "no model", str(tmp_path / "other"))
