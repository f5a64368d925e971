"""Tests for the physical plan properties that determine operator cost at scale."""

from __future__ import annotations

import re

import pytest

from posewright.llm import (
    language_id,
    mixing,
    pii,
    queries,
    simhash,
    token_counts,
    toxicity,
)
from posewright.sources.tables import read_table

# Building a query plan does not invoke the model, so it can be None.
PER_DOCUMENT_TRANSFORMS = {
    "tokens": lambda docs: token_counts.count_tokens(
        docs, queries.COUNTING_TOKENIZER, [8]
    ),
    "languages": lambda docs: language_id.identify_languages(docs, None),
    "personal data": lambda docs: pii.find_personal_data(docs, None),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, None),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PER_DOCUMENT_TRANSFORMS)
def test_per_document_transforms_scan_once_without_shuffle(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(
        PER_DOCUMENT_TRANSFORMS[name](read_table(spark, tiny_dir, "documents"))
    )
    assert re.findall("ReadSchema: struct<(.*)>", plan) == ["doc_id:bigint,text:string"]
    assert plan.count("in_batches(") == 1 and "Exchange" not in plan


def test_url_verdicts_evaluates_urls_once_and_prunes_page_content(
    spark, tiny_dir, plan_of
):
    plan = plan_of(queries.url_verdicts(spark, tiny_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == ["page_id:bigint,url:string"]
    assert plan.count("regexp_extract_all(") == 1 and not re.search(
        "Exchange|Python|Arrow|Join|from_json", plan
    )


def test_small_lookups_are_joined_without_shuffling_documents(spark, tiny_dir, plan_of):
    docs = read_table(spark, tiny_dir, "documents")
    for result_df in (
        simhash.drop_near_duplicates(docs),
        mixing.mix_sources(docs, queries.repeating_weights),
    ):
        assert not re.search(
            "hashpartitioning|Python|NestedLoop|Cartesian", plan_of(result_df)
        )
