"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, redact PII, resample sources to their target weights,
and tokenize and pack the result. Each stage takes ``(spark, docs, sf_dir)``, and all but the last return the
same columns as ``docs``.

No stage truncates long texts, and empty input produces empty output. Extra columns pass through unchanged,
regardless of their names, until the packing stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.llm import mixing, packing, pii, queries, simhash, toxicity
from posewright.runtime.shaping import ensure_parallelism
from posewright.runtime.storage import materialize_columns
from posewright.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels`` in ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        ensure_parallelism(docs),
        toxicity.fit_from_labels(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate group. Null and wordless texts form one group."""
    return simhash.drop_near_duplicates(
        ensure_parallelism(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks, and keep ``n_chars`` true where it is known. Every row stays."""
    redacted_df = pii.redact_personal_data(
        ensure_parallelism(docs), pii.fit_pii_tagger(docs)
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.expr("nvl2(n_chars, coalesce(length(text), n_chars), NULL)")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Null counts as its own source."""
    return mixing.mix_sources(
        ensure_parallelism(docs),
        queries.repeating_weights,
        queries.MIX_SHARE,
        queries.MAX_COPIES,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids`` and position. A document sampled twice is packed twice."""
    return packing.pack_pieces(
        queries.checksummed_pieces(ensure_parallelism(docs)), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs
