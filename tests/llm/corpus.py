"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rows",
        "count",
        "score",
        "spans",
        "size",
        "label",
        "draw",
        "rank",
        "fingerprint",
        "component_id",
    ),
    *(
        "copies",
        "length",
        "shard",
        "block",
        "cell",
        "leads",
        "text_hash",
        "row_hash",
        "n_tokens",
        "_key0",
        "a.b",
    ),
)


def generate_text(
    num_words: int, seed: int, syllables: str = "ta ri mo ke lu san dor vi"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


# Covers nulls in every column, empty and blank texts, duplicate rows and IDs, a very long text and a very long word.
EDGE_CASE_DOCUMENTS = [
    (1, "One plain sentence, and no more.", "en", "a"),
    (1, "One plain sentence, and no more.", "en", "a"),
    (2, "One plain sentence, and no more.", "en", "b"),
    (3, None, "en", "a"),
    (4, "", None, "a"),
    (5, " \t\n ", "de", None),
    (None, "A text that has no id.", "en", None),
    (None, None, None, None),
    (6, "Größe 日本語 😀 e\u0301 <|endoftext|> nul\x00 İ\u00a0x", "de", "b"),
    (6, "Another text under the same id.", "en", "b"),
    (7, generate_text(60_000, 7), "en", "c"),
    (-8, "a" * 30_000, "en", "c"),
]


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples, optionally followed by ``lang`` and ``source``."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row))
        | {"n_chars": None if row[1] is None else len(row[1])}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def vectors(spark, rows, element_type=pa.float32()) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
