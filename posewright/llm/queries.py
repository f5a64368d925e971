"""Queries that run each corpus operator on a directory of Parquet tables, using the standard corpus settings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.llm import (
    exact_search,
    language_id,
    lexical_search,
    mixing,
    nearest_neighbours,
    packing,
    pii,
    quality,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from posewright.llm.pii_rules import KINDS
from posewright.runtime.shaping import ensure_parallelism
from posewright.sources.tables import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
SCORING = lexical_search.Bm25(k1_tenths=12, b_hundredths=25)
BEST_DOCUMENTS = 20
SITE_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the limit, and how many characters fit."""
    counts = token_counts.count_tokens(
        _read_documents(spark, data_dir), COUNTING_TOKENIZER, [TOKEN_LIMIT]
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "fit_chars[0] AS fit_chars",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours of every 50th vector by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_search.exact_top_k(
        exact_search.build_block_index(vectors), vectors.where("vec_id % 50 = 0"), 5
    )


TOP_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM quantized q JOIN quantized c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return packing.pack_pieces(
        checksummed_pieces(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.simhash_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    held_out = _in_fold(2, 4)
    model = language_id.fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    languages = language_id.identify_languages(_read_documents(spark, data_dir), model)
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = mixing.plan_mix(
        _read_documents(spark, data_dir), repeating_weights, MIX_SHARE, MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of what the rules find, and all spans as text."""
    tagger = pii.fit_pii_tagger(read_table(spark, data_dir, "documents"))
    detections = pii.find_personal_data(_read_documents(spark, data_dir), tagger)
    return detections.withColumn(
        "base", F.expr("filter(spans, span -> span.by_rule)")
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in KINDS
        ),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to host and URL patterns."""
    site_rules = [url_filter.site_rule(*rule) for rule in SITE_RULES]
    rules = [
        *site_rules,
        *url_filter.unwanted_host_rules(),
        *url_filter.unwanted_url_rules(),
    ]
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), rules
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


_UNWANTED_URL_REGEX = "|".join(
    re.escape(pattern).replace(r"\*", ".*").replace(r"\^", "(^|[^a-z0-9]|$)")
    for pattern in url_filter.UNWANTED_URL_PATTERNS
)

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, SITE_RULES))}),
parts AS (
    SELECT page_id, translate(url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, CASE
    WHEN regexp_matches(p.host, '(^|[^a-z0-9])({"|".join(url_filter.UNWANTED_HOST_WORDS)})([^a-z0-9]|$)')
        OR regexp_matches(lowered, '{_UNWANTED_URL_REGEX}', 's')
    THEN 'block' ELSE 'allow' END) AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th vector by inner product, using a graph index."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_graph_index(vectors)
    return nearest_neighbours.nearest_neighbours(
        index, vectors.where("vec_id % 20 = 0"), 20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. Labels marked ``held_out`` are excluded from training."""
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_from_labels(read_table(spark, data_dir, "documents"), labels)
    scores = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "spans"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 documents for each benchmark item by BM25 score."""
    index = lexical_search.build_lexical_index(
        _read_documents(spark, data_dir), SCORING
    )
    return lexical_search.search_lexical_index(
        index, read_table(spark, data_dir, "benchmark"), BEST_DOCUMENTS
    )


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS length FROM postings GROUP BY ALL
), totals AS (
    SELECT count(*) AS docs, sum(length)::BIGINT AS terms FROM lengths
), norms AS (
    SELECT doc_id, {100 - SCORING.b_hundredths} + {SCORING.b_hundredths} * length * docs // terms AS norm
    FROM lengths, totals
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, docs
), scored AS (
    SELECT item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + {SCORING.k1_tenths} * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= {BEST_DOCUMENTS}
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels marked ``held_out`` are excluded from training."""
    held_out = _in_fold(1, 3)
    doc_stats = quality.compute_document_statistics(_read_documents(spark, data_dir))
    model = quality.fit_quality_model(
        doc_stats, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    scores = quality.score_quality(doc_stats, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_odds"
    )


def repeating_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, float]:
    """Assign the standard mix weights to ``sources`` in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces with the standard settings and add the CRC-32 of each piece's token ids."""
    return packing.tokenize_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _format_spans(spans_col: str) -> Column:
    return F.expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
