"""Exact top-k lexical search using integer BM25 scores.

Documents are indexed within their partitions, in shards of bounded size, so neither texts nor postings are shuffled.
Each shard is a K2-treap over its term-document matrix, whose values are *impacts*: the query-independent part of a
score. Queries (``items``) are broadcast to all shards in blocks of bounded size. Each task keeps a running top-k per
query across its shards, and only those partial results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.llm.batches import (
    RaggedArray,
    iter_batch_slices,
    ragged_arange,
    lookup_indices,
    prepare_workers,
    make_text_udf,
)
from posewright.llm.k2_treap import TopKColumnSearch, K2Treap
from posewright.runtime.shaping import Lookup
from posewright.runtime.storage import (
    materialize,
    materialize_and_measure,
    materialize_columns,
)

# A shard is flushed once it reaches this many postings (term-document pairs) or this many documents.
POSTINGS_PER_SHARD = 1_000_000
DOCUMENTS_PER_SHARD = 32_768
# Target size of each broadcast block of queries.
ITEM_BLOCK_BYTES = 16 << 20
# Queries are batched into one treap traversal until query terms times shard documents reaches this limit.
CELLS_PER_DESCENT = 2 << 20

# Terms consist of ASCII letters, digits and any non-ASCII bytes. A to Z are lowercased; separators map to 0.
_TERM_BYTE_MAP = np.array(
    [bytes([b]).lower()[0] * (b > 127 or bytes([b]).isalnum()) for b in range(256)],
    np.uint8,
)
_SHARD_SCHEMA = "documents long, terms array<string>, holders array<int>, doc_ids binary, treap binary"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) in tenths and length normalization (b) in hundredths."""

    k1_tenths: int = 12
    b_hundredths: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1.")

    def length_norms(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Compute length norms with Python integers, since the product can overflow 64 bits in a very large corpus."""
        scaled_lengths = (
            self.b_hundredths * documents * doc_lengths.astype(object) // terms
        )
        return 100 - self.b_hundredths + scaled_lengths.astype(np.int64)

    def impacts(self, repeats: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000 * repeats // (1000 * repeats + self.k1_tenths * length_norms)
        )


def build_lexical_index(docs: DataFrame, scoring: Bm25 = Bm25()) -> DataFrame:
    """Build an index with one row per shard, which can be written as Parquet and searched later.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    Texts are never truncated. Rows with a null id, a null text or no terms are excluded from both the index and
    the corpus statistics, and an empty input gives an empty index. Every other row is a separate document, even
    if its id is a duplicate. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.selectExpr("bigint(doc_id)", "text").where("doc_id IS NOT NULL")
    doc_lengths = docs.select(
        make_text_udf(docs.sparkSession, _count_terms, "long")("text").alias("length")
    )
    total_docs, total_tokens = doc_lengths.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, num_postings, num_docs = [], 0, 0
        for doc_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            if len((chunk := _Postings.of(doc_batch)).doc_ids):
                chunks.append(chunk._replace(columns=chunk.columns + num_docs))
                num_postings = num_postings + len(chunk.repeats)
                num_docs = num_docs + len(chunk.doc_ids)
            if num_postings >= POSTINGS_PER_SHARD or num_docs >= DOCUMENTS_PER_SHARD:
                yield _Postings.merged(chunks).to_shard(
                    scoring, total_docs, total_tokens
                )
                chunks, num_postings, num_docs = [], 0, 0
        if chunks:
            yield _Postings.merged(chunks).to_shard(scoring, total_docs, total_tokens)

    return materialize_columns(docs.mapInArrow(build_shards, _SHARD_SCHEMA))


def search_lexical_index(index: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` documents per query in ``items`` (``item_id``, ``text``), with ``rank`` and ``score``.

    Each occurrence of a query term adds its impact times floor(1000 ln((2N + 2) / (2 df + 1))). Only positive
    scores are returned. Ranks start at 1, with ties broken by ascending ``doc_id``. A query with no indexed terms
    returns no rows. Rows that share an ``item_id``, including null, form one query. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers(items.sparkSession)
    queries, metrics = materialize_and_measure(
        _weight_query_terms(index, items),
        size=f"coalesce(sum(aggregate(terms, {24 * k}L, (size, one) -> size + 32 + octet_length(one.term))), 0)",
    )
    num_blocks = 1 + metrics["size"] // ITEM_BLOCK_BYTES
    blocks = (
        queries.where(f"pmod(xxhash64(item_id), {num_blocks}) = {block_id}")
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.union, (_search_block(index, block, k) for block in blocks))


class _Postings(NamedTuple):
    """A sparse term frequency matrix: ``repeats`` counts each term (``rows``) in each document (``columns``)."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> _Postings:
        terms = _terms(docs["text"])
        encoded = terms.values.dictionary_encode()
        lengths = terms.value_lengths().to_numpy()
        doc_ids = docs["doc_id"].to_numpy()[lengths > 0]
        lengths = lengths[lengths > 0]
        pairs = (
            np.repeat(np.arange(len(lengths)) << 32, lengths)
            | encoded.indices.to_numpy()
        )
        pairs, term_freqs = np.unique(pairs, return_counts=True)
        return cls(
            doc_ids,
            lengths,
            encoded.dictionary,
            pairs.astype(np.int32),
            (pairs >> 32).astype(np.int32),
            term_freqs,
        )

    @classmethod
    def merged(cls, chunks: list[_Postings]) -> _Postings:
        doc_ids, lengths, terms, rows, columns, term_freqs = zip(*chunks)
        encoded = pa.concat_arrays(terms).dictionary_encode()
        row_maps = RaggedArray.of_lengths(
            encoded.indices.to_numpy(), list(map(len, terms))
        )
        rows = [row_map[chunk_rows] for row_map, chunk_rows in zip(row_maps, rows)]
        doc_ids, lengths, *postings = map(
            np.concatenate, (doc_ids, lengths, rows, columns, term_freqs)
        )
        return cls(doc_ids, lengths, encoded.dictionary, *postings)

    def to_shard(self, scoring: Bm25, documents: int, terms: int) -> pa.RecordBatch:
        """Build a shard, sorting terms by document frequency and documents by length for tighter per-cell bounds."""
        impacts = scoring.impacts(
            self.repeats,
            scoring.length_norms(self.lengths, documents, terms)[self.columns],
        )
        doc_freqs = np.bincount(self.rows).astype(np.int32)
        term_order = np.argsort(-doc_freqs, kind="stable")
        doc_order = np.argsort(self.lengths, kind="stable")
        row_map, column_map = (
            np.argsort(order).astype(np.int32) for order in (term_order, doc_order)
        )
        offsets = [0, len(doc_freqs)]
        return pa.record_batch(
            {
                "documents": [len(self.doc_ids)],
                "terms": pa.ListArray.from_arrays(offsets, self.terms.take(term_order)),
                "holders": pa.ListArray.from_arrays(offsets, doc_freqs[term_order]),
                "doc_ids": [self.doc_ids[doc_order].tobytes()],
                "treap": [
                    K2Treap.of_points(
                        row_map[self.rows], column_map[self.columns], impacts
                    ).to_bytes()
                ],
            }
        )


def _find_term_starts(texts: RaggedArray, in_term: np.ndarray) -> np.ndarray:
    is_start = in_term.copy()
    is_start[1:] &= ~in_term[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_start[text_starts] = in_term[text_starts]
    return is_start


def _count_terms(batch: pa.Array) -> pa.Array:
    texts = RaggedArray.of_bytes(batch)
    term_starts = np.flatnonzero(
        _find_term_starts(texts, _TERM_BYTE_MAP.take(texts.values) > 0)
    )
    return pa.array(np.diff(np.searchsorted(term_starts, texts.offsets)))


def _terms(batch: pa.Array) -> pa.ListArray:
    texts = RaggedArray.of_bytes(batch)
    normalized = _TERM_BYTE_MAP.take(texts.values)
    in_term = normalized > 0
    is_start = _find_term_starts(texts, in_term)
    positions = np.flatnonzero(in_term)
    terms = RaggedArray(
        normalized.take(positions),
        np.append(np.flatnonzero(is_start.take(positions)), len(positions)),
    )
    list_offsets = np.searchsorted(np.flatnonzero(is_start), texts.offsets).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(list_offsets, terms.to_binary().cast(pa.string()))


def _weight_query_terms(index: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``terms`` of each ``item_id``, weighted by query term frequency times IDF; drop zero weights."""
    total_docs = index.selectExpr("coalesce(sum(documents), 0)").first()[0]
    tokenize = make_text_udf(items.sparkSession, _terms, "array<string>")
    query_terms = items.select(
        "item_id", F.explode_outer(tokenize("text")).alias("term")
    )
    query_terms = materialize(
        query_terms.groupBy("item_id", "term").agg(F.expr("count(*) AS repeats"))
    )
    shard_terms = index.selectExpr(
        "inline(arrays_zip(terms, holders)) AS (term, holders)"
    )
    query_counts = Lookup.of(
        query_terms.groupBy("term").agg(F.expr("count(*) AS askers")), ["term"]
    )
    doc_freqs = (
        query_counts.attach(shard_terms)
        .groupBy("term", "askers")
        .agg(F.expr("sum(holders) AS holders"))
    )
    weight_expr = f"repeats * floor(1000 * ln({2 * total_docs + 2}D / (2 * holders + 1))) AS factor"
    weighted = (
        Lookup.of(doc_freqs, ["term"], "askers")
        .attach(query_terms, "item_id")
        .selectExpr("item_id", "term", weight_expr)
    )
    return (
        weighted.where("factor > 0")
        .groupBy("item_id")
        .agg(F.expr("collect_list(struct(term, factor)) AS terms"))
    )


def _search_block(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(broadcast_queries.value):
            return
        top_k = _TopKResults(broadcast_queries.value["terms"].chunk(0), k)
        for terms, doc_ids, treap in (
            shard for batch in batches for shard in zip(*batch.columns)
        ):
            top_k.meet(
                terms.values,
                np.frombuffer(doc_ids.as_py(), np.int64),
                K2Treap.from_bytes(treap.as_py()),
            )
        hit_indices = np.nonzero(top_k.scores)
        item_ids = broadcast_queries.value["item_id"].chunk(0).take(hit_indices[0])
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "doc_id": top_k.doc_ids[hit_indices],
                "score": top_k.scores[hit_indices],
            }
        )

    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    hits = index.select("terms", "doc_ids", "treap").mapInArrow(
        search_partition, schema
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank"
    )
    try:
        return materialize(
            hits.selectExpr("item_id", rank_expr, "doc_id", "score").where(
                F.col("rank") <= k
            )
        )
    finally:
        broadcast_queries.destroy()


class _TopKResults:
    """The running top ``k`` ``scores`` and ``doc_ids`` for each query. Empty slots have a score of 0."""

    def __init__(self, items: pa.ListArray, k: int):
        query_terms = items.flatten()
        self._items = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
        self._terms = query_terms.field("term").dictionary_encode()
        self._factors = query_terms.field("factor").to_numpy()
        self.scores, self.doc_ids = np.zeros((2, len(items), k), np.int64)

    def meet(self, terms: pa.Array, doc_ids: np.ndarray, treap: K2Treap) -> None:
        rows = lookup_indices(terms, self._terms.dictionary)[
            self._terms.indices.to_numpy()
        ]
        matched_terms = np.flatnonzero(rows >= 0)
        query_starts = np.searchsorted(
            self._items[matched_terms], self._items[matched_terms]
        )
        batch_ids = query_starts * len(doc_ids) // CELLS_PER_DESCENT
        for term_batch in filter(
            len, np.split(matched_terms, np.flatnonzero(np.diff(batch_ids)) + 1)
        ):
            queries, query_indices = np.unique(
                self._items[term_batch], return_inverse=True
            )
            search = TopKColumnSearch(
                treap,
                query_indices,
                rows[term_batch],
                self._factors[term_batch],
                self.scores[queries],
            )
            hit_queries, columns, scores = search.run()
            self._admit(queries, hit_queries, doc_ids[columns], scores)

    def _admit(
        self,
        queries: np.ndarray,
        hit_queries: np.ndarray,
        doc_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        k = self.scores.shape[1]
        query_indices = np.append(np.repeat(np.arange(len(queries)), k), hit_queries)
        doc_ids = np.append(self.doc_ids[queries], doc_ids)
        scores = np.append(self.scores[queries], scores)
        top_indices = np.lexsort((doc_ids, -scores, query_indices))[
            ragged_arange(np.bincount(query_indices)) < k
        ].reshape(-1, k)
        self.doc_ids[queries], self.scores[queries] = (
            doc_ids[top_indices],
            scores[top_indices],
        )
