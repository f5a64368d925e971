"""Distributed vector search over size-bounded shards and query blocks, with a top-k merge of the results.

Each shard is indexed once and stored as one row. Queries are measured and broadcast in bounded blocks, so searching
the shards shuffles no vectors. A task searches its shards sequentially and keeps a running top-k per query; only
those hits are merged. Task memory does not depend on the size of either table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from posewright.llm.batches import ragged_arange, prepare_workers
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize, materialize_and_measure

QUERIES_PER_BLOCK = 65_536
QUERY_BLOCK_BYTES = 32 << 20

# One shard's index as flat arrays, keyed by name.
Arrays = dict[str, np.ndarray]
# Parallel arrays of query row indices, candidate ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
# (shard arrays, query ids, query matrix, top hits from earlier shards) -> hits in this shard.
ShardSearch = Callable[[Arrays, np.ndarray, np.ndarray, Hits], Hits]


@dataclass(frozen=True)
class ShardedIndex:
    """A vector index with one row of flat arrays per ``shard``. The table can be saved as Parquet and reloaded."""

    table: DataFrame
    shards: int

    @classmethod
    def of_table(cls, table: DataFrame) -> ShardedIndex:
        return cls(
            table, table.agg(F.coalesce(F.max("shard"), F.lit(0)) + 1).first()[0]
        )

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        rows_per_shard: int,
        partitioner: Callable[[DataFrame, int], Column],
        index_fn: Callable[[np.ndarray, np.ndarray], Arrays],
        fields_ddl: str,
    ) -> ShardedIndex:
        """Shard the valid ``vectors`` and call ``index_fn`` with each shard's sorted ids and embedding matrix."""
        ship_python(vectors.sparkSession)
        num_shards = max(1, -(-vectors.count() // rows_per_shard))
        sharded_df = _clean_vectors(vectors).withColumn(
            "shard", partitioner(vectors, num_shards)
        )
        schema = StructType.fromDDL(f"shard int, {fields_ddl}")

        def index_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            arrays = index_fn(
                rows["vec_id"].to_numpy(), _to_padded_matrix(rows["embedding"])
            )
            columns = {
                name: pa.ListArray.from_arrays([0, array.size], array.ravel())
                for name, array in arrays.items()
            }
            return pa.table({"shard": rows["shard"][:1], **columns}).cast(
                to_arrow_schema(schema)
            )

        table = (
            _repartition_by_group(sharded_df, "shard", num_shards)
            .groupBy("shard")
            .applyInArrow(index_shard, schema)
        )
        return cls(materialize(table), num_shards)

    def search(
        self, queries: DataFrame, k: int, search_fn: ShardSearch, score_type: str
    ) -> DataFrame:
        """Run ``search_fn`` on every shard for each block of valid ``queries`` and return the top ``k`` per query."""
        if k < 1:
            raise ValueError("k must be at least 1.")
        prepare_workers(queries.sparkSession)
        size_expr = "8 * count(*) * coalesce(max(size(embedding)), 0)"
        queries, stats = materialize_and_measure(
            _clean_vectors(queries), rows="count(*)", size=size_expr
        )
        num_blocks = 1 + max(
            stats["rows"] // QUERIES_PER_BLOCK, stats["size"] // QUERY_BLOCK_BYTES
        )
        query_blocks = (
            queries.where(by_id_hash(queries, num_blocks) == block_id)
            for block_id in range(num_blocks)
        )
        return reduce(
            DataFrame.union,
            (
                self._search_block(block, k, search_fn, score_type)
                for block in query_blocks
            ),
        )

    def _search_block(
        self, queries: DataFrame, k: int, search_fn: ShardSearch, score_type: str
    ) -> DataFrame:
        block = queries.toArrow()
        broadcast_queries = queries.sparkSession.sparkContext.broadcast(
            (block["vec_id"].to_numpy(), _to_padded_matrix(block["embedding"]))
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (query_ids, matrix), top_k = broadcast_queries.value, (
                np.zeros(0, int),
                np.zeros(0, np.int64),
                np.zeros(0, score_type),
            )
            for batch in batches if len(query_ids) else ():
                for shard in zip(*batch.columns):
                    arrays = {
                        name: values.values.to_numpy()
                        for name, values in zip(batch.column_names, shard)
                    }
                    rows, vec_ids, scores = map(
                        np.concatenate,
                        zip(top_k, search_fn(arrays, query_ids, matrix, top_k)),
                    )
                    top_indices = np.lexsort((vec_ids, -scores, rows))[
                        ragged_arange(np.bincount(rows)) < k
                    ]
                    top_k = rows[top_indices], vec_ids[top_indices], scores[top_indices]
            yield pa.record_batch(
                {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
            )

        hits = self.table.drop("shard").mapInArrow(
            search_shards, f"query_id long, vec_id long, score {score_type}"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        try:
            return materialize(
                hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
                    F.col("rank") <= k
                )
            )
        finally:
            broadcast_queries.destroy()


def by_id_hash(vectors: DataFrame, parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def by_id_range(vectors: DataFrame, parts: int) -> Column:
    """Range-partition ids by quantile, keeping adjacent ids together in partitions of roughly equal size."""
    quantiles = (
        f"array({', '.join(f'{part / parts}D' for part in range(1, parts + 1))})"
    )
    upper_bounds = vectors.selectExpr(
        f"percentile_approx(bigint(vec_id), {quantiles}, {20 * parts})"
    ).first()[0] or [0]
    splits = np.array(upper_bounds[:-1], np.int64)
    return F.arrow_udf(
        lambda ids: pa.array(np.searchsorted(splits, ids.to_numpy()), pa.int32()), "int"
    )("vec_id")


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad ``matrix`` to ``width`` columns, preserving dot products with vectors of that width."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to rows with an id and a finite embedding, then deduplicate by id, keeping the minimum embedding."""
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)),
    )
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.isnotnull("vec_id") & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _repartition_by_group(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Repartition by group count. Groups are compute-heavy but small, so Spark would coalesce many into one task."""
    partition_cap = 16 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(4 * num_groups, max(partition_cap, num_groups // 16)), group_col
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as the rows of a float64 matrix, zero-padding shorter ones."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.repeat(np.arange(len(vectors)), lengths), ragged_arange(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
