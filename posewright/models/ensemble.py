"""Additive ensembles of small base estimators (*voters*), each a group of trees or a block of pairwise SVMs.

Small ensembles are broadcast, so scoring is a projection that keeps the input's partitioning. Larger ones are stored
as a table in shared storage, and a shuffle cogroups blocks of rows with bundles of their set's estimators. No node
has to hold a whole model or a whole set. Votes sum without rounding error, so both strategies give the same result.
"""

from __future__ import annotations

import io
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.models.matrices import to_list_array, as_matrix, group_indices_by_key
from posewright.models.trees import CompiledForests, Trees
from posewright.runtime import storage
from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_python

# Ensembles up to this size are broadcast. For larger ones, a task gets about this many bytes and rows at a time.
HELD_BYTES = 64 << 20
ROWS_PER_BLOCK = 16_384
ESTIMATOR_SCHEMA = "set_id string, voter binary"

# Element-wise sum of a group's ``part`` arrays. A group has one partial result per bundle or task.
SUM_PARTIALS_SQL = """aggregate(
    slice(collect_list(part), 2, size(collect_list(part))), collect_list(part)[0],
    (total, next) -> zip_with(total, next, (a, b) -> a + b))"""


class BaseEstimator(Protocol):
    """An ensemble member, implemented as a dataclass of NumPy arrays."""

    def votes(self, x: np.ndarray) -> np.ndarray:
        """Return the per-class votes for each row."""

    def votes_after_swaps(self, x: np.ndarray, replacements: np.ndarray) -> np.ndarray:
        """Return the votes for each row and feature, with that feature's value taken from ``replacements``."""


@dataclass(frozen=True)
class Question:
    """Runs ``ask`` per estimator on the ``inputs`` matrices. ``decide`` receives the sum and the width of ``x``."""

    name: str
    returns: str
    ask: Callable[..., np.ndarray]
    decide: Callable[[np.ndarray, int], pa.Array] = lambda sums, width: to_list_array(
        sums
    )
    inputs: tuple[str, ...] = ("x",)
    rows_at_once: int = 1024

    def sums(
        self, voters: Iterable[BaseEstimator], columns: Iterable[pa.Array]
    ) -> np.ndarray:
        matrices = list(map(as_matrix, columns))
        return sum((self.ask(voter, *matrices) for voter in voters), 0.0).reshape(
            len(matrices[0]), -1
        )


VOTES_QUERY = Question("votes", "array<double>", lambda voter, x: voter.votes(x))
# Predict the label with the most votes; ties go to the first label.
PREDICTED_LABEL_QUERY = Question(
    "label_id",
    "int",
    VOTES_QUERY.ask,
    lambda sums, width: pa.array(sums.argmax(axis=1), pa.int32()),
)


class Ensemble(Protocol):
    def answer(self, rows: DataFrame, query: Question) -> DataFrame:
        """Evaluate ``query`` with the estimators for each row's ``set_id``, replacing its inputs with the result."""

    def total(self, part: Callable[[BaseEstimator], np.ndarray]) -> np.ndarray:
        """Sum the small array returned by ``part`` over all estimators."""

    def save(self, path: str) -> None:
        """Write the estimators to a new directory that ``load_ensemble`` can read."""

    def release(self) -> None:
        """Free the ensemble's memory on all nodes. Results not yet materialized can no longer be computed."""


@dataclass(frozen=True)
class BroadcastEnsemble:
    """An ensemble held in a broadcast variable. ``voters`` maps each set id to its list of estimators."""

    spark: SparkSession
    voters: Broadcast

    def answer(self, rows: DataFrame, query: Question) -> DataFrame:
        voters = self.voters

        @F.arrow_udf(query.returns)
        def score_batch(set_ids: pa.Array, *columns: pa.Array) -> pa.Array:
            def score_set(set_id: str, indices: np.ndarray) -> pa.Array:
                set_columns = [column.take(indices) for column in columns]
                return query.decide(
                    query.sums(voters.value[set_id], set_columns),
                    len(set_columns[0][0]),
                )

            return _evaluate_by_set(set_ids, query, score_set)

        ship_python(rows.sparkSession)
        return rows.withColumn(query.name, score_batch("set_id", *query.inputs)).drop(
            *query.inputs
        )

    def total(self, part: Callable[[BaseEstimator], np.ndarray]) -> np.ndarray:
        return sum(
            part(voter) for voters in self.voters.value.values() for voter in voters
        )

    def save(self, path: str) -> None:
        _write_estimators(self.spark, self.voters, path)

    def release(self) -> None:
        self.voters.destroy()


class BroadcastForests(BroadcastEnsemble):
    """Broadcast forests that predict labels in the JVM, where tree traversal is much cheaper than in NumPy."""

    def answer(self, rows: DataFrame, query: Question) -> DataFrame:
        if query is not PREDICTED_LABEL_QUERY:
            return super().answer(rows, query)
        # Using a generator stops predicate pushdown from duplicating the expression into downstream filters.
        return rows.withColumn(
            query.name, F.explode(F.array(self._compiled.winner()))
        ).drop(*query.inputs)

    def release(self) -> None:
        super().release()
        if "_compiled" in vars(self):
            self._compiled.release()

    @cached_property
    def _compiled(self) -> CompiledForests:
        return CompiledForests(self.spark, self.voters.value)


@dataclass(frozen=True)
class StoredEnsemble:
    """A table-backed ensemble. ``table`` follows ``ESTIMATOR_SCHEMA`` and holds serialized ``kind`` instances."""

    table: DataFrame
    kind: type[BaseEstimator]

    def answer(self, rows: DataFrame, query: Question) -> DataFrame:
        kind, spark = self.kind, rows.sparkSession

        def score_bundle(block: pa.Table, bundle: pa.Table) -> pa.Table:
            if not len(block) or not len(bundle):
                return pa.schema(
                    {"_row": pa.int64(), "part": pa.list_(pa.float64())}
                ).empty_table()
            voters = [
                deserialize_estimator(kind, voter.as_py()) for voter in bundle["voter"]
            ]
            batches = (
                block.select(query.inputs)
                .combine_chunks()
                .to_batches(query.rows_at_once)
            )
            partial_sums = pa.chunked_array(
                [to_list_array(query.sums(voters, batch.columns)) for batch in batches]
            )
            return pa.table({"_row": block["_row"], "part": partial_sums})

        @F.arrow_udf(query.returns)
        def finalize(set_ids: pa.Array, sums: pa.Array, widths: pa.Array) -> pa.Array:
            def finalize_set(set_id: str, indices: np.ndarray) -> pa.Array:
                return query.decide(
                    as_matrix(sums.take(indices)), widths[indices[0]].as_py()
                )

            return _evaluate_by_set(set_ids, query, finalize_set)

        ship_python(spark)
        rows = rows.selectExpr(
            "*", "monotonically_increasing_id() AS _row", "size(x) AS _width"
        )
        rows = storage.materialize_columns(rows)
        blocks, bundles = self._meetings(rows, query)
        sums = blocks.cogroup(bundles).applyInArrow(
            score_bundle, "_row long, part array<double>"
        )
        sums = sums.groupBy("_row").agg(F.expr(f"{SUM_PARTIALS_SQL} AS _sums"))
        scored_df = rows.drop(*query.inputs).join(sums.hint("merge"), "_row")
        return scored_df.withColumn(
            query.name, finalize("set_id", "_sums", "_width")
        ).drop("_row", "_sums", "_width")

    def total(self, part: Callable[[BaseEstimator], np.ndarray]) -> np.ndarray:
        kind = self.kind
        ship_python(self.table.sparkSession)
        part_udf = F.udf(
            lambda voter: part(deserialize_estimator(kind, voter)).tolist(),
            "array<double>",
            useArrow=True,
        )
        return np.array(
            self.table.select(part_udf("voter").alias("part"))
            .selectExpr(SUM_PARTIALS_SQL)
            .first()[0]
        )

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def release(self) -> None:
        """Do nothing, as a stored table holds no memory."""

    def _meetings(self, rows: DataFrame, query: Question) -> list:
        """Group rows and estimators so a cogroup pairs each row block with each estimator bundle of its set once."""
        blocks = rows.groupBy("set_id").agg(F.expr("count(*) AS _rows"))
        bundles = self.table.groupBy("set_id").agg(
            F.expr("sum(length(voter)) AS _bytes")
        )
        sizes = blocks.join(bundles.hint("merge"), "set_id").selectExpr(
            "*",
            f"ceil(_rows / {ROWS_PER_BLOCK}) AS _blocks",
            f"ceil(_bytes / {HELD_BYTES}) AS _bundles",
        )
        num_tasks_expr = f"coalesce(ceil(sum(_rows * _bundles / {ROWS_PER_BLOCK} + _bytes * _blocks / {HELD_BYTES})), 0)"
        sizes = Lookup.of(sizes, ["set_id"], "_rows", tasks=num_tasks_expr)
        blocks = sizes.attach(rows, "_row").selectExpr(
            *("set_id", "_row", *query.inputs),
            *(
                "pmod(xxhash64(_row), _blocks) AS block",
                "explode(sequence(0, _bundles - 1)) AS bundle",
            ),
        )
        bundles = sizes.attach(self.table, "voter").selectExpr(
            *("set_id", "voter"),
            *(
                "explode(sequence(0, _blocks - 1)) AS block",
                "pmod(xxhash64(voter), _bundles) AS bundle",
            ),
        )
        num_tasks = max(
            sizes.totals["tasks"], rows.sparkSession.sparkContext.defaultParallelism
        )
        cogroup_keys = "set_id", "block", "bundle"
        return [
            df.repartition(num_tasks, *cogroup_keys).groupBy(*cogroup_keys)
            for df in (blocks, bundles)
        ]


class EnsembleBuilder:
    """Thread-safe collector of fitted estimators. Flushes to storage whenever its buffer exceeds ``HELD_BYTES``."""

    def __init__(self, spark: SparkSession, kind: type[BaseEstimator]):
        self._spark = spark
        self._kind = kind
        self._folder = storage.scratch_path(spark, "voters")
        self._lock = threading.Lock()
        self._held = defaultdict(list)
        self._held_bytes = 0
        self._writes = 0

    def add(self, set_id: str, voter: BaseEstimator) -> None:
        with self._lock:
            self._held[set_id].append(voter)
            self._held_bytes += sum(
                array.nbytes for array in _estimator_to_arrays(voter)
            )
            if self._held_bytes > HELD_BYTES:
                self._write_out()

    def add_table(self, voters: DataFrame) -> None:
        """Add estimators fitted on the executors, writing them without collecting to the driver."""
        with self._lock:
            write_index, self._writes = self._writes, self._writes + 1
        voters.write.parquet(f"{self._folder}/{write_index}")

    def finish(self) -> Ensemble:
        if not self._writes:
            return self._broadcast()
        if self._held:
            self._write_out()
        return StoredEnsemble(
            _read_estimators(self._spark, f"{storage.literal_path(self._folder)}/*"),
            self._kind,
        )

    def _broadcast(self) -> BroadcastEnsemble:
        ensemble_cls = BroadcastForests if self._kind is Trees else BroadcastEnsemble
        return ensemble_cls(
            self._spark, self._spark.sparkContext.broadcast(dict(self._held))
        )

    def _write_out(self) -> None:
        buffered = self._broadcast()
        buffered.save(f"{self._folder}/{self._writes}")
        buffered.release()
        self._held, self._held_bytes, self._writes = (
            defaultdict(list),
            0,
            self._writes + 1,
        )


def load_ensemble(
    spark: SparkSession, path: str, kind: type[BaseEstimator]
) -> Ensemble:
    """Load the ensemble at ``path``, checking its size before collecting any estimators to the driver."""
    table = _read_estimators(spark, storage.literal_path(path))
    if table.selectExpr("coalesce(sum(length(voter)), 0)").first()[0] > HELD_BYTES:
        return StoredEnsemble(table, kind)
    builder = EnsembleBuilder(spark, kind)
    for set_id, voter in table.collect():
        builder.add(set_id, deserialize_estimator(kind, voter))
    return builder.finish()


def pack(voter: BaseEstimator) -> bytes:
    """Serialize an estimator's arrays in sequence. Deserializing them executes no arbitrary code."""
    buffer = io.BytesIO()
    for array in _estimator_to_arrays(voter):
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_estimator(
    kind: type[BaseEstimator], serialized: bytes
) -> BaseEstimator:
    buffer = io.BytesIO(serialized)
    return kind(*(np.load(buffer) for _ in fields(kind)))


def _estimator_to_arrays(voter: BaseEstimator) -> list[np.ndarray]:
    return [np.asarray(getattr(voter, field.name)) for field in fields(voter)]


def _read_estimators(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.schema(ESTIMATOR_SCHEMA).parquet(pattern)


def _write_estimators(spark: SparkSession, voters: Broadcast, path: str) -> None:
    """Write the broadcast estimators from a single task, so they are not embedded in the query plan."""

    def generate_batches(_: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for set_id, set_voters in voters.value.items():
            yield pa.record_batch(
                {
                    "set_id": [set_id] * len(set_voters),
                    "voter": list(map(pack, set_voters)),
                }
            )

    ship_python(spark)
    spark.range(0, 1, 1, 1).mapInArrow(
        generate_batches, ESTIMATOR_SCHEMA
    ).write.parquet(path)


def _evaluate_by_set(
    set_ids: pa.Array,
    query: Question,
    evaluate_fn: Callable[[str, np.ndarray], pa.Array],
) -> pa.Array:
    groups = list(group_indices_by_key(set_ids, query.rows_at_once))
    results = pa.concat_arrays(
        [evaluate_fn(set_id, indices) for set_id, indices in groups]
    )
    return results.take(np.argsort(np.concatenate([indices for _, indices in groups])))
