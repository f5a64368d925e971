"""Performance helpers for partitioning, join strategy and avoiding recomputation. None of them changes results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from posewright.functions.sql import over, quote
from posewright.runtime.storage import materialize, materialize_and_measure

# A lookup table up to this measured size is broadcast.
BROADCAST_BYTES = 32 << 20
# Above that size, the most skewed keys are salted into buckets of about ROWS_PER_SALT rows each.
MAX_SALTED_KEYS = 20_000
ROWS_PER_SALT = 200_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    A scan with enough partitions is returned unchanged, so large inputs never incur an extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def compute_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator; the optimizer would inline a plain projection into each filter on it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def replicate_rows(df: DataFrame, count: str, index_col: str) -> DataFrame:
    """Replicate each row by its ``count`` column, adding a 1-based ``index_col``. Large counts span multiple tasks."""
    chunks = df.selectExpr(
        "*", f"explode(sequence(1, {count}, {ROWS_PER_SALT})) AS _first"
    ).hint("rebalance")
    index_expr = f"explode(sequence(_first, least({count}, _first + {ROWS_PER_SALT - 1}))) AS {index_col}"
    return chunks.selectExpr("* EXCEPT (_first)", index_expr)


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], count: int | None = None
) -> DataFrame:
    """Range-partition on ``order_by``, add the partition ID as ``_range``, and materialise the result."""
    partitioned_df = df.repartitionByRange(
        *([count] if count else []), *map(quote, order_by)
    )
    return materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number over ``order_by``. Each range partition is sorted in its own task."""
    partitioned_df = partition_by_range(df, order_by)
    row_counts = partitioned_df.groupBy("_range").agg(F.expr("count(*) AS _rows"))
    offsets = Lookup.of(
        row_counts.selectExpr(
            "_range", f"sum(_rows) {over([], '_range')} - _rows AS _before"
        ),
        ["_range"],
    )
    row_number_expr = f"_before + row_number() {over(['_range'], ', '.join(map(quote, order_by)))} AS {output_col}"
    return offsets.attach(partitioned_df).selectExpr(
        "* EXCEPT (_range, _before)", row_number_expr
    )


@dataclass(frozen=True)
class Lookup:
    """A materialised table with one row per key, for joining to data whose join keys may be skewed.

    ``size_bytes`` is the table's measured size. ``weight`` names the column holding each key's row count on the
    other side of the join; without it, keys are assumed not to be skewed.
    """

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    weight: str | None = None
    totals: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        **totals: str,
    ) -> Lookup:
        """Materialise ``table``, computing its size and any ``totals`` aggregates in the same pass."""
        row_size_expr = " + ".join(
            _estimated_size_expr(quote(column.name), column.dataType)
            for column in table.schema
        )
        table, metrics = materialize_and_measure(
            table, size_bytes=f"coalesce(sum({row_size_expr}), 0)", **totals
        )
        return cls(table, keys, metrics["size_bytes"], weight, metrics)

    def narrowed(self, table: DataFrame) -> Lookup:
        """Return a copy of this lookup backed by ``table``, a subset of the current table."""
        return replace(self, table=table)

    def attach(
        self, rows: DataFrame, salt_expr: str = "*", how: str = "inner"
    ) -> DataFrame:
        """Join the table to ``rows``: broadcast it if small, otherwise sort-merge join with skewed keys salted.

        ``salt_expr`` is hashed to derive the salt, so it must vary among rows with the same key.
        """
        if not self.keys:
            keyed_lookup = replace(
                self, table=compute_once(self.table, "_all", "0"), keys=["_all"]
            )
            return keyed_lookup.attach(
                compute_once(rows, "_all", "0"), salt_expr, how
            ).drop("_all")
        if self.size_bytes <= BROADCAST_BYTES:
            return _null_safe_join(rows, self.table.hint("broadcast"), self.keys, how)
        if self.weight is None:
            return _null_safe_join(rows, self.table.hint("merge"), self.keys, how)

        skewed_keys = self.table.where(f"{self.weight} > {ROWS_PER_SALT}").orderBy(
            F.desc(self.weight), *self.keys
        )
        salt_counts = skewed_keys.limit(MAX_SALTED_KEYS).selectExpr(
            *self.keys, f"ceil({self.weight} / {ROWS_PER_SALT}) AS _salts"
        )
        rows, table = (
            _null_safe_join(side, salt_counts.hint("broadcast"), self.keys, "left")
            for side in (rows, self.table)
        )
        rows = rows.selectExpr(
            "* EXCEPT (_salts)",
            f"pmod(xxhash64({salt_expr}), coalesce(_salts, 1)) AS _salt",
        )
        table = table.selectExpr(
            "* EXCEPT (_salts)",
            "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt",
        )
        return _null_safe_join(
            rows, table.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")


def _estimated_size_expr(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(16L + octet_length({value}), 8)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_expr(
                        f"{value}.{quote(subfield.name)}", subfield.dataType
                    )
                    for subfield in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"coalesce(24L + 8L * array_size({value}), 8)"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {_estimated_size_expr('item', kind.elementType)}), 8)"
    return "8L"


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` using null-safe equality, so null keys match each other."""
    key_aliases = {key: f"_key{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
