"""Mixes sources to target weights using a sample balanced on each source's word and document counts.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
always included, and the fractional part is sampled with the cube method. The flight phase runs on blocks of bounded
size, however large the source. Undecided units are merged into fewer blocks until one block per source remains for
the landing phase.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import over
from posewright.llm import cube
from posewright.runtime.shaping import Lookup, replicate_rows
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Weights are configured per source, so the source list should be config-sized. Exceeding this limit raises an error.
MAX_SOURCES = 500_000
UNITS_PER_BLOCK = 8192
BLOCKS_POOLED = 32

Source = str | None
# Weights by source, or a function that computes them from all sources (sorted by code point, nulls last).
SourceWeights = (
    Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
)

_UNIT_SCHEMA = "stratum int, block long, doc_id long, row_hash long, size long, rows long, certain long, chance double"


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    total_share: float = 1.0,
    max_copies: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    A budget of ``total_share`` times the total word count is allocated to sources by weight; a source without a
    weight gets nothing. Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed. Documents are never split. A null source is treated as its own source, null text has zero words,
    and long text is counted in full. Copies are spread as evenly as possible across duplicate rows (same id, source
    and text). Other columns are ignored, regardless of name. The result depends only on the rows and ``seed``, and
    empty input produces an empty plan.
    """
    source_lookup, units = _sample_copy_counts(
        docs, weights, total_share, max_copies, seed
    )
    plan_df = replace(source_lookup, keys=["stratum"]).attach(
        replicate_rows(units, "rows", "row")
    )
    copies_expr = "int(copies div rows + int(row <= copies % rows)) AS copies"
    return plan_df.selectExpr(
        "doc_id", "source", "size", "source_size", "target", copies_expr
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    total_share: float = 1.0,
    max_copies: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count from ``plan_mix``."""
    _, units = _sample_copy_counts(docs, weights, total_share, max_copies, seed)
    join_keys = ["doc_id", "row_hash"]
    has_remainder = "copies % rows > 0"
    sampled_df = units.where("copies > 0").drop("stratum", "size")
    copy_lookup = Lookup.of(
        sampled_df, join_keys, "rows", uneven=f"count_if({has_remainder})"
    )
    joined_df = copy_lookup.attach(
        docs.select(*_row_key_columns(), F.struct("*").alias("row")),
        "spark_partition_id()",
    )
    mixed_df = joined_df.where(f"NOT {has_remainder}").selectExpr(
        "row", "explode(array_repeat(0, int(copies div rows)))"
    )
    if copy_lookup.totals["uneven"]:
        # Shuffle only duplicates whose copies do not divide evenly, and pre-aggregate identical rows.
        counts_df = (
            joined_df.where(has_remainder)
            .groupBy(*join_keys, "rows", "copies", "row")
            .agg(F.expr("count(*) AS alike"))
        )
        extra_copies = f"least(alike, greatest(0, copies % rows + alike - sum(alike) {over(join_keys, 'to_json(row)')}))"
        allocated_df = counts_df.selectExpr(
            "row", f"alike * (copies div rows) + {extra_copies} AS copies"
        ).where("copies > 0")
        mixed_df = mixed_df.union(
            replicate_rows(allocated_df, "copies", "number").select("row", "number")
        )
    return mixed_df.select("row.*")


def allocate_by_weight(
    total: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` to the sources in ``limits`` by weight, redistributing any excess over a source's limit."""
    if any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    targets = dict.fromkeys(limits, 0.0)
    sorted_sources = sorted(
        filter(weights.get, limits), key=lambda source: limits[source] / weights[source]
    )
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(sorted_sources))
    )
    for source, remaining_weight in zip(sorted_sources, reversed(remaining_weights)):
        targets[source] = float(
            min(limits[source], total * weights[source] / remaining_weight)
        )
        total -= targets[source]
    return targets


def _row_key_columns() -> list[Column]:
    row_hash = F.xxhash64("doc_id", F.isnull("source"), "source", "text")
    return [F.col("doc_id").cast("long"), row_hash.alias("row_hash")]


def _sample_copy_counts(
    docs: DataFrame,
    weights: SourceWeights,
    total_share: float,
    max_copies: int,
    seed: int,
) -> tuple[Lookup, DataFrame]:
    """Return per-source statistics and, for each distinct row, the total ``copies`` across its ``rows`` occurrences."""
    ship_python(docs.sparkSession)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes_df = docs.select(*_row_key_columns(), "source", word_count.alias("size"))
    units = materialize(
        sizes_df.groupBy(sizes_df.columns).agg(F.count("*").alias("rows"))
    )
    source_stats = _compute_source_targets(units, weights, total_share, max_copies)
    source_lookup = Lookup(
        units.sparkSession.createDataFrame(source_stats),
        ["source"],
        source_stats.nbytes,
        "units",
    )
    undecided_df = source_lookup.attach(units).selectExpr(
        *(
            "stratum",
            "pmod(row_hash, blocks) AS block",
            "doc_id",
            "row_hash",
            "size",
            "rows",
        ),
        *(
            "floor(rate * rows) AS certain",
            "rate * rows - floor(rate * rows) AS chance",
        ),
    )

    decided_dfs = []
    num_blocks = max(source_stats["blocks"].to_pylist(), default=1)
    while num_blocks > 1:
        flight_sampler = _make_block_sampler(seed, len(decided_dfs), lands=False)
        flight_df = materialize(
            undecided_df.groupBy("stratum", "block").applyInArrow(
                flight_sampler, _UNIT_SCHEMA
            )
        )
        decided_dfs.append(flight_df.where("chance IN (0, 1)"))
        undecided_df = flight_df.where("chance NOT IN (0, 1)").withColumn(
            "block", F.expr(f"block div {BLOCKS_POOLED}")
        )
        num_blocks = -(-num_blocks // BLOCKS_POOLED)
    landing_sampler = _make_block_sampler(seed, len(decided_dfs), lands=True)
    decided_dfs.append(
        undecided_df.groupBy("stratum").applyInArrow(landing_sampler, _UNIT_SCHEMA)
    )

    sampled_df = reduce(DataFrame.union, decided_dfs)
    return source_lookup, sampled_df.selectExpr(
        "* EXCEPT (block, certain, chance)", "certain + int(chance) AS copies"
    )


def _compute_source_targets(
    units: DataFrame, weights: SourceWeights, total_share: float, max_copies: int
) -> pa.Table:
    totals = (
        units.groupBy("source")
        .agg(F.expr("sum(size * rows)"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix may have at most {MAX_SOURCES} sources.")
    totals.sort(key=lambda row: (row.source is None, row.source))
    sizes = {source: size for source, size, _ in totals}
    weights = weights(list(sizes)) if callable(weights) else weights
    limits = {source: max_copies * size for source, size in sizes.items()}
    targets = allocate_by_weight(total_share * sum(sizes.values()), weights, limits)
    return pa.table(
        {
            "source": pa.array(list(sizes), pa.string()),
            "stratum": pa.array(range(len(sizes)), pa.int32()),
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
            "rate": pa.array(
                [targets[source] / max(size, 1) for source, size in sizes.items()],
                pa.float64(),
            ),
            "units": pa.array([count for _, _, count in totals], pa.int64()),
            "blocks": pa.array(
                [-(-count // UNITS_PER_BLOCK) for _, _, count in totals], pa.int64()
            ),
        }
    )


def _make_block_sampler(
    seed: int, level: int, lands: bool
) -> Callable[[pa.Table], pa.Table]:
    max_undecided = max(2, UNITS_PER_BLOCK // BLOCKS_POOLED)

    def sample_block(units: pa.Table) -> pa.Table:
        units = units.sort_by(
            [("size", "descending"), ("row_hash", "ascending"), ("doc_id", "ascending")]
        )
        rng = np.random.default_rng(
            [seed, level, units["stratum"][0].as_py(), units["block"][0].as_py()]
        )
        inclusion_probs = units["chance"].to_numpy().copy()
        balancing_vars = np.column_stack(
            [units["size"].to_numpy(), np.ones(len(units))]
        )
        cube.run_flight_phase(inclusion_probs, balancing_vars, rng, max_undecided)
        if lands:
            cube.run_landing_phase(inclusion_probs, balancing_vars, rng)
        return units.drop_columns("chance").append_column("chance", [inclusion_probs])

    return sample_block
