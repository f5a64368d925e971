"""Exact-size stratified splits and folds that do not depend on row order or partitioning.

The rows of each class are ordered by a seeded hash of their ID and divided into contiguous *segments*:
the training folds, then validation, then test. Segment sizes depend only on the class counts.
Large classes are never fully sorted. Instead, only the segment boundary keys are computed, and each
row is assigned to a segment within its partition by comparing its key with those boundaries.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import over, quote, text, string_literals, uniform
from posewright.operators.samples import filter_labelled
from posewright.runtime.shaping import Lookup
from posewright.runtime.storage import materialize

# Default design: 1/5 for test, 1/8 of the remainder for validation (70/10/20), and five folds.
SEED = 42
HOLDOUTS = {"test": Fraction(1, 5), "valid": Fraction(1, 8)}
FOLDS = 5

# Use a full sort per class when no class exceeds this row count.
MAX_SORTED_ROWS = 16_384
# Small enough for a task to replicate its rows across all folds without an extra shuffle.
REPARTITION_ROWS_PER_TASK = 12_000
# Target rows per partition when range partitioning by group.
ROWS_PER_RANGE = 25_000


@dataclass(frozen=True)
class SplitDesign:
    """Split configuration. Each entry in ``holdouts`` in turn takes its fraction of the remaining rows, rounded up.

    The rest form the split named by ``kept``. If ``folds`` is set, that split is divided into that many folds.
    """

    holdouts: Mapping[str, Fraction | float] = field(default_factory=HOLDOUTS.copy)
    kept: str = "train"
    folds: int | None = None
    seed: int = SEED

    def __post_init__(self):
        if not all(0 < fraction < 1 for fraction in self.holdouts.values()):
            raise ValueError("Held-out shares must lie between 0 and 1.")
        if self.folds is not None and self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds.")
        if not self.holdouts and not self.folds:
            raise ValueError("A design needs a held-out share or folds.")

    @property
    def segments(self) -> list[str]:
        """The split name of each segment, in hash order."""
        return [self.kept] * (self.folds or 1) + list(self.holdouts)[::-1]


class SplitPlan:
    """Per-class row quotas for each split and fold. Each group of the ``by`` columns is split independently.

    ``id_column`` must be unique. Unlabelled rows are excluded.
    """

    def __init__(
        self,
        table: DataFrame,
        id_column: str,
        design: SplitDesign,
        by: Sequence[str] = (),
    ):
        self._rows = filter_labelled(table)
        self._id = quote(id_column)
        self._design = design
        self._by = list(by)
        self._class = [*by, "label"]
        self._quotas = Lookup.of(
            _quotas(self._rows, design, by),
            self._class,
            "_rows",
            row_count="coalesce(sum(_rows), 0)",
            largest="coalesce(max(_rows), 0)",
            problem="coalesce(min(problem), '')",
            short_classes=f"count_if(problem IS NULL AND kept < {design.folds or 0})",
        )
        self._totals = self._quotas.totals

    def check(self) -> SplitPlan:
        """Raise ``ValueError`` if there are no labelled rows or any group cannot be split."""
        if not self._totals["row_count"]:
            raise ValueError("Cannot split: there are no labelled rows.")
        if self._totals["problem"]:
            raise ValueError(f"Cannot split: {self._totals['problem']}.")
        return self

    def groups(self) -> DataFrame:
        """Return each group's ``class_count`` and the ``problem``, if any, that prevents splitting it."""
        by_group = self._quotas.table.groupBy(*self._by)
        return by_group.agg(
            F.expr("count(*) AS class_count"), F.expr("min(problem) AS problem")
        )

    def assign(self, min_classes: int = 1) -> DataFrame:
        """Add ``split`` and, if the design has folds, ``fold``. Groups that cannot be split are dropped."""
        design = self._design
        if num_small := self._totals["short_classes"]:
            warnings.warn(
                f"{num_small} class(es) have fewer training rows than the {design.folds} folds",
                stacklevel=2,
            )
        sort_key = (
            f"struct(xxhash64({design.seed}L, {self._id}) AS draw, {self._id} AS id)"
        )
        eligible = self._quotas.table.where(
            f"problem IS NULL AND class_count >= {min_classes}"
        )
        quotas = self._quotas.narrowed(
            eligible.selectExpr(*map(quote, self._class), "_rows", "starts AS _starts")
        )
        assign_segments = (
            self._by_rank
            if self._totals["largest"] <= MAX_SORTED_ROWS
            else self._by_cuts
        )
        segmented = assign_segments(
            self._rows.selectExpr("*", f"{sort_key} AS _key"), quotas
        )
        split_sql = f"array({string_literals(design.segments)})[_segment] AS split"
        fold_columns = (
            [f"if(_segment < {design.folds}, _segment, NULL) AS fold"]
            if design.folds
            else []
        )
        return segmented.selectExpr(
            "* EXCEPT (_key, _rows, _starts, _segment)", split_sql, *fold_columns
        )

    def assign_evenly(self, min_classes: int = 1) -> DataFrame:
        """Run ``assign`` and rebalance the result with ``repartition_evenly``."""
        return repartition_evenly(
            self.assign(min_classes), self._id, self._totals["row_count"]
        )

    def in_group_order(self, assigned: DataFrame) -> DataFrame:
        """Range partition by group so partial aggregation reduces shuffle size. Large groups still span partitions."""
        if self._totals["row_count"] <= ROWS_PER_RANGE:
            return assigned
        num_partitions = max(
            self._totals["row_count"] // ROWS_PER_RANGE,
            assigned.sparkSession.sparkContext.defaultParallelism,
        )
        return materialize(
            assigned.repartitionByRange(num_partitions, *map(quote, self._by), self._id)
        )

    def _by_rank(self, rows: DataFrame, quotas: Lookup) -> DataFrame:
        ranked = rows.selectExpr(
            "*", f"row_number() {over(self._class, '_key')} - 1 AS _rank"
        )
        ranked = quotas.attach(ranked, "_key")
        return ranked.selectExpr(
            "* EXCEPT (_rank)",
            "size(filter(_starts, start -> start <= _rank)) AS _segment",
        )

    def _by_cuts(self, rows: DataFrame, quotas: Lookup) -> DataFrame:
        """Assign segments by counting rows per hash bucket and sorting only the buckets where a segment starts.

        A class of n rows has about sqrt(n) buckets of sqrt(n) rows, so both windows stay small.
        """
        bits = max(1, self._totals["largest"].bit_length() // 2)
        bucket_key = [*self._class, "_bucket"]
        keys = rows.selectExpr(
            *map(quote, self._class),
            "_key",
            f"shiftright(_key.draw, {64 - bits}) AS _bucket",
        )
        bucket_counts = keys.groupBy(*bucket_key).agg(F.expr("count(*) AS _size"))
        bucket_counts = bucket_counts.selectExpr(
            "*", f"sum(_size) {over(self._class, '_bucket')} - _size AS _before"
        )
        bucket_counts = quotas.attach(bucket_counts, "_bucket")
        boundary_buckets = bucket_counts.selectExpr(
            "* EXCEPT (_starts, _before)",
            "filter(transform(_starts, start -> start - _before), start -> start >= 0 AND start < _size) AS _starts",
            "_before = 0 AS _first",
        ).where("_first OR size(_starts) > 0")
        boundary_buckets = Lookup(
            boundary_buckets,
            bucket_key,
            self._quotas.size_bytes * len(self._design.segments),
            "_size",
        )

        ranked = boundary_buckets.attach(keys, "_key").selectExpr(
            "*", f"row_number() {over(bucket_key, '_key')} - 1 AS _rank"
        )
        # Repeat the key for empty segments. Keep each class's first row so classes with no boundaries are not dropped.
        boundary_sql = (
            "array_repeat(_key, size(filter(_starts, start -> start = _rank)))"
        )
        boundaries = ranked.where(
            "_rank = 0 OR array_contains(_starts, _rank)"
        ).groupBy(*self._class, "_rows")
        boundaries = boundaries.agg(
            F.expr(f"flatten(collect_list({boundary_sql})) AS _starts")
        )
        joined = Lookup.of(boundaries, self._class, "_rows").attach(rows, "_key")
        return joined.selectExpr(
            "*", "size(filter(_starts, start -> start <= _key)) AS _segment"
        )


def repartition_evenly(rows: DataFrame, quoted_id: str, count: int) -> DataFrame:
    """Repartition ``count`` rows evenly across all cores, keeping partition size bounded as the table grows."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = -(-count // (cores * REPARTITION_ROWS_PER_TASK))
    # Without a partition key, Spark sorts all rows before round-robin partitioning.
    return (
        rows.repartition(cores * tasks_per_core, quoted_id)
        if tasks_per_core > 1
        else rows.repartition(cores)
    )


def stratified_split(
    table: DataFrame,
    id_column: str,
    test_fraction: Fraction | float = HOLDOUTS["test"],
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with ``split`` set to ``test`` or ``rest``."""
    return (
        SplitPlan(
            table, id_column, SplitDesign({"test": test_fraction}, "rest", seed=seed)
        )
        .check()
        .assign()
    )


def train_valid_test_split(
    table: DataFrame, id_column: str, folds: int | None = None, seed: int = SEED
) -> DataFrame:
    """Split the labelled rows 70/10/20. Setting ``folds`` gives training rows a ``fold`` without changing the split."""
    return (
        SplitPlan(table, id_column, SplitDesign(folds=folds, seed=seed))
        .check()
        .assign()
    )


def stratified_folds(
    table: DataFrame, id_column: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign a ``fold`` to every labelled row. Fold sizes differ by at most one, overall and within each class."""
    return (
        SplitPlan(table, id_column, SplitDesign({}, folds=folds, seed=seed))
        .check()
        .assign()
        .drop("split")
    )


def stable_split(
    table: DataFrame, id_column: str, design: SplitDesign = SplitDesign()
) -> DataFrame:
    """Split by a hash of the ID alone. Sizes are approximate, but assignments stay stable as the table grows."""
    uniform_sql = uniform(f"{design.seed}L", quote(id_column))
    remaining = 1
    cases = []
    for name, fraction in design.holdouts.items():
        remaining *= 1 - fraction
        cases.append(f"WHEN {uniform_sql} >= {float(remaining)}D THEN {text(name)}")
    return filter_labelled(table).selectExpr(
        "*", f"CASE {' '.join(cases)} ELSE {text(design.kept)} END AS split"
    )


def split_sizes(
    assigned: DataFrame, splits: Sequence[str] = ("train", "valid", "test")
) -> DataFrame:
    """Return row counts per split and label, including zeros, along with the total size of each split."""
    counts_sql = ", ".join(
        f"struct({text(name)} AS split, count_if(split = {text(name)}) AS n)"
        for name in splits
    )
    per_label = assigned.groupBy("label").agg(F.expr(f"array({counts_sql}) AS counts"))
    return per_label.selectExpr("label", "inline(counts)").selectExpr(
        "split",
        "label",
        "n AS sample_count",
        "sum(n) OVER (PARTITION BY split) AS split_size",
    )


def _quotas(rows: DataFrame, design: SplitDesign, by: Sequence[str]) -> DataFrame:
    """Return one row per class with ``starts``, the starting rank of each segment after the first."""
    window = over(by)
    quotas = rows.groupBy(*by, "label").agg(F.expr("count(*) AS _rows"))
    quotas = quotas.selectExpr(
        "*",
        f"count(*) {window} AS class_count",
        "_rows AS kept",
        "cast(array() AS array<bigint>) AS starts",
        "string(NULL) AS problem",
    )
    for fraction in design.holdouts.values():
        quotas = _allocate_holdout(
            quotas, Fraction(fraction).limit_denominator(10**6), by
        )
    if not design.folds:
        return quotas

    # Allocate rows to folds round-robin, with each class continuing where the previous class stopped.
    def fold_offset(count: str) -> str:
        return f"(({count}) div {design.folds} * fold + least(({count}) % {design.folds}, fold))"

    fold_starts = f"transform(sequence(1, {design.folds - 1}), fold -> {fold_offset('upto')} - {fold_offset('upto - kept')})"
    return quotas.selectExpr(
        "*", f"sum(kept) {over(by, 'label')} AS upto", f"max(kept) {window} AS most"
    ).selectExpr(
        "* EXCEPT (starts, problem, upto, most)",
        f"concat(starts, {fold_starts}) AS starts",
        f"coalesce(problem, if(most < {design.folds}, 'every class has fewer rows than folds', NULL)) AS problem",
    )


def _allocate_holdout(
    quotas: DataFrame, fraction: Fraction, by: Sequence[str]
) -> DataFrame:
    """Reduce ``kept`` by a fraction, apportioned across classes by the largest remainder method in exact arithmetic."""
    window = over(by)
    holdout = f"((total * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"
    product = f"cast(kept AS decimal(18)) * cast(total - {holdout} AS decimal(18))"
    base_quota = f"({product} div greatest(total, 1))"
    remainder = f"{product} % greatest(total, 1)"
    totals = quotas.selectExpr(
        "*",
        f"sum(kept) {window} AS total",
        f"count_if(kept > 0) {window} AS classes",
        f"bool_or(kept = 1) {window} AS lone",
    )
    unallocated = f"total - {holdout} - sum({base_quota}) {window}"
    updated_quotas = totals.selectExpr(
        "* EXCEPT (kept, problem, total, classes, lone)",
        f"{base_quota} + int(row_number() {over(by, f'{remainder} DESC, label')} <= {unallocated}) AS kept",
        f"""coalesce(problem, CASE
                WHEN lone THEN 'a class has only one row'
                WHEN least({holdout}, total - {holdout}) < classes THEN 'a side would have fewer rows than there are classes'
            END) AS problem""",
    )
    return updated_quotas.selectExpr(
        "* EXCEPT (starts)", "array_append(starts, kept) AS starts"
    )
