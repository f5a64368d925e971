"""Detect feature drift from the training data with the two-sample Kolmogorov-Smirnov test.

Values are aggregated into counts, which are range-partitioned by feature and value. A cumulative count is the total
of the preceding ranges plus the running total within the current one, so the statistic is exact and no task sorts
an entire feature. The partition count scales with the number of cells (rows x features), which take far more memory
than their shuffle size suggests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.geometry import finite_or_null
from posewright.functions.sql import over, quote, string_literals
from posewright.operators.samples import EXPLODE_FEATURES
from posewright.runtime.shaping import Lookup, partition_by_range

DECIMALS = 5
# Kolmogorov-Smirnov critical value at the 1% significance level.
CRITICAL_VALUE = 1.63
CELLS_PER_TASK = 2_000_000


def feature_drift(
    train_df: DataFrame, current_df: DataFrame, period_col: str, features: Sequence[str]
) -> DataFrame:
    """Return drift statistics for each feature and each value of ``period_col`` in ``current_df``.

    Each row has the count and mean of the non-missing values in both datasets, and the period's ``missing_count``.
    Null and non-finite values count as missing. ``distance`` is the KS statistic of the rounded values, and
    ``drifted`` flags whether it is statistically significant. Both are null if either dataset has no values.
    Samples with a null period are excluded.
    """
    period_df = current_df.selectExpr(
        f"{quote(period_col)} AS period", "features"
    ).where("period IS NOT NULL")
    # A null period marks the training rows.
    samples = period_df.unionByName(
        train_df.select("features"), allowMissingColumns=True
    )
    parallelism = samples.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, -(-samples.count() * len(features) // CELLS_PER_TASK)
    )
    exploded = samples.repartition(num_partitions).selectExpr(
        "period", EXPLODE_FEATURES
    )
    exploded = exploded.selectExpr(
        "period", "place", f"{finite_or_null('value')} AS value"
    )
    grouped = exploded.groupBy(
        "place", F.expr(f"round(value * 1e{DECIMALS}) AS level"), "period"
    )
    counts = grouped.agg(F.expr("count(*) AS cells"), F.expr("sum(value) AS total"))
    counts = partition_by_range(counts, ["place", "level"], num_partitions).selectExpr(
        "*", "nvl2(level, cells, 0) AS own"
    )
    counts = counts.selectExpr("*", "nvl2(period, 0, own) AS trained")

    lookup = Lookup.of(_range_totals(counts), ["place", "_range", "period"])
    cumulative = counts.repartitionById(num_partitions, "_range").selectExpr(
        *("place", "_range", "period", "own"),
        f"sum(trained) {over(['place', '_range'], 'level')} AS trained_upto",
        f"sum(trained) {over(['place', '_range', 'level'])} AS trained_here",
        f"sum(own) {over(['place', '_range', 'period'], 'level')} AS own_upto",
    )

    def cdf_diff(current: str, train: str) -> str:
        return f"abs(try_divide(own_before + {current}, value_count) - try_divide(trained_before + {train}, train_count))"

    # The maximum CDF difference occurs at, or just below, a value observed in the period.
    ks_expr = f"max(greatest({cdf_diff('own_upto', 'trained_upto')}, {cdf_diff('own_upto - own', 'trained_upto - trained_here')}))"
    stat_cols = (
        "train_count",
        "value_count",
        "missing_count",
        "train_mean",
        "period_mean",
    )
    ks_df = (
        lookup.attach(cumulative)
        .groupBy("period", "place", *stat_cols)
        .agg(F.expr(f"{ks_expr} AS distance"))
    )
    return ks_df.selectExpr(
        f"period AS {quote(period_col)}",
        f"array({string_literals(features)})[place] AS feature",
        *stat_cols,
        "distance",
        f"distance > {CRITICAL_VALUE}D * sqrt(try_divide(1, train_count) + try_divide(1, value_count)) AS drifted",
    )


def _range_totals(counts: DataFrame) -> DataFrame:
    """Return the counts in preceding ranges and the overall statistics for each observed (feature, range, period)."""
    sums = (F.sum(name).alias(name) for name in ("cells", "total", "own", "trained"))
    feature_key = ["place"]
    period_key = ["place", "period"]
    totals = (counts.groupBy("place", "_range", "period").agg(*sums)).selectExpr(
        *("place", "_range", "period"),
        f"sum(trained) {over(feature_key, '_range')} - sum(trained) {over([*feature_key, '_range'])} AS trained_before",
        f"sum(own) {over(period_key, '_range')} - own AS own_before",
        f"sum(trained) {over(feature_key)} AS train_count",
        f"sum(own) {over(period_key)} AS value_count",
        f"sum(cells - own) {over(period_key)} AS missing_count",
        f"try_divide(sum(nvl2(period, NULL, total)) {over(feature_key)}, sum(trained) {over(feature_key)}) AS train_mean",
        f"try_divide(sum(total) {over(period_key)}, sum(own) {over(period_key)}) AS period_mean",
    )
    return totals.where("period IS NOT NULL AND place IS NOT NULL")
