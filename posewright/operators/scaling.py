"""Mean imputation, standard scaling and the derived RBF kernel coefficient (gamma).

All three are computed in one aggregation over the training feature values. Any number of training
sets, grouped by the ``by`` columns, are fitted in the same pass, and the result remains a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import names, over, quote, text, string_literals
from posewright.operators.samples import EXPLODE_FEATURES
from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_java

RAISE_ON_INFINITE = "raise_error('A feature value is infinite.')"

# SQL expressions that impute a value, standardise it, and rescale it so the kernel is exp(-squared distance),
# using the ``fills``, ``scales`` and ``gamma`` of its training set.
IMPUTED = f"""CASE WHEN abs(value) = double('inf') THEN {RAISE_ON_INFINITE}
                  WHEN fills[place] IS NOT NULL THEN coalesce(nanvl(value, NULL), fills[place]) END"""
SCALED = f"({IMPUTED} - fills[place]) / scales[place]"
KERNEL_SCALED = f"{SCALED} * sqrt(gamma)"


def transform_features_expr(expression: str) -> str:
    """Build SQL that maps an expression in ``value`` and ``place``, such as ``IMPUTED``, over ``features``."""
    return f"transform(features, (value, place) -> {expression})"


@dataclass(frozen=True)
class Scaler:
    """Fitted means and scales that can be applied to any samples. Features with no training values become null."""

    parameters: Lookup

    @classmethod
    def fit(cls, training: DataFrame, by: Sequence[str] = ()) -> Scaler:
        return cls._of(feature_moments(training, by), by)

    @classmethod
    def fit_out_of_fold(cls, training: DataFrame, folds: int) -> Scaler:
        """Fit a scaler for each ``fold`` using only the other folds, in a single pass over the data."""
        other_folds_sql = f"array_remove(sequence(0, {folds - 1}), fold)"
        return cls._of(
            merge_moments(feature_moments(training, ["fold"]), "fold", other_folds_sql),
            ["fold"],
        )

    @classmethod
    def _of(cls, moments: DataFrame, by: Sequence[str]) -> Scaler:
        table = scaler_table(moments, by).selectExpr(
            *map(quote, by), "train_rows", "fills", "scales", "gamma"
        )
        return cls(Lookup.of(table, by, "train_rows"))

    def impute(self, samples: DataFrame) -> DataFrame:
        """Fill missing values with the feature's training mean."""
        return self._apply(samples, transform_features_expr(IMPUTED))

    def standardize(self, samples: DataFrame) -> DataFrame:
        """Impute, subtract the training mean and divide by the population standard deviation."""
        return self._apply(samples, transform_features_expr(SCALED))

    def for_kernel(self, samples: DataFrame) -> DataFrame:
        """Standardise, multiply by the square root of gamma and drop features with no training values."""
        return self._apply(
            samples, f"array_compact({transform_features_expr(KERNEL_SCALED)})"
        )

    def _apply(self, samples: DataFrame, expression: str) -> DataFrame:
        joined = self.parameters.attach(samples, how="left")
        return joined.selectExpr(
            "* EXCEPT (features, train_rows, fills, scales, gamma)",
            f"{expression} AS features",
        )


def feature_moments(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts and the mean, variance and range of non-missing values per group and feature index (``place``)."""
    exploded = samples.selectExpr(*map(quote, by), EXPLODE_FEATURES).where(
        "place IS NOT NULL"
    )
    exploded = exploded.selectExpr("* EXCEPT (value)", "nanvl(value, NULL) AS value")
    moments = F.expr(
        """struct(count(*) AS cells, count(value) AS present, avg(value) AS mean, var_pop(value) AS variance,
                  min(value) AS low, max(value) AS high) AS moments"""
    )
    return (
        exploded.groupBy(*by, "place")
        .agg(moments)
        .selectExpr("* EXCEPT (moments)", "moments.*")
    )


def feature_moments_by_set(samples: DataFrame) -> DataFrame:
    """Compute ``feature_moments`` by the string ``set_id``, with one group lookup per row instead of per value."""
    spark = samples.sparkSession
    stat_names = ("cells", "present", "total", "mean", "squares", "low", "high")
    sql = spark._jvm.org.apache.spark.sql
    schema = f"set_id string, place int, {' double, '.join(stat_names)} double"
    jdf = samples.selectExpr("set_id", "cast(features AS array<double>)")._jdf
    aggregator = ship_java(spark, __package__, "TaskMoments").newInstance()
    partials = DataFrame(
        jdf.mapPartitions(
            aggregator, sql.Encoders.row(sql.types.StructType.fromDDL(schema))
        ),
        spark,
    )
    window = over(["set_id", "place"])
    partials = partials.selectExpr(
        "*", f"try_divide(sum(total) {window}, sum(present) {window}) AS centre"
    )
    moments = F.expr(
        """struct(bigint(sum(cells)) AS cells, bigint(sum(present)) AS present, max(centre) AS mean,
                  sum(squares + present * pow(mean - centre, 2)) FILTER (WHERE present > 0)
                      / nullif(sum(present), 0) AS variance,
                  min(low) FILTER (WHERE present > 0) AS low, max(high) FILTER (WHERE present > 0) AS high)"""
    )
    return (
        partials.groupBy("set_id", "place")
        .agg(moments.alias("moments"))
        .selectExpr("set_id", "place", "moments.*")
    )


def merge_moments(moments: DataFrame, key: str, target_keys_sql: str) -> DataFrame:
    """Merge per-group moments into larger groups. ``target_keys_sql`` is the array of keys a group contributes to."""
    partials = moments.selectExpr(
        f"* EXCEPT ({key})", f"explode({target_keys_sql}) AS {key}"
    )
    window = over([key, "place"])
    partials = partials.selectExpr(
        "*",
        f"try_divide(sum(present * mean) {window}, sum(present) {window}) AS centre",
    )
    pooled = F.expr(
        """struct(sum(cells) AS cells, sum(present) AS present, max(centre) AS mean,
                  try_divide(sum(present * (variance + pow(mean - centre, 2))), sum(present)) AS variance,
                  min(low) AS low, max(high) AS high) AS moments"""
    )
    return (
        partials.groupBy(key, "place")
        .agg(pooled)
        .selectExpr("* EXCEPT (moments)", "moments.*")
    )


def scaler_table(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with its per-feature ``fills`` and ``scales`` and its RBF kernel ``gamma``.

    ``gamma`` is 1 / (feature count x variance of all scaled values). A scaled feature has variance 1, or 0 if
    it is constant, so counting the non-constant features gives gamma without another pass over the data.
    """
    group_stats = F.expr(
        """struct(max(present_count + missing_count) AS train_rows, int(count_if(status != 'empty')) AS usable,
                  count_if(status = 'ok') AS varying,
                  sort_array(collect_list(struct(place, fill_value, scale))) AS columns) AS found"""
    )
    return (_feature_parameters(moments).groupBy(*by).agg(group_stats)).selectExpr(
        *map(quote, by),
        "coalesce(found.train_rows, 0) AS train_rows",
        "found.usable AS feature_count",
        "try_divide(found.varying, found.usable) AS cell_variance",
        "if(found.usable > 0, 1 / greatest(found.varying, 1), NULL) AS gamma",
        "if(found.train_rows > 0, found.columns.fill_value, NULL) AS fills",
        "if(found.train_rows > 0, found.columns.scale, NULL) AS scales",
    )


def scaling_statistics(
    training: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the scaler parameters and status (empty, constant or ok) for each group and feature."""
    return _feature_parameters(feature_moments(training, by)).selectExpr(
        *map(quote, by),
        f"array({string_literals(features)})[place] AS feature",
        f"* EXCEPT ({names([*by, 'place'])})",
    )


def kernel_widths(training: DataFrame, key: str, overall_key: str) -> DataFrame:
    """Compute gamma for each value of the string column ``key``, and for all rows under ``overall_key``."""
    pooled = merge_moments(
        feature_moments(training, [key]), key, f"array({key}, {text(overall_key)})"
    )
    return scaler_table(pooled, [key]).drop("fills", "scales")


def _feature_parameters(moments: DataFrame) -> DataFrame:
    """Derive fill values and scales. Imputed values equal the mean, so they only shrink the observed variance."""
    validated = moments.where(
        f"if(greatest(-low, high) = double('inf'), {RAISE_ON_INFINITE}, true)"
    )
    return validated.selectExpr(
        "* EXCEPT (cells, present, mean, variance, low, high)",
        "present AS present_count",
        "cells - present AS missing_count",
        "if(low = high, low, mean) AS fill_value",
        "if(low = high OR variance = 0, 1D, sqrt(variance * present / cells)) AS scale",
        "CASE WHEN present = 0 THEN 'empty' WHEN low = high THEN 'constant' ELSE 'ok' END AS status",
    )
