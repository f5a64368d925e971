"""Conversions between the wide and array formats of labelled numeric tables with arbitrary features.

Users and files work with one column per feature. Jobs use *samples*: the same rows with a single ``features``
array, with nulls for missing values. This keeps query plans small regardless of table width.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.paths import extract_collection
from posewright.functions.sql import names, quote
from posewright.runtime.shaping import Lookup
from posewright.skeleton import IDENTITY_COLUMNS

# Explode ``features`` into one row per element. A plain posexplode would make the optimizer add a filter on
# the array's size, which evaluates the whole array a second time.
EXPLODE_FEATURES = "posexplode_outer(features) AS (place, value)"


def feature_names(table: DataFrame, also_exclude: Sequence[str] = ()) -> list[str]:
    """Return the feature column names in table order. Raise ``ValueError`` if the label or features are missing."""
    if "label" not in table.columns:
        raise ValueError("The table has no 'label' column.")
    features = [
        name for name in table.columns if name not in (*IDENTITY_COLUMNS, *also_exclude)
    ]
    if not features:
        raise ValueError("The table has no feature columns.")
    return features


def assemble_features(
    table: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Replace the feature columns (``feature_names`` by default) with a single array, converting NaN to null."""
    features = feature_names(table) if features is None else features
    feature_set = set(features)
    other_columns = [quote(name) for name in table.columns if name not in feature_set]
    features_sql = f"transform(cast(array({names(features)}) AS array<double>), value -> nanvl(value, NULL))"
    return table.selectExpr(*other_columns, f"{features_sql} AS features")


def expand_features(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``features`` array with one column per feature."""
    columns = (
        f"features[{index}] AS {quote(name)}" for index, name in enumerate(features)
    )
    return samples.selectExpr("* EXCEPT (features)", *columns)


def project_features(
    samples: DataFrame, available: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Subset and reorder the ``features`` array, whose elements are named by ``available``, to match ``selected``."""
    if list(available) == list(selected):
        return samples
    return samples.selectExpr(
        "* EXCEPT (features)",
        f"{project_features_expr(available, selected)} AS features",
    )


def project_features_expr(available: Sequence[str], selected: Sequence[str]) -> str:
    """Build the SQL expression used by ``project_features``."""
    indices = {name: index for index, name in enumerate(available)}
    if missing := [name for name in selected if name not in indices]:
        raise ValueError(f"These features are missing: {', '.join(missing)}")
    return f"transform(array({', '.join(str(indices[name]) for name in selected)}), place -> features[place])"


def list_as_features(table: DataFrame, column: str) -> DataFrame:
    """Convert an array column to ``features``, padding shorter arrays with nulls to the maximum length."""
    max_length = table.selectExpr(f"max(array_size({quote(column)}))").first()[0]
    if not max_length:
        raise ValueError(f"The lists in {column!r} hold no features.")
    features_sql = f"transform(sequence(0, {max_length - 1}), place -> nanvl(double(get({quote(column)}, place)), NULL))"
    return table.selectExpr(
        f"* EXCEPT ({quote(column)})", f"{features_sql} AS features"
    )


def filter_labelled(table: DataFrame) -> DataFrame:
    return table.where("label IS NOT NULL")


def with_collection(table: DataFrame) -> DataFrame:
    return table.selectExpr("*", f"{extract_collection('filepath')} AS collection")


class LabelEncoding:
    """Maps a table's distinct labels to zero-based IDs in sort order: strings by code point, numbers by value."""

    def __init__(self, table: DataFrame):
        counts = (
            filter_labelled(table).groupBy("label").agg(F.expr("count(*) AS _rows"))
        )
        indexed = counts.selectExpr(
            "*", "row_number() OVER (ORDER BY label) - 1 AS label_id"
        )
        self._codes = Lookup.of(indexed, ["label"], "_rows")

    @property
    def dictionary(self) -> DataFrame:
        return self._codes.table.drop("_rows")

    def encode(self, table: DataFrame) -> DataFrame:
        """Add ``label_id``, dropping rows with an unknown ``label``."""
        return self._codes.attach(table).drop("_rows")

    def decode(self, table: DataFrame) -> DataFrame:
        """Add ``label``, dropping rows with an unknown ``label_id``."""
        return replace(self._codes, keys=["label_id"]).attach(table).drop("_rows")
