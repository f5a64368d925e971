"""Load feature CSVs with differing schemas into a single stored training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from posewright.operators.samples import expand_features
from posewright.runtime.shaping import Lookup
from posewright.runtime.storage import materialize
from posewright.skeleton import FEATURES
from posewright.sources import feature_csv
from posewright.sources.csv_output import write_csv
from posewright.sources.stored_table import StoredTable


def load_feature_files(
    parsed_df: DataFrame,
    table_path: str,
    rejected_path: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Append valid files that are not yet loaded, write a report of rejected files, and return the table.

    ``parsed_df`` comes from ``feature_csv.parse_contents`` or ``parse_paths``. Columns are matched by
    name. Each file is loaded atomically, so reruns are idempotent and a rejected file is picked up
    once it has been fixed.
    """
    table = StoredTable(parsed_df.sparkSession, table_path)
    parsed_df = materialize(parsed_df)
    rejected_df = feature_csv.validation_report(parsed_df).where("status != 'ok'")
    write_csv(rejected_df.selectExpr("csv_path", "status"), rejected_path)
    if table.exists():
        loaded_paths = Lookup.of(
            table.read().selectExpr("csv_path").distinct(), ["csv_path"]
        )
        parsed_df = loaded_paths.attach(parsed_df, how="left_anti")
    table.commit(
        expand_features(
            feature_csv.typed_records(parsed_df, features).drop("feature_names"),
            features,
        )
    )
    return table.read()
