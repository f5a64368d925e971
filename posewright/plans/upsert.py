"""Upsert each file's latest detection into a stored feature table, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from posewright.functions.paths import extract_filename
from posewright.functions.sql import utc_month
from posewright.operators.features import feature_columns
from posewright.operators.poses import latest_detections
from posewright.runtime.shaping import Lookup
from posewright.sources.stored_table import StoredTable


def feature_store(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ["filepath"])


def merge_detections(table: StoredTable, detections: DataFrame) -> None:
    """Insert, update and delete rows for one batch, applying only detections newer than the stored one.

    If a file's latest detection has no pose, a tombstone with that detection's timestamp is kept, so
    a late-arriving older detection cannot restore the row.
    """
    latest_df = latest_detections(detections)
    if table.exists():
        existing_df = table.read(
            with_deleted=True,
            only=Lookup.of(detections.select("filepath").distinct(), ["filepath"]),
        )
        existing_df = existing_df.selectExpr(
            "filepath", "struct(detected_at, detection_id) AS stored"
        )
        latest_df = latest_df.join(existing_df, "filepath", "left")
        latest_df = latest_df.where(
            "stored IS NULL OR struct(detected_at, detection_id) > stored"
        )
    changes = latest_df.selectExpr(
        f"{extract_filename('filepath')} AS filename",
        "filepath",
        "label",
        "detection_id",
        "detected_at",
        "NOT has_pose AS deleted",
        "pose",
    )
    table.commit(feature_columns(changes))


def monthly_batches(detections: DataFrame) -> Iterator[DataFrame]:
    """Yield the ``batches_by_month`` batches to backfill a table from a log. An empty log yields one batch."""
    yield from batches_by_month(detections).values() or [detections]


def batches_by_month(detections: DataFrame) -> dict[date, DataFrame]:
    """Split a detection log by UTC month of arrival, oldest first, keyed by the first day of the month."""
    months = (
        detections.selectExpr(f"{utc_month('received_at')} AS month")
        .distinct()
        .collect()
    )
    batches = {}
    for start in sorted(row.month for row in months):
        end = date(start.year + start.month // 12, start.month % 12 + 1, 1)
        batches[start] = detections.where(
            f"received_at >= {_utc_midnight_literal(start)} AND received_at < {_utc_midnight_literal(end)}"
        )
    return batches


def _utc_midnight_literal(day: date) -> str:
    return f"timestamp'{day} 00:00:00Z'"
