"""Builds a Spark session with the recommended settings. Jobs also run on an externally created session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # In local mode, tasks share this memory too. Under spark-submit, --driver-memory takes precedence.
    "spark.driver.memory": "4g",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates several hundred classes; the default cache size of 100 would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every Column operation dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("posewright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
