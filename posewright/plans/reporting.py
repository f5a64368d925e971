"""Write job reports as small CSV tables next to the output, and log them to the ``posewright`` logger at INFO."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from posewright.runtime import storage
from posewright.runtime.concurrency import together
from posewright.sources.csv_output import write_csv

logger = logging.getLogger("posewright")

# Longer reports are truncated in the log; the CSV contains every row.
MAX_LOGGED_ROWS = 200


def write_reports(output_path: str, reports: Mapping[str, DataFrame]) -> str:
    """Write each report in full to ``<output_path>-reports/run=<number>/<name>`` and return the run directory."""
    spark = next(iter(reports.values())).sparkSession
    reports_dir = f"{output_path.rstrip('/')}-reports"
    run_dir = (
        f"{reports_dir}/run={storage.next_partition_number(spark, reports_dir, 'run')}"
    )
    written_reports = together(
        spark, lambda name: write_csv(reports[name], f"{run_dir}/{name}"), reports
    )
    if logger.isEnabledFor(logging.INFO):
        for name, report_df in zip(reports, written_reports):
            rows = report_df.limit(MAX_LOGGED_ROWS + 1).toPandas()
            preview = rows.head(MAX_LOGGED_ROWS).to_string(
                index=False, float_format="{:.4f}".format, na_rep=""
            )
            truncation_marker = "\n..." if len(rows) > MAX_LOGGED_ROWS else ""
            logger.info(
                "%s/%s\n%s%s\n",
                run_dir,
                name,
                preview if len(rows) else "none",
                truncation_marker,
            )
    return run_dir
