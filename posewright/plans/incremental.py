"""Incremental extraction into a stored table that tracks processed files.

Each run compares the input files with the table and processes only the changes, so the same job
both resumes an interrupted run and picks up newly added files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.sql import text, string_literals
from posewright.operators import images
from posewright.operators.features import feature_columns
from posewright.operators.images import Classes
from posewright.operators.outcomes import PoseSource, image_outcomes
from posewright.plans.extraction import Extraction
from posewright.plans.reporting import logger
from posewright.runtime.shaping import Lookup, ensure_parallelism
from posewright.runtime.storage import literal_path, scratch_path
from posewright.skeleton import DEFAULT_CLASSES, FEATURES, IDENTITY_COLUMNS
from posewright.sources.csv_output import write_csv
from posewright.sources.stored_table import StoredTable

# By default, progress is committed after about this many images per core, or a few minutes of detection.
IMAGES_PER_CORE_AND_STEP = 2_000
# Number of paths sampled per step to estimate the range boundaries.
SAMPLED_PATHS_PER_STEP = 100
# Up to this many steps, each step rescans the input. Beyond that, it is cheaper to partition the input by step once.
MAX_SCANS = 4


def update_extraction(
    files: DataFrame,
    poses: PoseSource,
    table_path: str,
    classes: Classes = DEFAULT_CLASSES,
    *,
    images_per_step: int | None = None,
    on_saved: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Sync the table at ``table_path`` with ``files`` and return it.

    The table has one row per candidate with its ``status``, the feature columns, and the number of the
    ``run`` that processed it. New files and files whose ``modified_at`` changed are extracted, rows for
    removed files are deleted, and no other file is decoded. Results are committed in at least two path
    ranges of about ``images_per_step`` images. ``on_saved(step, num_steps)`` is called after each commit.
    """
    table = StoredTable(files.sparkSession, table_path, ["filepath"])
    candidates = images.candidates(files, classes)
    if table.exists():
        existing_df = table.read(with_deleted=True)
        changes = _find_changed_paths(candidates, existing_df)
        run_number = existing_df.selectExpr("coalesce(max(run), 0) + 1").first()[0]
        if changes.totals["vanished"]:
            table.commit(
                _tombstones(existing_df, changes.table.where("vanished"), run_number)
            )
        if not changes.totals["pending"]:
            return table.read()
        pending_paths = changes.table.where("NOT vanished").selectExpr("filepath")
        candidates = changes.narrowed(pending_paths).attach(
            candidates.where(_pending_files_predicate(changes))
        )
    else:
        run_number = 1
        pending_paths = candidates.selectExpr("filepath")

    images_per_step = (
        images_per_step
        or IMAGES_PER_CORE_AND_STEP * files.sparkSession.sparkContext.defaultParallelism
    )
    boundaries = _path_boundaries(pending_paths, images_per_step)
    num_steps = len(boundaries) + 1
    pose_batches = (
        _split_by_path_range(poses, boundaries, only=pending_paths)
        if isinstance(poses, DataFrame)
        else repeat(poses)
    )
    for step, (batch_files, batch_poses) in enumerate(
        zip(_split_by_path_range(candidates, boundaries), pose_batches), 1
    ):
        outcomes_df = image_outcomes(batch_files, batch_poses)
        metadata_exprs = (
            "class_position",
            "modified_at",
            "status",
            f"{run_number} AS run",
            "false AS deleted",
        )
        table.commit(
            feature_columns(
                outcomes_df.selectExpr(*IDENTITY_COLUMNS, *metadata_exprs, "pose")
            )
        )
        logger.info("Saved step %d of %d", step, num_steps)
        if on_saved:
            on_saved(step, num_steps)
    return table.read()


def extract_resumably(
    files: DataFrame,
    poses: PoseSource,
    table_path: str,
    csv_path: str,
    classes: Classes = DEFAULT_CLASSES,
    **options,
) -> Extraction:
    """Run ``update_extraction`` with ``options``, then write the complete feature CSV from its table."""
    outcomes_df = update_extraction(files, poses, table_path, classes, **options)
    valid_df = outcomes_df.where("status = 'ok'").selectExpr(
        *IDENTITY_COLUMNS, *FEATURES
    )
    return Extraction(write_csv(valid_df, csv_path), outcomes_df).report(csv_path)


def _find_changed_paths(candidates: DataFrame, existing_df: DataFrame) -> Lookup:
    """Return new, modified and removed (``vanished``) paths without reading file contents."""
    active_df = existing_df.where("NOT deleted").selectExpr(
        "filepath", "modified_at AS stored_at"
    )
    joined_df = candidates.selectExpr("filepath", "modified_at").join(
        active_df, "filepath", "full"
    )
    changes = joined_df.where("NOT modified_at <=> stored_at")
    return Lookup.of(
        changes.selectExpr(
            "filepath", "modified_at", "modified_at IS NULL AS vanished"
        ),
        ["filepath"],
        vanished="count_if(vanished)",
        pending="count(modified_at)",
        first_path="min(if(vanished, NULL, filepath))",
        earliest="min(unix_micros(modified_at))",
    )


def _pending_files_predicate(changes: Lookup) -> str:
    """Build a predicate that matches all pending files and lets the scan skip already processed data."""
    min_path = changes.totals["first_path"]
    min_modified_micros = changes.totals["earliest"]
    return f"filepath >= {text(min_path)} AND modified_at >= timestamp_micros({min_modified_micros})"


def _tombstones(existing_df: DataFrame, paths: DataFrame, run_number: int) -> DataFrame:
    tombstones = paths.selectExpr("filepath", f"{run_number} AS run", "true AS deleted")
    return existing_df.where("false").unionByName(tombstones, allowMissingColumns=True)


def _path_boundaries(paths: DataFrame, paths_per_range: int) -> list[str]:
    """Estimate roughly equal path ranges and return the lower bound of each range after the first."""
    num_paths = paths.count()
    num_ranges = max(2, -(-num_paths // paths_per_range))
    sample_size = SAMPLED_PATHS_PER_STEP * num_ranges
    # The lowest hashes fall well below this threshold. Without the filter, every task would send a full sample.
    prefiltered_df = paths.where(
        F.xxhash64("filepath") / 2.0**64 + 0.5 <= 2 * sample_size / max(num_paths, 1)
    )
    sample = sorted(
        row.filepath
        for row in prefiltered_df.orderBy(F.xxhash64("filepath")).take(sample_size)
    )
    indices = sorted(
        {step * len(sample) // num_ranges for step in range(num_ranges)} - {0}
    )
    return [sample[index] for index in indices]


def _split_by_path_range(
    df: DataFrame, boundaries: Sequence[str], only: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Return one DataFrame per path range. Rows whose paths are not in ``only`` may be dropped.

    A scan can skip other ranges only if the table is sorted by path, so when there are many steps the input is
    read once and written out partitioned by step.
    """
    if len(boundaries) < MAX_SCANS:
        bound_predicates = [
            "true",
            *(f"filepath >= {text(boundary)}" for boundary in boundaries),
            "false",
        ]
        return (
            df.where(f"{start} AND NOT {end}")
            for start, end in pairwise(bound_predicates)
        )

    if only is not None:
        df = df.join(only.hint("shuffle_hash"), "filepath", "left_semi")
    # Binary search for the step index: the number of boundaries less than or equal to the path.
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_expr = f"if(filepath >= get(array({string_literals(boundaries)}), _found + _stride - 1), _found + _stride, _found)"
    df = df.selectExpr(
        "*",
        f"aggregate(array({strides}), 0, (_found, _stride) -> {search_expr}) AS _step",
    )
    staging_path = scratch_path(df.sparkSession, "steps")
    writer = df.hint("rebalance", "_step").write
    writer.partitionBy("_step").option(
        "maxRecordsPerFile", IMAGES_PER_CORE_AND_STEP
    ).parquet(staging_path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(
        literal_path(staging_path)
    )
    return (
        ensure_parallelism(staged_df.where(F.col("_step") == step).drop("_step"))
        for step in range(len(boundaries) + 1)
    )
