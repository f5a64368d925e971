"""Read and validate labelled numeric CSV files whose feature columns may differ between files.

Input is either a ``(csv_path, content)`` DataFrame or file paths. Both produce the same *parsed* schema:
``(csv_path, piece, status, feature_names, records, records_before, record_count)``, where ``records``
are already typed. A large file produces one row per piece.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.functions import csv_text
from posewright.functions.sql import over, string_literals
from posewright.runtime import storage
from posewright.runtime.shaping import Lookup, compute_once, replicate_rows
from posewright.skeleton import IDENTITY_COLUMNS
from posewright.sources import csv_pieces

# Files up to this size are parsed by a single task. Larger files are split into pieces.
WHOLE_FILE_BYTES = 16 << 20

# Error message for each rejection status, in the order the checks are applied.
REJECTION_REASONS = {
    "not_found": "does not exist",
    "empty": "has no header",
    "no_label": "has no 'label' column",
    "no_features": "has no feature columns",
    "malformed": "has a repeated column, an unclosed quote, an overlong record or a feature that is no number",
}


@dataclass(frozen=True)
class TrainingData:
    """Training ``samples`` as ``(sample_id, label, features)`` rows, with the feature names in array order."""

    samples: DataFrame
    features: list[str]
    sample_count: int


def parse_contents(files_df: DataFrame) -> DataFrame:
    """Parse a DataFrame with one whole file per row, without a shuffle."""
    cleaned_df = files_df.selectExpr(
        "csv_path", f"{csv_text.strip_byte_order_mark('content')} AS content"
    )
    count_exprs = (
        "1 AS piece",
        "0L AS records_before",
        "bigint(array_size(records)) AS record_count",
    )
    return _parse(cleaned_df).selectExpr("*", *count_exprs)


def parse_paths(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Parse files or directories of part files, reporting a status for every file and every path with no files.

    Within a directory, names starting with ``_`` or ``.`` are skipped as marker files unless they end in ``.csv``.
    """
    placeholders, hidden_sizes, scan_sizes = _list_files(
        spark, [paths] if isinstance(paths, str) else paths
    )
    scan_paths = list(map(storage.literal_path, scan_sizes))
    is_small = f"_metadata.file_size <= {WHOLE_FILE_BYTES}"
    parsed_dfs, line_dfs = [], []
    if placeholders or not (hidden_sizes or scan_sizes):
        parsed_dfs.append(
            parse_contents(
                spark.createDataFrame(
                    list(placeholders.items()), "csv_path string, content string"
                )
            )
        )
    if scan_sizes:
        small_files_df = spark.read.text(scan_paths, wholetext=True).where(is_small)
        parsed_dfs.append(
            parse_contents(
                small_files_df.selectExpr(csv_pieces.CSV_PATH, "value AS content")
            )
        )
    if any(size > WHOLE_FILE_BYTES for size in scan_sizes.values()):
        large_files_df = spark.read.text(scan_paths, lineSep="\n").where(
            f"NOT {is_small}"
        )
        if not large_files_df.isEmpty():
            line_dfs.append(csv_pieces.lines_from_scan(large_files_df))
    if hidden_sizes:
        line_dfs.append(csv_pieces.read_hidden_file_lines(spark, hidden_sizes))
    parsed_dfs += [
        _parse_chunks(csv_pieces.split_at_record_boundaries(df)) for df in line_dfs
    ]
    return reduce(DataFrame.unionByName, parsed_dfs)


def validation_report(parsed_df: DataFrame) -> DataFrame:
    """Return each file's validation status, with record and feature counts for valid files."""
    return parsed_df.where("piece = 1").selectExpr(
        "csv_path",
        "status",
        "if(status = 'ok', record_count, NULL) AS record_count",
        "if(status = 'ok', size(feature_names), NULL) AS feature_count",
    )


def typed_records(
    parsed_df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return the records of valid files, with parallel ``features`` and ``feature_names`` arrays.

    Defaults to each file's own features. If ``features`` is given, they are selected by name and null where missing.
    """
    return _explode_records(
        parsed_df.where("status = 'ok'"), features, "posexplode"
    ).drop("status")


def typed_cells(parsed_df: DataFrame) -> DataFrame:
    """Unpivot the records of valid files into one row per record and feature."""
    cells_df = typed_records(parsed_df).selectExpr(
        "* EXCEPT (features, feature_names)",
        "posexplode(arrays_zip(feature_names, features)) AS (feature_no, cell)",
    )
    return cells_df.selectExpr(
        "csv_path",
        "record_no",
        "feature_no",
        "cell.feature_names AS feature",
        *IDENTITY_COLUMNS,
        "cell.features AS value",
    )


def read_training_data(spark: SparkSession, path: str) -> TrainingData:
    """Read training samples from a CSV file or a directory of part files. Raise if it is missing or invalid.

    Parsing, validation and materialization share one pass. The sample ID is ``filepath`` if it is
    non-null and unique, and is derived from a content hash otherwise, so dataset splits do not depend on
    record order or CSV file names. Labels are cast to ``bigint`` if they are all integers.
    """
    feature_names_json = "if(coalesce(record_no, 1) = 1, to_json(feature_names), NULL)"
    records_df, metrics = storage.materialize_and_measure(
        _explode_records(parse_paths(spark, path), None, "posexplode_outer"),
        keep=("record_no", "filepath", "label", "features"),
        record_count="count(record_no)",
        refusal="coalesce(min(nullif(status, 'ok')), '')",
        same_columns=f"min({feature_names_json}) <=> max({feature_names_json})",
        features=f"coalesce(min({feature_names_json}), '[]')",
        integer_labels="count_if(NOT string(try_cast(label AS bigint)) <=> label) = 0",
    )
    if metrics["refusal"]:
        error_type = (
            FileNotFoundError if metrics["refusal"] == "not_found" else ValueError
        )
        raise error_type(
            f"The feature CSV {path} {REJECTION_REASONS[metrics['refusal']]}."
        )
    if not metrics["same_columns"]:
        raise ValueError(f"The part files of {path} have different feature columns.")

    label_expr = "bigint(label)" if metrics["integer_labels"] else "label"
    records_df = records_df.where("record_no IS NOT NULL").selectExpr(
        "filepath", f"{label_expr} AS label", "features"
    )
    return TrainingData(
        _assign_sample_ids(records_df),
        json.loads(metrics["features"]),
        metrics["record_count"],
    )


def _list_files(spark: SparkSession, paths: Sequence[str]) -> tuple[dict, dict, dict]:
    """Return placeholder content for missing or empty paths, sizes of hidden files, and sizes of paths to scan."""
    placeholders = {}
    hidden_sizes = {}
    scan_sizes = {}
    for path in paths:
        size, pattern = storage.path_size_bytes(spark, path), storage.literal_path(path)
        if not storage.is_file(spark, path):
            empty_files = {
                name: ""
                for name in storage.file_sizes(spark, f"{pattern}/[^_.]*", up_to=0)
            }
            hidden_files = storage.file_sizes(spark, f"{pattern}/[_.]*.csv")
            needs_scan = storage.count_matches(spark, path, "[^_.]*") > len(empty_files)
        elif path.rsplit("/", 1)[-1].startswith(("_", ".")):
            empty_files, hidden_files, needs_scan = (
                {},
                storage.file_sizes(spark, pattern),
                False,
            )
        else:
            empty_files, hidden_files, needs_scan = {}, {}, size > 0
        placeholders |= empty_files | {
            name: "" for name in hidden_files if not hidden_files[name]
        }
        hidden_sizes |= {
            name: hidden_files[name] for name in hidden_files if hidden_files[name]
        }
        if needs_scan:
            scan_sizes[path] = size
        elif not (empty_files or hidden_files):
            placeholders[path] = None if size is None else ""
    return placeholders, hidden_sizes, scan_sizes


def _assign_sample_ids(records_df: DataFrame) -> DataFrame:
    """Replace ``filepath`` with ``sample_id``: the path if non-null and unique, else a row hash and duplicate index."""
    counts_df = (
        records_df.groupBy("filepath")
        .agg(F.expr("count(*) AS uses"))
        .where("filepath IS NULL OR uses > 1")
    )
    ambiguous_paths = Lookup.of(counts_df, ["filepath"], "uses", paths="count(*)")
    if not ambiguous_paths.totals["paths"]:
        return records_df.withColumnRenamed("filepath", "sample_id")
    joined_df = ambiguous_paths.attach(records_df, "spark_partition_id()", "left")
    deduped_df = (
        joined_df.where("uses IS NOT NULL")
        .groupBy(records_df.columns)
        .agg(F.expr("count(*) AS copies"))
    )
    digest_expr = "sha2(to_json(struct(filepath, label, features)), 256) AS digest"
    hashed_df = replicate_rows(
        deduped_df.selectExpr("*", digest_expr), "copies", "copy"
    )
    unique_df = joined_df.where("uses IS NULL").selectExpr(
        "filepath AS sample_id", "label", "features"
    )
    return storage.materialize(
        unique_df.union(
            hashed_df.selectExpr("concat(digest, ':', copy)", "label", "features")
        )
    )


def _explode_records(
    parsed_df: DataFrame, features: Sequence[str] | None, explode_fn: str
) -> DataFrame:
    if features is None:
        feature_exprs = ["feature_names"]
        values_expr = "record.features"
    else:
        names_expr = f"array({string_literals(features)})"
        # A missing feature gets index -1, for which ``get`` returns null.
        indices_expr = f"transform({names_expr}, name -> int(array_position(feature_names, name) - 1)) AS places"
        feature_exprs = [indices_expr, f"{names_expr} AS feature_names"]
        values_expr = "transform(places, place -> get(record.features, place))"
    files_df = parsed_df.selectExpr(
        "csv_path", "status", "records", "records_before", *feature_exprs
    )
    return files_df.selectExpr(
        "* EXCEPT (records)", f"{explode_fn}(records) AS (line, record)"
    ).selectExpr(
        "csv_path",
        "status",
        "records_before + line + 1 AS record_no",
        *(f"record.{name} AS {name}" for name in IDENTITY_COLUMNS),
        f"{values_expr} AS features",
        "feature_names",
    )


def _parse(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the parsed ``records``, ``feature_names`` and validation ``status``."""
    lines_df = compute_once(files_df, "lines", csv_text.records("content")).drop(
        "content"
    )
    typed_df = compute_once(
        lines_df, "typed", csv_text.parse_records(files_df.sparkSession, "lines")
    ).selectExpr(
        "* EXCEPT (lines, typed)", "try_element_at(lines, -1) AS last_line", "typed.*"
    )
    parsed_df = compute_once(
        typed_df,
        "feature_names",
        f"array_except(header, array({string_literals(IDENTITY_COLUMNS)}))",
    )
    status_expr = f"""CASE
        WHEN well_formed IS NULL THEN 'not_found'
        WHEN header IS NULL THEN 'empty'
        WHEN NOT array_contains(header, 'label') THEN 'no_label'
        WHEN size(feature_names) = 0 THEN 'no_features'
        WHEN size(array_distinct(header)) < size(header) OR {csv_text.has_unclosed_quote("last_line")}
            OR NOT well_formed THEN 'malformed'
        ELSE 'ok' END"""
    return compute_once(parsed_df, "status", status_expr).drop(
        "header", "last_line", "well_formed"
    )


def _parse_chunks(pieces_df: DataFrame) -> DataFrame:
    """Parse the pieces of large files independently, then join in the file status, record offset and record count."""
    parsed_df = _parse(pieces_df)
    file_window = over(["csv_path"])
    stats_df = parsed_df.selectExpr(
        "csv_path", "piece", "status", "size(records) AS own"
    ).selectExpr(
        "csv_path",
        "piece",
        f"coalesce(min(nullif(status, 'ok')) {file_window}, 'ok') AS status",
        f"sum(own) {over(['csv_path'], 'piece')} - own AS records_before",
        f"sum(own) {file_window} AS record_count",
    )
    return Lookup.of(stats_df, ["csv_path", "piece"]).attach(parsed_df.drop("status"))
