"""Select and decode candidate image files for extraction.

``files`` is an image table ``(filepath, content, ...)`` or a listing from ``list_image_folders``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posewright.functions.imaging import decode_image
from posewright.functions.paths import (
    extract_collection,
    extract_filename,
    image_extension,
    is_image,
)
from posewright.functions.sql import text, string_literals
from posewright.runtime.shaping import compute_once
from posewright.sources.image_folders import with_content

# Class folder names in read order, or a mapping from name to position.
Classes = Sequence[str] | Mapping[str, int]

_FOLDER = "split_part(filepath, '/', 2)"
_DEPTH = "size(split(filepath, '/'))"


def is_candidate(classes: Classes) -> str:
    """Return a SQL predicate matching files with an image extension directly inside a class folder."""
    return f"({_in_class_folder(classes)} AND {is_image('filepath')})"


def label_by_folder(files: DataFrame, classes: Classes) -> DataFrame:
    """Keep the files directly inside a class folder; add collection, label, filename and class_position."""
    positions = (
        classes
        if isinstance(classes, Mapping)
        else {label: index for index, label in enumerate(classes)}
    )
    map_entries = ", ".join(
        f"{text(label)}, {index}" for label, index in positions.items()
    )
    return files.where(_in_class_folder(classes)).selectExpr(
        "*",
        f"{extract_collection('filepath')} AS collection",
        f"{_FOLDER} AS label",
        f"{extract_filename('filepath')} AS filename",
        f"cast(map({map_entries}) AS map<string, int>)[{_FOLDER}] AS class_position",
    )


def candidates(files: DataFrame, classes: Classes) -> DataFrame:
    """Return the labelled image files eligible for extraction. Other files are skipped, not counted as failures."""
    return label_by_folder(files.where(is_image("filepath")), classes)


def class_folder_listing(files: DataFrame, classes: Classes) -> DataFrame:
    """List every file directly inside a class folder with its size, regardless of extension."""
    size_expr = (
        "size_bytes"
        if "size_bytes" in files.columns
        else "bigint(length(content)) AS size_bytes"
    )
    return label_by_folder(files, classes).selectExpr(
        "filepath", "collection", "label", "filename", "class_position", size_expr
    )


def class_folder_report(files: DataFrame, classes: Classes) -> DataFrame:
    """Report, per collection and class, whether the folder was found and its direct and nested file counts."""
    class_array = _class_array(classes)
    label = f"if({_DEPTH} >= 3 AND array_contains({class_array}, {_FOLDER}), {_FOLDER}, NULL)"
    folder_counts = (
        files.selectExpr(
            f"{extract_collection('filepath')} AS collection",
            f"{label} AS label",
            f"{_DEPTH} AS depth",
        )
        .groupBy("collection", "label")
        .agg(
            F.expr(
                "struct(count_if(depth = 3) AS direct, count_if(depth > 3) AS nested) AS files"
            )
        )
    )
    per_collection = folder_counts.groupBy("collection").agg(
        F.expr(
            "map_from_entries(collect_list(struct(label, files)) FILTER (WHERE label IS NOT NULL)) AS found"
        )
    )
    return per_collection.selectExpr(
        "*", f"explode({class_array}) AS label"
    ).selectExpr(
        "collection",
        "label",
        "map_contains_key(found, label) AS folder_found",
        "coalesce(found[label].direct, 0) AS direct_files",
        "coalesce(found[label].nested, 0) AS nested_files",
    )


def filter_image_files(files: DataFrame) -> DataFrame:
    """Keep files with an image extension, in any folder, and add their filename and lower-case extension."""
    return files.where(is_image("filepath")).selectExpr(
        "*",
        f"{extract_filename('filepath')} AS filename",
        f"{image_extension('filepath')} AS extension",
    )


def decode(files: DataFrame, *, with_pixels: bool = False) -> DataFrame:
    """Replace ``content`` with a ``status`` and a decoded ``image`` struct. Corrupt files never fail the job.

    ``status`` is ``missing_or_empty``, ``decode_failed`` or ``ok``; ``image`` is null unless the status is ``ok``.
    """
    image = decode_image(files.sparkSession, "content", with_pixels=with_pixels)
    return compute_once(with_content(files), "image", image).selectExpr(
        "* EXCEPT (content)",
        """CASE WHEN image IS NOT NULL THEN 'ok'
                WHEN length(content) > 0 THEN 'decode_failed'
                ELSE 'missing_or_empty' END AS status""",
    )


def to_rgb(files: DataFrame) -> DataFrame:
    """Decode files to 8-bit RGB with per-channel means, dropping any that cannot be decoded."""
    means = [
        f"image.channel_means[{i}] AS mean_{colour}"
        for i, colour in enumerate(("red", "green", "blue"))
    ]
    decoded = decode(files, with_pixels=True).where("image IS NOT NULL")
    return decoded.selectExpr(
        "filepath", "image.height", "image.width", "image.rgb", *means
    )


def _class_array(classes: Classes) -> str:
    return f"cast(array({string_literals(classes)}) AS array<string>)"


def _in_class_folder(classes: Classes) -> str:
    return f"({_DEPTH} = 3 AND array_contains({_class_array(classes)}, {_FOLDER}))"
