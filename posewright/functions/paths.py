"""SQL expressions for parsing ``collection/label/filename`` paths. Nothing is trimmed, decoded or normalised."""

from __future__ import annotations

from posewright.functions.sql import text

# Image file extensions, matched case-insensitively.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")


def extract_collection(path: str) -> str:
    return f"substring_index({path}, '/', 1)"


def extract_filename(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def is_image(path: str) -> str:
    return _has_extension(path, "|".join(IMAGE_EXTENSIONS))


def image_extension(path: str) -> str:
    """Return the lowercase image extension, or null for non-image files."""
    cases = " ".join(
        f"WHEN {_has_extension(path, extension)} THEN '{extension}'"
        for extension in IMAGE_EXTENSIONS
    )
    return f"CASE {cases} END"


def _has_extension(path: str, extension_pattern: str) -> str:
    pattern = text(rf"(?i)\.(?:{extension_pattern})\z")
    return f"({path} RLIKE {pattern})"
