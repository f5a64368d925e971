"""Builders for small test datasets. All images, poses, paths and corrupt files are synthetic."""

from __future__ import annotations

import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from posewright.skeleton import DEFAULT_CLASSES, FEATURES, JOINTS

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LANDMARK_TYPE = pa.struct(
    [(name, pa.float64()) for name in ("x", "y", "z", "visibility")]
)
IMAGES_SCHEMA = pa.schema(
    {"filepath": pa.string(), "modified_at": TIMESTAMP_TYPE, "content": pa.binary()}
)
DETECTIONS_SCHEMA = pa.schema(
    {
        "detection_id": pa.int64(),
        "filepath": pa.string(),
        "label": pa.string(),
        "detected_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        "poses": pa.list_(pa.list_(LANDMARK_TYPE)),
    }
)
PREDICTIONS_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "model": pa.string(),
        "sample_id": pa.int64(),
        "split": pa.string(),
        "fold": pa.int32(),
        "actual": pa.string(),
        "predicted": pa.string(),
        "scored_at": TIMESTAMP_TYPE,
    }
)


def table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def encode_png(
    pixels, colour_type: int = 2, bit_depth: int = 8, **extra_chunks: bytes
) -> bytes:
    """Encode a height x width (x channels) array as PNG. ``extra_chunks`` such as PLTE precede the pixel data."""

    def encode_chunk(tag: str, body: bytes) -> bytes:
        return (
            struct.pack(">I", len(body))
            + tag.encode()
            + body
            + struct.pack(">I", zlib.crc32(tag.encode() + body))
        )

    pixels = np.asarray(pixels)
    bits = (pixels.reshape(len(pixels), -1, 1) >> np.arange(bit_depth)[::-1]) & 1
    scanlines = b"".join(b"\0" + np.packbits(row.ravel()).tobytes() for row in bits)
    header = struct.pack(
        ">IIBBBBB", pixels.shape[1], pixels.shape[0], bit_depth, colour_type, 0, 0, 0
    )
    chunks = {
        "IHDR": header,
        **extra_chunks,
        "IDAT": zlib.compress(scanlines),
        "IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        encode_chunk(tag, body) for tag, body in chunks.items()
    )


def make_solid_png(red: int = 200, height: int = 3, width: int = 4) -> bytes:
    return encode_png(np.full((height, width, 3), (red, red // 2, red // 4)))


def make_pose(seed: int, overrides: dict | None = None) -> list:
    """Generate 33 random (x, y, z, visibility) landmarks, applying ``overrides`` by landmark index."""
    landmarks = np.random.default_rng(seed).random((33, 4)).tolist()
    return [
        (overrides or {}).get(index, tuple(landmark))
        for index, landmark in enumerate(landmarks)
    ]


def make_blobs(
    n_samples: int, classes: int = 3, width: int = 6, seed: int = 0, noise: float = 1.0
):
    """Generate features and labels with one Gaussian cluster per class."""
    y = np.arange(n_samples) % classes
    centres = np.random.default_rng(99).normal(size=(classes, width)) * 3
    return (
        centres[y]
        + np.random.default_rng(seed).normal(size=(n_samples, width)) * noise,
        y,
    )


def samples(spark, x, labels, **columns):
    features = pa.array(np.asarray(x).tolist(), pa.list_(pa.float64()))
    arrow_table = pa.table(
        {
            "id": np.arange(len(x)),
            "label": list(labels),
            **columns,
            "features": features,
        }
    )
    return spark.createDataFrame(arrow_table)


def make_edge_case_images() -> list[tuple]:
    valid_png = make_solid_png()
    files = {
        "a/tree/1.png": valid_png,
        "a/tree/same bytes.JPG": valid_png,
        'a/tree/_take 2, "best".jpeg': valid_png,
        "a/tree/.png": valid_png,
        "a/plank/練習 🧘\\.png": valid_png,
        "a/plank/nobody.png": valid_png,
        "a/plank/never detected.png": valid_png,
        "a/plank/cut.png": valid_png[:-25],
        "a/plank/page.jpg": b"<html>",
        "a/plank/empty.jpg": b"",
        "b/downdog/unreadable.jpg": None,
        "b/downdog/line\nbreak.png": valid_png,
        "b/downdog/notes.txt": b"notes",
        "b/downdog/space.png ": valid_png,
        "b/downdog/newline.png\n": valid_png,
        "b/downdog/old/deep.png": valid_png,
        "b/Tree/case.png": valid_png,
        "b/plank /blank.png": valid_png,
        "b/direct.png": valid_png,
        "c/tree": valid_png,
        "/goddess/rootless.png": valid_png,
        "loose_png": valid_png,
    }
    return [
        (path, day(7 * index), content)
        for index, (path, content) in enumerate(files.items())
    ]


def make_edge_case_detections() -> list[tuple]:
    point = (0.5, 0.5, 0.25, 1.0)
    collinear = {11: (0.1, 0.1, 0, 1), 13: (0.2, 0.2, 0, 1), 15: (0.7, 0.7, 0, 1)}
    coincident = {12: point, 14: point, 16: (0.25, 0.25, 0, 1)}
    invalid = {0: None, 13: (INF, 0.5, -INF, NAN), 26: (0.5, None, None, None)}
    rows = [
        (1, "a/tree/1.png", "tree", day(40), day(40), [make_pose(1)]),
        (2, "a/tree/1.png", "tree", day(3), day(70), [make_pose(2)]),
        (3, "a/tree/same bytes.JPG", "tree", day(5), day(5), []),
        (
            4,
            "a/tree/same bytes.JPG",
            None,
            day(5),
            day(35),
            [make_pose(4, collinear | coincident), make_pose(5)],
        ),
        (5, 'a/tree/_take 2, "best".jpeg', "Tree", day(0.999), day(1), [[point] * 33]),
        (
            6,
            "a/tree/.png",
            "tree",
            day(1),
            day(30.999),
            [make_pose(6, {23: (NAN, 0.5, 0, 1)})],
        ),
        (7, "a/plank/練習 🧘\\.png", "plank", day(9), day(31), [make_pose(7, invalid)]),
        (8, "a/plank/nobody.png", "plank", day(2), day(2), [make_pose(8)]),
        (9, "a/plank/nobody.png", "plank", day(33), day(33), None),
        (10, "a/plank/nobody.png", "plank", day(20), day(80), [make_pose(10)]),
        (11, "a/plank/cut.png", "plank", day(9), day(9), [make_pose(11)]),
        (12, "b/downdog/line\nbreak.png", "downdog", day(9), day(9), [[None] * 33]),
        (13, "gone.png", "plank", day(9), day(9), [make_pose(13)]),
        (
            14,
            "/goddess/rootless.png",
            "goddess",
            day(9),
            day(9),
            [make_pose(14)[:20], make_pose(14)],
        ),
        (15, "b/direct.png", None, day(9), day(9), [None]),
        (16, "b/Tree/case.png", None, day(9), day(9), [[]]),
    ]
    return rows + rows[::3]


def make_edge_case_predictions() -> list[tuple]:
    rng = np.random.default_rng(3)
    classes = ["tree", "Tree", "plank", "accuracy", None]
    rows = []
    for run_id, models, size in (
        (1, ["SVM", "RandomForest", "Boost"], 90),
        (2, ["RandomForest"], 9),
        (3, ["SVM"], 2),
    ):
        for sample_id in range(size):
            split = ("cv", "cv", "valid", "test")[sample_id % 4]
            fold = sample_id % 5 if split == "cv" and sample_id != 8 else None
            actual = classes[rng.integers(5)]
            for model in models:
                predicted = (
                    actual
                    if rng.random() < 0.5
                    else [*classes, "never true"][rng.integers(6)]
                )
                rows.append(
                    (
                        run_id,
                        model,
                        sample_id,
                        split,
                        fold,
                        actual,
                        predicted,
                        day(sample_id / 20),
                    )
                )
    rows += [
        (4, model, 1, "valid", None, "tree", "tree", day(1))
        for model in ("b", "RandomForest", "B", "SVM")
    ]
    rows += [
        (5, "SVM", 1, "test", None, None, "tree", day(1)),
        (5, "SVM", 2, "cv", 0, "tree", None, day(1)),
    ]
    return rows + rows[::7]


def make_edge_case_features() -> pa.Table:
    rng = np.random.default_rng(4)
    labels = (
        ["tree"] * 21
        + ["Tree"] * 9
        + [" plank"] * 9
        + ["🧘"] * 8
        + ["ｚ"] * 8
        + [None] * 5
    )
    values = rng.normal(size=(len(labels), len(FEATURES)))
    values[rng.random(values.shape) < 0.05] = NAN
    values[:, 3], values[-1, 3] = 0.1, 7.0
    values[:-5, 7] = NAN
    values[:, -1] = 1e6 + values[:, -1]
    values[4], values[6] = NAN, values[5]
    names = [
        "NA",
        " padded ",
        'take 1, "best"',
        "back\\slash",
        "#hash",
        "a\nb",
        "a\r\nb",
        "a\rb",
        '"',
        "séance",
    ]
    filenames = [names[row % len(names)] for row in range(len(labels))]
    paths = [
        f"{'only gaps' if row == 4 else 'abc'[row % 3]}/{row}/{name}"
        for row, name in enumerate(filenames)
    ]
    null_mask = np.isnan(values) & (rng.random(values.shape) < 0.5)
    feature_columns = {
        name: pa.array(values[:, j], mask=null_mask[:, j])
        for j, name in enumerate(FEATURES)
    }
    return pa.table(
        {"filepath": ["no slash", *paths[1:]], "filename": filenames, "label": labels}
        | feature_columns
    )


def write_edge_case_tables(data_dir: Path) -> None:
    joints = JOINTS | {"tail's tip": 40}
    tables = {
        "pose_classes": pa.table(
            {
                "label": DEFAULT_CLASSES[::-1],
                "class_position": pa.array(range(5)[::-1], "int32"),
            }
        ),
        "body_joints": pa.table(
            {"joint_name": list(joints), "landmark": pa.array(joints.values(), "int32")}
        ),
        "image_files": table(make_edge_case_images(), IMAGES_SCHEMA),
        "pose_detections": table(make_edge_case_detections(), DETECTIONS_SCHEMA),
        "model_predictions": table(make_edge_case_predictions(), PREDICTIONS_SCHEMA),
        "pose_features": make_edge_case_features(),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
