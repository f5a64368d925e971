from __future__ import annotations

import os
import struct
import sys
import zlib

import numpy as np
import pytest

from posewright.operators import images
from tests.builders import encode_png
from tests.comparing import rows_of, collect_sorted_tuples

RNG = np.random.default_rng(0)
RGB = RNG.integers(256, size=(5, 7, 3))
GREY = RGB[..., :1]
GRADIENT_IMAGE = np.stack(
    [*np.meshgrid(np.arange(40) * 3, np.arange(24) * 4), np.full((24, 40), 90)], axis=2
)


def reencode_image(
    spark, source_png: bytes, kind: str, progressive: bool = False, raw: bool = False
) -> bytes:
    """Re-encode a PNG with Java ImageIO. If ``raw`` is set, write the channels without colour conversion."""
    jvm = spark._jvm
    image_io = jvm.javax.imageio.ImageIO
    output = jvm.java.io.ByteArrayOutputStream()
    writer = image_io.getImageWritersByFormatName(kind).next()
    stream = jvm.javax.imageio.stream.MemoryCacheImageOutputStream(output)
    write_params = jvm.javax.imageio.plugins.jpeg.JPEGImageWriteParam(None)
    write_params.setCompressionMode(2)
    write_params.setCompressionQuality(1.0)
    write_params.setProgressiveMode(int(progressive))
    writer.setOutput(stream)
    image = image_io.read(jvm.java.io.ByteArrayInputStream(source_png))
    writer.write(
        None,
        jvm.javax.imageio.IIOImage(image.getRaster() if raw else image, None, None),
        write_params,
    )
    stream.close()
    return bytes(output.toByteArray())


def jpeg(spark, source_png: bytes, **options: bool) -> bytes:
    return reencode_image(spark, source_png, "jpeg", **options)


def insert_jpeg_segment(jpeg_bytes: bytes, marker: bytes, payload: bytes) -> bytes:
    """Insert a segment after the JFIF header."""
    return (
        jpeg_bytes[:20]
        + marker
        + struct.pack(">H", len(payload) + 2)
        + payload
        + jpeg_bytes[20:]
    )


def create_images_df(spark, files: dict):
    return spark.createDataFrame(
        list(files.items()), "filepath string, content binary"
    ).coalesce(1)


def decode_images(spark, files: dict) -> dict[str, np.ndarray]:
    return {
        row["filepath"]: np.frombuffer(row["rgb"], np.uint8).reshape(
            row["height"], row["width"], 3
        )
        for row in rows_of(images.to_rgb(create_images_df(spark, files)))
    }


def test_all_png_colour_types_decode_exactly(spark):
    palette = RNG.integers(256, size=(16, 3)).astype(np.uint8)
    cases = {
        "rgb": (encode_png(RGB), RGB),
        "interlaced": (
            reencode_image(spark, encode_png(RGB), "png", progressive=True),
            RGB,
        ),
        "gamma": (encode_png(RGB, gAMA=struct.pack(">I", 100_000)), RGB),
        "colour key": (encode_png(RGB, tRNS=struct.pack(">HHH", *RGB[0, 0])), RGB),
        "rgba": (encode_png(np.dstack([RGB, 255 - GREY]), 6), RGB),
        "grey": (encode_png(GREY, 0), GREY),
        "grey with alpha": (encode_png(np.dstack([GREY, 255 - GREY]), 4), GREY),
        "two-bit grey": (encode_png(GREY % 4, 0, 2), GREY % 4 * 85),
        "two-bit grey with key": (
            encode_png(GREY % 4, 0, 2, tRNS=b"\0\1"),
            GREY % 4 * 85,
        ),
        "deep": (encode_png(RGB * 256 + 77, 2, 16), RGB),
        "deep grey": (encode_png(GREY * 256 + 77, 0, 16), GREY),
        "palette": (
            encode_png(GREY % 16, 3, 4, PLTE=palette.tobytes(), tRNS=b"\0\x80"),
            palette[GREY[..., 0] % 16],
        ),
    }
    decoded = decode_images(
        spark, {name: content for name, (content, _) in cases.items()}
    )
    assert [
        name
        for name, (_, expected) in cases.items()
        if (decoded[name] != expected).any()
    ] == []


def test_jpeg_decodes_within_tolerance_without_colour_correction(spark):
    colour_jpeg = jpeg(spark, encode_png(GRADIENT_IMAGE))
    linear_profile = bytes(
        spark._jvm.java.awt.color.ICC_Profile.getInstance(1004).getData()
    )
    decoded = decode_images(
        spark,
        {
            "colour": colour_jpeg,
            "progressive": jpeg(spark, encode_png(GRADIENT_IMAGE), progressive=True),
            "profile": insert_jpeg_segment(
                colour_jpeg, b"\xff\xe2", b"ICC_PROFILE\0\1\1" + linear_profile
            ),
            "trailing bytes": colour_jpeg + b"appended by a camera",
            "grey": jpeg(spark, encode_png(GRADIENT_IMAGE[..., :1], 0)),
        },
    )
    assert len(decoded) == 5
    for name, image in decoded.items():
        assert (
            np.abs(
                image - (GRADIENT_IMAGE[..., :1] if name == "grey" else GRADIENT_IMAGE)
            ).max()
            <= 4
        ), name


def test_decodes_cmyk_jpeg(spark):
    # CMYK JPEGs store inverted values (255 means no ink), so this is pure cyan.
    cmyk_jpeg = jpeg(
        spark, encode_png(np.full((8, 8, 4), (0, 255, 255, 255)), 6), raw=True
    )
    red, green, blue = decode_images(spark, {"cyan": cmyk_jpeg})["cyan"][0, 0]
    assert red < 30 and green > 150 and blue > 200


def test_truncated_image_fails_without_affecting_next_image(spark):
    intact_files = {
        "png": encode_png(RGB),
        "jpeg": jpeg(spark, encode_png(RGB)),
        "progressive": jpeg(spark, encode_png(RGB), progressive=True),
    }
    intact_files["interlaced"] = reencode_image(
        spark, encode_png(RGB), "png", progressive=True
    )
    trailer_sizes = {"png": 22, "interlaced": 22, "jpeg": 2, "progressive": 2}
    files = {}
    for kind, content in intact_files.items():
        for size in range(1, len(content) - trailer_sizes[kind]):
            files |= {
                f"cut {kind} {size}": content[:size],
                f"whole {kind} {size}": content,
            }
    for with_pixels in (False, True):
        statuses = dict(
            collect_sorted_tuples(
                images.decode(
                    create_images_df(spark, files), with_pixels=with_pixels
                ).drop("image")
            )
        )
        assert statuses == {
            name: "ok" if name.startswith("whole") else "decode_failed"
            for name in files
        }


def test_files_with_misleading_headers_are_skipped(spark):
    # Synthetic inputs: a tiny PNG with overwritten dimensions, and junk bytes that start like a WBMP file.
    forged_png = (
        encode_png(RGB)[:16] + struct.pack(">II", 25_000, 25_000) + encode_png(RGB)[24:]
    )
    assert decode_images(spark, {"forged": forged_png, "junk": b"\0\0\1\2junk"}) == {}


def test_very_large_valid_image_has_ok_status(spark):
    side, tiny_png = 27_000, encode_png([[0]], 0, 1)
    idat = b"IDAT" + zlib.compress(bytes(side * (1 + side // 8)), 1)
    ihdr = b"IHDR" + struct.pack(">II", side, side) + tiny_png[24:29]
    chunks = (
        (len(body) - 4).to_bytes(4) + body + zlib.crc32(body).to_bytes(4)
        for body in (ihdr, idat)
    )
    decoded_df = images.decode(
        create_images_df(
            spark, {"huge": tiny_png[:8] + b"".join(chunks) + tiny_png[-12:]}
        )
    )
    assert collect_sorted_tuples(
        decoded_df.select("status", "image.height", "image.width")
    ) == [("ok", side, side)]


def test_reads_exif_orientation_at_any_header_position(spark):
    def build_exif(orientation: int, offset: int = 8, entries_before: int = 0) -> bytes:
        entries = struct.pack(">HHII", 0x0100, 4, 1, 0) * entries_before + struct.pack(
            ">HHIHH", 0x0112, 3, 1, orientation, 0
        )
        tiff_header = struct.pack(">2sHI", b"MM", 42, offset).ljust(offset)
        return (
            b"Exif\0\0" + tiff_header + struct.pack(">H", entries_before + 1) + entries
        )

    base_jpeg = jpeg(spark, encode_png(RGB))
    rotated_jpeg = insert_jpeg_segment(base_jpeg, b"\xff\xe1", build_exif(6))
    late_exif_jpeg = insert_jpeg_segment(base_jpeg, b"\xff\xe1", build_exif(3))
    for _ in range(2):
        late_exif_jpeg = insert_jpeg_segment(late_exif_jpeg, b"\xff\xfe", bytes(60_000))
    # Synthetic inputs: the last four headers are deliberately misleading or corrupt.
    files = {
        "late": (late_exif_jpeg, 3),
        "offset": (
            insert_jpeg_segment(base_jpeg, b"\xff\xe1", build_exif(8, offset=26)),
            8,
        ),
        "many entries": (
            insert_jpeg_segment(
                base_jpeg, b"\xff\xe1", build_exif(5, entries_before=40)
            ),
            5,
        ),
        "after other data": (
            insert_jpeg_segment(rotated_jpeg, b"\xff\xff\xe1", b"<xmp/>"),
            6,
        ),
        "inside a comment": (
            insert_jpeg_segment(base_jpeg, b"\xff\xfe", rotated_jpeg[20:60]),
            1,
        ),
        "out of range": (insert_jpeg_segment(base_jpeg, b"\xff\xe1", build_exif(9)), 1),
        "cut off": (insert_jpeg_segment(base_jpeg, b"\xff\xe1", build_exif(6)[:-5]), 1),
        "no jpeg": (encode_png(RGB, eXIf=build_exif(6)[6:]), 1),
    }
    decoded_df = images.decode(
        create_images_df(spark, {name: content for name, (content, _) in files.items()})
    )
    assert dict(
        collect_sorted_tuples(decoded_df.select("filepath", "image.orientation"))
    ) == {name: files[name][1] for name in files}
