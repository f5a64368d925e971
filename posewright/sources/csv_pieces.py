"""Split large CSV files into pieces that tasks can parse independently, even with multiline fields.

Lines are grouped into chunks regardless of record boundaries. Each chunk's final quote state (inside
or outside quotes) is computed for both possible initial states. A window over those few flags then
resolves the actual initial state. If a chunk starts mid-record, its leading fragment is appended to
the chunk where that record started.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posewright.functions import csv_text
from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize_columns
from posewright.sources.files import lines_between

CHUNK_LINES = 4_096
BLOCK_BYTES = 64 << 20

# Source file path of a text scan row, with Spark's percent-encoding decoded.
CSV_PATH = "regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^file:/+', '/') AS csv_path"

_CHUNK_KEYS = ["csv_path", "chunk"]
_FILE_WINDOW = "OVER (PARTITION BY csv_path)"
_RUNNING_WINDOW = "OVER (PARTITION BY csv_path ORDER BY chunk)"
_PRECEDING_WINDOW = "OVER (PARTITION BY csv_path ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def lines_from_scan(scan_df: DataFrame) -> DataFrame:
    """Return ``(csv_path, block, value)`` for each line of a text scan; ``block`` is its split's start offset."""
    return scan_df.selectExpr(CSV_PATH, "_metadata.file_block_start AS block", "value")


def read_hidden_file_lines(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read hidden files, which Spark's scans skip, into the ``lines_from_scan`` schema. Each task reads a block."""

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in (
            block for batch in batches for block in zip(*batch.to_pydict().values())
        ):
            for lines in batched(lines_between(path, start, end), CHUNK_LINES):
                yield pa.record_batch(
                    {
                        "csv_path": [path] * len(lines),
                        "block": [start] * len(lines),
                        "value": lines,
                    }
                )

    ship_python(spark)
    blocks = [
        (path, pos, pos + BLOCK_BYTES)
        for path, size in sizes.items()
        for pos in range(0, size, BLOCK_BYTES)
    ]
    blocks_df = spark.createDataFrame(
        blocks, "csv_path string, start long, end long"
    ).repartition(len(blocks))
    lines_df = blocks_df.mapInArrow(
        read_blocks, "csv_path string, block long, value binary"
    )
    return lines_df.withColumn("value", F.col("value").cast("string"))


def split_at_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Group raw lines into ``(csv_path, piece, content)`` rows, numbered from 1 and each starting with the header."""
    chunks_df = materialize_columns(_build_chunks(lines_df))
    flags_df = chunks_df.selectExpr(
        "* EXCEPT (content, first_record)", "first_record IS NOT NULL AS has_record"
    )
    layout = Lookup.of(
        _chunk_layout(flags_df), _CHUNK_KEYS, continued="count_if(lead > 0)"
    )
    header = F.expr(
        "min_by(first_record, chunk) FILTER (WHERE first_record IS NOT NULL) AS header"
    )
    headers = Lookup.of(
        chunks_df.groupBy("csv_path").agg(header, F.expr("count(*) AS chunks")),
        ["csv_path"],
        "chunks",
    )
    joined_df = layout.attach(chunks_df.selectExpr(*_CHUNK_KEYS, "content"))
    pieces_df = headers.attach(
        joined_df.where("piece IS NOT NULL"), "chunk"
    ).selectExpr(
        *_CHUNK_KEYS,
        "piece",
        "if(after_header, header || '\\r\\n', '') || substr(content, lead + 1) AS content",
    )
    if layout.totals["continued"]:
        sorted_fragments = (
            "sort_array(collect_list((chunk, left(content, lead) AS part))).part"
        )
        tails_df = joined_df.where("owner IS NOT NULL").groupBy("csv_path", "owner")
        tails_df = tails_df.agg(F.expr(f"array_join({sorted_fragments}, '') AS tail"))
        pieces_df = Lookup.of(
            tails_df.withColumnRenamed("owner", "chunk"), _CHUNK_KEYS
        ).attach(pieces_df, how="left")
        pieces_df = pieces_df.selectExpr(
            *_CHUNK_KEYS, "piece", "concat_ws('', content, tail) AS content"
        )
    return pieces_df.drop("chunk")


def _build_chunks(lines_df: DataFrame) -> DataFrame:
    indexed_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS line")
    chunks_df = indexed_df.groupBy(
        "csv_path", F.expr(f"struct(block, line div {CHUNK_LINES} AS lines) AS chunk")
    ).agg(
        F.expr(
            "array_join(sort_array(collect_list((line, value))).value, '\\n') || '\\n' AS content"
        )
    )
    content_with_open_quote = """('"' || content)"""
    return chunks_df.selectExpr(
        "*",
        "length(content) AS characters",
        f"{csv_text.first_record('content')} AS first_record",
        f"{csv_text.has_unclosed_quote('content')} AS opens",
        f"{csv_text.has_unclosed_quote(content_with_open_quote)} AS stays_open",
        f"{csv_text.first_record_length(content_with_open_quote)} - 1 AS lead_if_continued",
    )


def _chunk_layout(chunks_df: DataFrame) -> DataFrame:
    """Assign each chunk's first ``lead`` characters to chunk ``owner`` and the remainder to a ``piece``.

    A chunk resets the quote state to a known value, preserves it or flips it, so its final state is the
    last reset value with all later flips applied. ``after_header`` marks pieces that need the header prepended.
    """
    flips_df = chunks_df.selectExpr(
        "*", f"count_if(opens AND NOT stays_open) {_RUNNING_WINDOW} % 2 = 1 AS flipped"
    )
    last_reset = (
        f"last(if(opens = stays_open, opens != flipped, NULL), true) {_RUNNING_WINDOW}"
    )
    states_df = flips_df.selectExpr(
        "*", f"coalesce({last_reset}, false) != flipped AS ends_inside"
    )
    offsets_df = states_df.selectExpr(
        "*", f"if(lag(ends_inside) {_RUNNING_WINDOW}, lead_if_continued, 0) AS lead"
    )
    boundaries_df = offsets_df.selectExpr(
        "*",
        f"max(if(lead < characters, chunk, NULL)) {_PRECEDING_WINDOW} AS previous",
        f"max(if(lead < characters, chunk, NULL)) {_FILE_WINDOW} AS final",
        f"max_by(ends_inside, chunk) {_FILE_WINDOW} AS never_closed",
        f"min(if(has_record, chunk, NULL)) {_FILE_WINDOW} AS header_chunk",
    )
    is_piece = "lead < characters AND chunk >= coalesce(header_chunk, final)"
    return boundaries_df.selectExpr(
        *_CHUNK_KEYS,
        "lead",
        # The start of an unterminated record is enough to reject the file. Drop the rest, whose size is unbounded.
        "if(lead > 0 AND NOT (never_closed AND previous = final), previous, NULL) AS owner",
        f"if({is_piece}, int(count_if({is_piece}) {_RUNNING_WINDOW}), NULL) AS piece",
        "chunk > header_chunk AS after_header",
    )
