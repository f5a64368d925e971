"""Pass a text column to NumPy code in size-bounded batches, without creating a Python object per byte or word."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from posewright.llm.workers import get_or_create_state
from posewright.runtime.shipping import ship_python

# Target batch size. Texts are never split, so a single long text can exceed it.
BATCH_BYTES = 2 << 20
# Arrow transfer size, unless overridden in the session. Both the JVM and Python hold several copies of each batch.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 * BATCH_BYTES


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls,
        rows: pa.Array | pa.ChunkedArray | Iterable[str | bytes | None],
        dtype=np.uint8,
    ) -> RaggedArray:
        """Reinterpret UTF-8 strings or binary values as rows of ``dtype``. Nulls become empty rows."""
        if isinstance(rows, pa.ChunkedArray):
            rows = rows.combine_chunks()
        rows = (
            rows.cast(pa.large_binary())
            if isinstance(rows, pa.Array)
            else pa.array(rows, pa.large_binary())
        )
        if not len(rows):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        rows = rows.fill_null(b"")
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.of_lengths(
            self.values[
                np.repeat(self.offsets[rows], lengths) + ragged_arange(lengths)
            ],
            lengths,
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """Filter the values by the boolean mask ``keep``, preserving the number of rows."""
        return RaggedArray(
            self.values[keep],
            self.offsets - np.searchsorted(np.flatnonzero(~keep), self.offsets),
        )

    def windows(self, length: int, stride: int, pad_value: int) -> RaggedArray:
        """Cover each row with the fewest sliding windows, ``stride`` apart. The values become a matrix of windows."""
        window_counts = np.where(
            self.lengths > 0, 1 + np.maximum(-((length - self.lengths) // stride), 0), 0
        )
        starts = np.repeat(self.offsets[:-1], window_counts) + stride * ragged_arange(
            window_counts
        )
        padded = np.concatenate(
            [self.values, np.full(length, pad_value, self.values.dtype)]
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, length)[starts]
        last_indices = np.cumsum(window_counts)[window_counts > 0] - 1
        valid_lengths = self.offsets[1:][window_counts > 0] - starts[last_indices]
        windows[last_indices] = np.where(
            np.arange(length) < valid_lengths[:, None], windows[last_indices], pad_value
        )
        return RaggedArray.of_lengths(windows, window_counts)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lookup_indices(vocabulary: pa.Array, distinct_values: pa.Array) -> np.ndarray:
    """Return each value's index in ``vocabulary``, or -1. Only the smaller ``distinct_values`` array is indexed."""
    value_indices = (
        pc.index_in(vocabulary, value_set=distinct_values).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(value_indices >= 0)
    positions = np.full(len(distinct_values), -1)
    positions[value_indices[matched_indices]] = matched_indices
    return positions


def is_utf8_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield one or more consecutive slices, each covering about ``BATCH_BYTES`` of ``texts``."""
    starts = RaggedArray.of_bytes(texts).offsets[:-1]
    boundaries = np.flatnonzero(np.diff(starts // BATCH_BYTES)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield slice(start, end)
        # Otherwise Arrow's memory pool would keep the worker at its peak memory usage.
        pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and limit the Arrow batch size, unless it is already configured."""
    ship_python(spark)
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """Broadcast ``compute`` with its model and return an Arrow UDF that applies it to size-bounded batches."""
    prepare_workers(spark)
    broadcast_compute = spark.sparkContext.broadcast(compute)
    state_key = uuid.uuid4().hex

    @F.arrow_udf(returns)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        get_or_create_state(state_key)
        return pa.concat_arrays(
            [broadcast_compute.value(texts[rows]) for rows in iter_batch_slices(texts)]
        )

    return apply_in_batches
