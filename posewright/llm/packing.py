"""Packs tokenized documents into fixed-length training sequences, splitting only documents that are too long.

Only the histogram of piece lengths (at most ``capacity`` counts) is collected to the driver. ``packing_plan`` turns it
into slots, and each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from posewright.llm.batches import (
    RaggedArray,
    iter_batch_slices,
    ragged_arange,
    prepare_workers,
    to_struct_array,
)
from posewright.llm.packing_plan import PackingPattern, plan_sequences
from posewright.llm.vocabulary import WordCache, read_tokenizer
from posewright.llm.workers import get_or_create_state
from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize_columns

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pieces of the same length are ranked in buckets of about this many tokens, using at least MIN_BUCKETS buckets.
TOKENS_PER_BUCKET = 1 << 19
MIN_BUCKETS = 32
# Skew threshold: buckets above this multiple of the target size are split. Only duplicate rows cause such skew.
CROWDED = 4
WORDS_PER_TEXT = 64

# A rare word that encodes to a single token in common vocabularies.
_WORD_SEPARATOR = " ^"
# Detects tokenizers that use cross-word context: they encode this text differently as a whole than word by word.
_PROBE_TEXT = "One, two;  three.\n\n Four's 12 3456!\tÜber 7.5: a?\r\nb"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian uint32 token ids packed
    into a binary value). Null or empty text produces one piece containing ``end_id``, and duplicate rows produce
    duplicate pieces. Special tokens are never added, but are recognised if they appear in the text. Other columns
    are ignored, regardless of name, and empty input produces no pieces.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, and each tokenizer thread would hold additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = get_or_create_state(
            definition.value, partial(_make_encoder, definition.value)
        )
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    encode(RaggedArray.of_bytes(batch["text"][rows])),
                    capacity,
                    end_id,
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and a contiguous ``offset``, overwriting those columns if present.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; other columns are passed through. Every
    row is packed, including duplicates. Pieces of equal length are ordered by a hash of all their columns, so the
    result does not depend on row order or partitioning. Neither a hot ``doc_id`` (including null) nor a heavily
    duplicated row causes task skew. Empty input produces no sequences.
    """
    select_exprs = (
        "length",
        "struct(*) AS row",
        "xxhash64(*) AS hash",
        "monotonically_increasing_id() AS place",
    )
    pieces = materialize_columns(
        pieces.drop("sequence_id", "offset").selectExpr(*select_exprs),
        compression="zstd",
    )
    histogram = dict(
        pieces.groupBy(F.coalesce("length", F.lit(0))).count().take(capacity + 1)
    )
    find_slot = _make_slot_lookup(pieces, plan_sequences(histogram, capacity))

    bucketed_df, bucket_lookup = _assign_buckets(pieces, histogram, capacity)
    bucket_window = Window.partitionBy(*bucket_lookup.keys).orderBy(
        "hash", "row.doc_id", "row.piece"
    )
    rank = F.col("first_rank") + F.row_number().over(bucket_window) - 1
    ranked_df = bucket_lookup.attach(bucketed_df).select("row", rank.alias("rank"))
    return ranked_df.select(
        "row", find_slot("row.length", "rank").alias("slot")
    ).select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _make_encoder(definition: str) -> Callable[[RaggedArray], RaggedArray]:
    """Build a cached word-by-word encoder, falling back to whole texts if the tokenizer uses cross-word context."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[str]) -> RaggedArray:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            np.fromiter(map(len, ids), np.int64),
        )

    cached_encoder = WordCache(partial(_encode_words, encode), TOKEN_ID_DTYPE)
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    if np.array_equal(
        cached_encoder(RaggedArray.of_bytes([probe])).values, encode([probe]).values
    ):
        return cached_encoder
    return lambda texts: encode([utf8.tobytes().decode() for utf8 in texts])


def _encode_words(
    encode: Callable[[Sequence[str]], RaggedArray], words: Sequence[str]
) -> pa.Array:
    """Return the token ids of each word.

    Tokenizer overhead is mostly per text, so words whose boundaries survive concatenation are batched together.
    """
    is_batchable = np.array(
        [word[0] in string.whitespace and not word[-1].isspace() for word in words],
        bool,
    )
    batched = list(compress(words, is_batchable))
    unbatched = list(compress(words, ~is_batchable))
    encoded = pa.concat_arrays(
        [
            _encode_with_separator(encode, batched).to_binary(),
            encode(unbatched).to_binary(),
        ]
    )
    return encoded.take(np.argsort(np.argsort(~is_batchable, kind="stable")))


def _encode_with_separator(
    encode: Callable[[Sequence[str]], RaggedArray], words: Sequence[str]
) -> RaggedArray:
    """Encode words with a separator after each, then split the token ids on the separator.

    Falls back to encoding each word individually if the separator's id is ambiguous.
    """
    groups = (
        words[start : start + WORDS_PER_TEXT]
        for start in range(0, len(words), WORDS_PER_TEXT)
    )
    sep_ids = encode([_WORD_SEPARATOR]).values
    ids = encode([_WORD_SEPARATOR.join([*group, ""]) for group in groups]).values
    ends = np.flatnonzero(np.isin(ids, sep_ids))
    if len(sep_ids) != 1 or len(ends) != len(words):
        return encode(words)
    return RaggedArray.of_lengths(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    terminated = RaggedArray.of_lengths(
        np.insert(tokens.values, tokens.offsets[1:], end_id), tokens.lengths + 1
    )
    piece_counts = -(-terminated.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(terminated)), piece_counts)
    piece_indices = ragged_arange(piece_counts)
    lengths = np.minimum(
        capacity, terminated.lengths[doc_indices] - piece_indices * capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": RaggedArray.of_lengths(terminated.values, lengths)
            .to_binary()
            .cast(pa.binary()),
        }
    )


def _assign_buckets(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> tuple[DataFrame, Lookup]:
    """Return the pieces keyed into bounded-size buckets, and each bucket's ``first_rank`` within its piece length.

    Skewed buckets are split by row hash, and duplicate rows are salted by their storage position. Duplicates are
    interchangeable, so the order in which they are ranked does not affect the result.
    """
    bucket_counts = [
        max(MIN_BUCKETS, histogram.get(n, 0) * n // TOKENS_PER_BUCKET)
        for n in range(capacity + 1)
    ]
    bucketed_df = pieces.selectExpr(
        "*",
        f"pmod(hash, array({', '.join(map(str, bucket_counts))})[int(length)]) AS bucket",
    )
    bucket_lookup = _first_ranks(bucketed_df, "bucket")
    if bucket_lookup.totals["most_tokens"] <= CROWDED * TOKENS_PER_BUCKET:
        return bucketed_df, bucket_lookup

    num_salts_expr = f"ceil(count * length / {TOKENS_PER_BUCKET}) AS shares"
    skewed_df = bucket_lookup.table.selectExpr(
        *bucket_lookup.keys, "count", num_salts_expr
    ).where(F.col("shares") > CROWDED)
    bucketed_df = Lookup.of(skewed_df, bucket_lookup.keys, "count").attach(
        bucketed_df, "place", "left"
    )
    salt_exprs = (
        "nvl2(shares, hash, 0) AS repeated",
        "nvl(pmod(xxhash64(place), shares), 0) AS share",
    )
    bucketed_df = bucketed_df.selectExpr("* EXCEPT (count, shares)", *salt_exprs)
    return bucketed_df, _first_ranks(bucketed_df, "bucket", "repeated", "share")


def _first_ranks(keyed: DataFrame, *bucket: str) -> Lookup:
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(*bucket)
    ) - F.col("count")
    first_ranks_df = (
        keyed.groupBy("length", *bucket)
        .count()
        .withColumn("first_rank", preceding_count)
    )
    return Lookup.of(
        first_ranks_df,
        ["length", *bucket],
        most_tokens="coalesce(max(count * length), 0)",
    )


def _make_slot_lookup(
    pieces: DataFrame, patterns: Sequence[PackingPattern]
) -> Callable[[str, str], Column]:
    """Build a UDF that maps a piece's length and its rank within that length to its slot in the plan."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            copies = len(list(group))
            runs.append((length, copies * pattern.repeats, copies, sequence_id, offset))
            offset += copies * length
        sequence_id += pattern.repeats
    ship_python(pieces.sparkSession)
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    broadcast_lookup = pieces.sparkSession.sparkContext.broadcast(
        partial(_slots, *run_table.T)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def find_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        return broadcast_lookup.value(length.to_numpy(), rank.to_numpy())

    return find_slot


def _slots(
    lengths, sizes, copies, sequences, offsets, length: np.ndarray, rank: np.ndarray
) -> pa.Array:
    """Look up each piece's slot. The first five arguments describe runs of equal-length slots, sorted by length."""
    run_starts = np.cumsum(sizes) - sizes
    slot = run_starts[np.searchsorted(lengths, length)] + rank
    run = np.searchsorted(run_starts, slot, "right") - 1
    sequence_index, copy_index = np.divmod(slot - run_starts[run], copies[run])
    return to_struct_array(
        sequence_id=sequences[run] + sequence_index,
        offset=offsets[run] + copy_index * length,
    )
