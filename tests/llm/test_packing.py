from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from posewright.llm import packing, queries
from posewright.llm.batches import RaggedArray
from posewright.llm.packing_plan import SubsetSumIndex, plan_sequences
from posewright.llm.vocabulary import WordCache, read_tokenizer
from posewright.runtime import shaping
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    table,
    with_conflicting_columns,
)

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer(queries.PACKING_TOKENIZER))


def expected_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def validate_sequences(packed_rows, capacity) -> dict[int, list]:
    """Group pieces by sequence ID, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_with_at_most_one_half_empty_sequence(histogram):
    patterns = plan_sequences(histogram, 40)
    used_counts = Counter()
    for pattern in patterns:
        assert 0 <= pattern.gap == 40 - sum(pattern.lengths)
        for length in pattern.lengths:
            used_counts[length] += pattern.repeats
    assert used_counts == histogram
    assert sum(pattern.repeats for pattern in patterns if pattern.gap >= 20) <= 1


def brute_force_min_sequences(
    lengths: list[int], capacity: int, gaps: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences needed by trying every piece in every sequence."""
    if not lengths:
        return len(gaps)
    first, *rest = lengths
    candidates = {
        (*gaps[:i], gap - first, *gaps[i + 1 :])
        for i, gap in enumerate((*gaps, capacity))
    }
    return min(
        brute_force_min_sequences(rest, capacity, candidate)
        for candidate in candidates
        if min(candidate) >= 0
    )


def test_small_plans_are_near_optimal():
    rng = np.random.default_rng(0)
    excess_counts = Counter()
    for max_length in (10, 14, 20) * 100:
        lengths = sorted(rng.integers(3, max_length + 1, 8).tolist(), reverse=True)
        num_sequences = sum(
            pattern.repeats for pattern in plan_sequences(Counter(lengths), 20)
        )
        excess_counts[num_sequences - brute_force_min_sequences(lengths, 20)] += 1
    assert (
        set(excess_counts) <= {0, 1}
        and excess_counts[0] >= 0.97 * excess_counts.total()
    )


def test_exact_complements_outperform_best_fit():
    # Best-fit packing alone would pair the two 4s and need three sequences.
    assert plan_sequences({4: 2, 3: 4}, 10) == [(0, (4, 3, 3), 2)]


def test_take_complement_uses_only_available_pieces():
    index = SubsetSumIndex({3: 2, 4: 1, 9: 1}, 20)
    assert index.take_complement(8) == []
    assert index.take_complement(9) == [9]
    assert index.take_complement(9) == []
    assert sorted(index.take_complement(10)) == [3, 3, 4]
    assert not index.available.any()


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        plan_sequences({9: 1}, 8)


def test_query_matches_reference_tokenizer_and_packs_efficiently(spark, data_dir):
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    pieces = list(
        expected_pieces(
            [tuple(row.values()) for row in table(data_dir, "documents")], 2048
        )
    )
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert len(validate_sequences(packed_rows, 2048)) <= 1.005 * math.ceil(
        sum(piece[3] for piece in pieces) / 2048
    )


def test_packing_and_assembly_preserve_tokens_of_edge_case_rows(spark):
    pieces = packing.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        queries.PACKING_TOKENIZER,
        64,
        0,
    )
    packed_df = packing.pack_pieces(
        pieces.selectExpr("*", "1 AS offset", "2 AS row", "3 AS bucket"), 64
    )
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(
        expected_pieces(EDGE_CASE_DOCUMENTS, 64)
    )
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in parts)
        for sequence_id, parts in validate_sequences(packed_rows, 64).items()
    }


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, 1 + id % 50) AS length"
    )
    assert sort_rows(packing.pack_pieces(pieces, 50)) == sort_rows(
        packing.pack_pieces(pieces.repartition(3), 50)
    )


@pytest.mark.parametrize(
    "content", ["0", "id"], ids=["repeats of one row", "rows without an id"]
)
def test_skewed_doc_id_is_distributed_across_tasks(spark, monkeypatch, content):
    monkeypatch.setattr(packing, "TOKENS_PER_BUCKET", 140)
    lookups = []
    original_first_ranks = packing._first_ranks
    monkeypatch.setattr(
        packing,
        "_first_ranks",
        lambda *args: lookups.append(original_first_ranks(*args)) or lookups[-1],
    )
    pieces = spark.range(3000).selectExpr(
        *(
            "if(id % 3 = 0, NULL, id) AS doc_id",
            "0 AS piece",
            "if(id % 3 = 0, 7, 1 + id % 50) AS length",
        ),
        f"if(id % 3 = 0, {content}, id) AS ids",
    )
    packed_rows = packing.pack_pieces(pieces, 50).collect()
    assert lookups[-1].totals["most_tokens"] <= packing.CROWDED * 140
    assert sort_rows(row[:4] for row in packed_rows) == sort_rows(
        pieces
    ) and validate_sequences(packed_rows, 50)

    monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(shaping, "ROWS_PER_SALT", 100)
    assert sort_rows(packing.pack_pieces(pieces.repartition(3), 50)) == sort_rows(
        packed_rows
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.pack_pieces(
            queries.checksummed_pieces(create_documents_df(spark, [])), 2048
        ).collect()
        == []
    )


def test_context_dependent_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.COUNTING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    encoded = packing._make_encoder(tokenizer.to_str())(
        RaggedArray.of_bytes(["three short words"])
    )
    assert encoded.values.tolist() == tokenizer.encode("three short words").ids


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
@pytest.mark.parametrize(
    "extra", [[], ["^", " ^", " ^ "]], ids=["plain", "with the divider"]
)
def test_word_cache_matches_reference_tokenizer(name, extra):
    tokenizer_json = read_tokenizer(name)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = packing._make_encoder(tokenizer_json)
    fragments = [
        *" \n\t  \x1f.,!'aZé́Σ日😀7",
        "  ",
        "'re",
        "word",
        "<|endoftext|>",
        *extra,
    ]
    indices = np.random.default_rng(len(extra)).integers(len(fragments), size=(400, 30))
    texts = ["".join(fragments[i] for i in row) for row in indices]
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert isinstance(encode, WordCache)
    assert [ids.tolist() for ids in encode(RaggedArray.of_bytes(texts))] == expected
