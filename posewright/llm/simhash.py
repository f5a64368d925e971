"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy join keys.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact duplicates add no matching cost.
Distinct fingerprints are joined on their keys and verified by Hamming distance, and only spanning edges are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from posewright.llm import golay
from posewright.llm.batches import RaggedArray, make_text_udf
from posewright.llm.components import connected_components, find_local_components
from posewright.runtime.shaping import Lookup
from posewright.runtime.shipping import ship_python
from posewright.runtime.storage import materialize

HASH_SEED = 42
SHINGLES_PER_STEP = 1 << 15
# Skew threshold: a join key with more fingerprints than this is split into finer keys without losing any edges.
CROWDED = 128


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in the XXH64
    hash of more than half of the full text's shingles, including duplicates; a tie gives 0. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0. Documents are
    connected if their Hamming distance is at most ``max_distance`` (0 to 8). ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if every ID in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", _fingerprint_column(docs, shingle_words))
    )
    representatives = _find_group_representatives(
        fingerprints, F.col("doc_id"), max_distance
    )
    joined = representatives.attach(fingerprints, "doc_id", "left")
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each ``simhash_groups`` group.

    Null IDs sort last, and ties are broken by text hash. Exactly one row is kept per group, even if rows are identical.
    """
    key_cols = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    fingerprints = materialize(
        docs.select(*key_cols, _fingerprint_column(docs, shingle_words))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    grouped = _find_group_representatives(fingerprints, sort_key, max_distance).attach(
        fingerprints, "doc_id, text_hash"
    )
    is_representative = F.bool_or(sort_key.eqNullSafe(F.col("leader"))).alias("leads")
    duplicates = grouped.groupBy("doc_id", "text_hash").agg(
        is_representative, F.count("*").alias("rows")
    )
    duplicates = Lookup.of(
        duplicates.where("NOT leads OR rows > 1"),
        ["doc_id", "text_hash"],
        "rows",
        tied="count_if(leads)",
    )

    flagged = duplicates.attach(
        docs.select(*key_cols, F.struct("*").alias("row")),
        "spark_partition_id()",
        "left",
    )
    deduplicated = flagged.where("leads IS NULL")
    if duplicates.totals["tied"]:
        deduplicated = deduplicated.unionByName(
            flagged.where("leads").dropDuplicates(["doc_id", "text_hash"])
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``low``, ``high``) between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    ship_python(fingerprints.sparkSession)
    segment_combinations = golay.segment_combinations(max_distance)
    keyed = fingerprints.select("fingerprint").mapInArrow(
        partial(_emit_fuzzy_keys, max_distance), "key long, fingerprint long"
    )
    keyed = materialize(keyed)
    skewed_keys = Lookup.of(
        keyed.groupBy("key").count().where(f"count > {CROWDED}"),
        ["key"],
        "count",
        n="count(*)",
    )
    if skewed_keys.totals["n"]:
        flagged = skewed_keys.attach(keyed, "fingerprint", "left")
        skewed_fingerprints = (
            flagged.where("count IS NOT NULL").select("fingerprint").distinct()
        )
        keyed = (
            flagged.where("count IS NULL")
            .drop("count")
            .unionByName(_build_exact_keys(skewed_fingerprints, segment_combinations))
        )
    return (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_emit_verified_edges, max_distance), "low long, high long")
    )


def _find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> Lookup:
    """Map each fingerprint in a multi-row group to the group's minimum ``sort_key``, returned as ``leader``."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct)
    roots = connected_components(build_fingerprint_edges(distinct, max_distance))
    with_roots = roots.attach(
        distinct.withColumn("node", F.col("fingerprint")), how="left"
    )
    by_root = with_roots.where("root IS NOT NULL").groupBy("root")
    representatives = Lookup.of(
        by_root.agg(F.min("first").alias("leader"), F.count("*").alias("nodes")),
        ["root"],
        "nodes",
    )
    duplicates = with_roots.where("root IS NOT NULL OR copies > 1").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    joined = representatives.attach(duplicates, "fingerprint", "left")
    return Lookup.of(
        joined.select(
            "fingerprint", "copies", F.coalesce("leader", "first").alias("leader")
        ),
        ["fingerprint"],
        "copies",
    )


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    return make_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )("text").alias("fingerprint")


def _compute_fingerprints(shingle_words: int, batch: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(batch), 64), bool)
    for row, utf8 in enumerate(RaggedArray.of_bytes(batch)):
        words = utf8.tobytes().lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        num_shingles = 0
        bit_counts = 0
        while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
            num_shingles += len(chunk)
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
                .astype(np.int64)
            )
        fingerprint_bits[row] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))


def _emit_fuzzy_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, fingerprints = golay.fuzzy_keys(
            batch["fingerprint"].to_numpy(), max_distance
        )
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _build_exact_keys(
    fingerprints: DataFrame, segment_combinations: list[tuple[range, ...]]
) -> DataFrame:
    """Build finer join keys from the selected bits of each fingerprint and of its one-bit neighbours.

    Unlike fuzzy keys, these preserve the bits that the Golay decoder corrects. Two fingerprints that share a skewed
    fuzzy key both get exact keys and have one in common. For distances up to two bits, at most 65 fingerprints
    share a key.
    """
    probes = []
    for segments in segment_combinations:
        bit_masks = 1 << np.concatenate(segments)
        probes += [
            f"({bit_masks.sum()}L AS chosen, {flip}L AS flip)"
            for flip in (0, *bit_masks)
        ]
    with_probes = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(probes)}))"
    )
    return with_probes.selectExpr(
        "xxhash64(chosen, (fingerprint & chosen) ^ flip) AS key", "fingerprint"
    )


def _emit_verified_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge-join key-sorted rows with themselves and yield a spanning forest of the pairs within ``max_distance``."""
    keys = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        # A key can span batches, so carry over the previous batch's rows for that key.
        carryover = np.flatnonzero(keys == batch["key"][0].as_py())
        keys = np.concatenate([keys[carryover], batch["key"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[carryover], batch["fingerprint"].to_numpy()]
        )
        rows = np.arange(len(carryover), len(keys))
        lag = 0
        low = [fingerprints[:0]]
        high = [fingerprints[:0]]
        key_starts = np.searchsorted(keys, keys)
        while len(rows := rows[rows - (lag := lag + 1) >= key_starts[rows]]):
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows - lag]).view(np.uint64)
                )
                <= max_distance
            ]
            low.append(fingerprints[matches - lag])
            high.append(fingerprints[matches])
        nodes, roots = find_local_components(np.concatenate(low), np.concatenate(high))
        nodes, roots = nodes[nodes != roots], roots[nodes != roots]
        yield pa.record_batch(
            {"low": np.minimum(nodes, roots), "high": np.maximum(nodes, roots)}
        )
