from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from posewright.llm import components, golay, queries, simhash
from posewright.runtime import shaping
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    create_documents_df,
    table,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = defaultdict(frozenset)
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b] | {a, b}
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_close_pairs(fingerprints: np.ndarray, max_distance: int):
    return np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    ).tolist()


def brute_force_clusters(rows) -> list[tuple]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    return sort_rows(
        (
            rows[member][0],
            fingerprints[member],
            min((rows[m][0] for m in cluster if rows[m][0] is not None), default=None),
        )
        for cluster in find_connected_components(
            find_close_pairs(np.array(fingerprints, np.uint64), 2)
        )
        for member in cluster
    )


def flip_random_bits(
    fingerprints: np.ndarray, num_bits: int, rng, num_candidates: int = 64
) -> np.ndarray:
    bit_positions = 63 - np.argsort(rng.random((len(fingerprints), num_candidates)))[
        :, :num_bits
    ] * (64 // num_candidates)
    return fingerprints ^ (1 << bit_positions).sum(axis=1)


def test_golay_code_is_perfect():
    decoded = golay.decode(np.arange(1 << golay.WORD_BITS))
    assert set(np.bincount(decoded)) == {2048}
    assert np.bitwise_count(np.flatnonzero(decoded == 0)).max() == 3


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    perturbed = flip_random_bits(fingerprints, distance, rng)
    keys_by_fingerprint = defaultdict(set)
    for key, fp in zip(
        *golay.fuzzy_keys(np.concatenate([fingerprints, perturbed]), distance)
    ):
        keys_by_fingerprint[fp].add(key)
    assert all(
        keys_by_fingerprint[a] & keys_by_fingerprint[b]
        for a, b in zip(fingerprints, perturbed)
    )
    assert max(map(len, keys_by_fingerprint.values())) <= (16 if distance <= 2 else 33)


def test_query_matches_brute_force_clustering(spark, data_dir):
    actual = queries.near_duplicate_groups(spark, data_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    expected = brute_force_clusters(
        [tuple(row.values()) for row in table(data_dir, "documents")]
    )
    assert (
        sort_rows(
            (doc_id, int(hex_digest, 16), component)
            for doc_id, hex_digest, component in actual
        )
        == expected
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_hot_keys_preserve_connected_components(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "CROWDED", 4)
    rng = np.random.default_rng(5)
    centers = np.repeat(rng.integers(-(2**63), 2**63, 3), 500)
    fingerprints = np.unique(
        np.concatenate(
            [
                flip_random_bits(centers, 4, rng, 32),
                flip_random_bits(centers[::5], 5, rng, 32),
            ]
        )
    )
    edges_df = simhash.build_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), distance
    )
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in find_close_pairs(fingerprints, distance)
        if a < b
    ]
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        expected
    )


def test_connected_components_of_chains_and_stars_spanning_many_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    nodes = np.random.default_rng(6).permutation(1000).tolist()
    edges = [(nodes[n], nodes[n + 1]) for n in range(400) if n % 150] + [
        (nodes[500], leaf) for leaf in nodes[501:]
    ]
    roots = components.connected_components(
        spark.createDataFrame(edges, "low long, high long")
    ).table.collect()
    assert find_connected_components(roots) == find_connected_components(edges)
    assert len({root for _, root in roots}) == len(find_connected_components(edges))


def test_edge_case_rows_match_brute_force_clustering(spark):
    actual = simhash.simhash_groups(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    ).collect()
    assert sort_rows(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in actual
    ) == brute_force_clusters(EDGE_CASE_DOCUMENTS)


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(shaping, "ROWS_PER_SALT", 1)
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
    assert sort_rows(deduplicated_df) == sort_rows(
        with_conflicting_columns(
            create_documents_df(
                spark, [EDGE_CASE_DOCUMENTS[i] for i in (0, 3, 6, 8, 9, 10, 11)]
            )
        )
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.simhash_groups(create_documents_df(spark, [])).collect() == []
