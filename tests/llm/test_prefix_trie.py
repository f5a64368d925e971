"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from posewright.llm import prefix_trie, radix_tree
from posewright.runtime import shaping
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def reference_trie_stats(rows, turnless=()) -> tuple[list[tuple], list[tuple]]:
    """Return ``NODE_STAT_COLUMNS`` per node, and each conversation ID with its end node's minimum member ID and depth."""
    turns_by_conv = {conv_id: [] for conv_id in turnless}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv.setdefault(conv_id, []).append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    turns_by_conv = {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in turns_by_conv.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])

    def compute_node_stats(node: tuple) -> tuple:
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        word_counts = {
            prefix: len(re.findall(prefix_trie.WORD_PATTERN, prefix[-1][1]))
            for prefix in subtree
            if prefix
        }
        return (
            *(
                min(members[node]),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(members[node]),
            ),
            *(
                sum(turns_by_conv[conv_id] == node for conv_id in members[node]),
                len(children[node]),
            ),
            sum(not children[prefix] for prefix in subtree),
            sum(
                (len(members[prefix]) - 1) * count
                for prefix, count in word_counts.items()
            ),
        )

    end_nodes = [
        (conv_id, min(members[turns]), len(turns))
        for conv_id, turns in turns_by_conv.items()
    ]
    return sort_rows(map(compute_node_stats, list(members))), sort_rows(end_nodes)


def collect_trie_stats(trie: prefix_trie.PrefixTrie) -> tuple[list[tuple], list[tuple]]:
    end_nodes = trie.ends.join(
        trie.nodes.selectExpr("node_id", "conv_id AS smallest", "depth"), "node_id"
    )
    return sort_rows(trie.nodes.select(*NODE_STAT_COLUMNS)), sort_rows(
        end_nodes.select("conv_id", "smallest", "depth")
    )


def generate_conversations(count: int, seed: int) -> list[tuple]:
    """Generate conversations: about a third are duplicates, a third share a first turn, and the rest often branch or end early."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(-count, 5 * count), count):
        texts = [
            generate_text(rng.randint(0, 2), rng.randrange(3))
            for _ in range(rng.randint(1, 6))
        ]
        texts = rng.choice(
            [["hello there", "hi", "bye"], ["hello there", str(conv_id), *texts], texts]
        )
        rows += [
            (conv_id, 2 * turn, "ua"[turn % 2], text) for turn, text in enumerate(texts)
        ]
    rng.shuffle(rows)
    return rows


@given(st.lists(st.binary(max_size=3) | st.text("ab", max_size=8).map(str.encode)))
def test_radix_tree_yields_sorted_keys_and_is_path_compressed(keys):
    tree = radix_tree.Node()
    path = bytearray()
    visited_keys = []
    for key in keys:
        tree.insert(key).value = key
    for start, node in tree.walk():
        path[start:] = node.prefix
        assert node is tree or node.value is not None or len(node.layout) > 1
        if node.value is not None:
            assert node.value == path
            visited_keys.append(node.value)
    assert visited_keys == sorted(set(keys))


def test_node_grows_through_all_four_layouts():
    tree = radix_tree.Node()
    insertion_order = random.Random(0).sample(range(256), 256)
    capacities = []
    for count, byte in enumerate(insertion_order, 1):
        tree.insert(bytes([byte, 7])).value = byte
        capacities.append(tree.layout.capacity)
        assert [child.value for child in tree.layout.in_order()] == sorted(
            insertion_order[:count]
        )
        assert all(
            tree.insert(bytes([inserted, 7])).value == inserted
            for inserted in insertion_order[:count]
        )
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208


@pytest.mark.parametrize(
    ("keys_per_run", "bytes_per_run"), [(16_384, 2 << 20), (12, 2 << 20), (16_384, 900)]
)
def test_trie_matches_reference_regardless_of_key_partitioning(
    spark, monkeypatch, keys_per_run, bytes_per_run
):
    monkeypatch.setattr(prefix_trie, "KEYS_PER_RUN", keys_per_run)
    monkeypatch.setattr(prefix_trie, "BYTES_PER_RUN", bytes_per_run)
    if keys_per_run == 12:
        monkeypatch.setattr(shaping, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(shaping, "ROWS_PER_SALT", 10)
    rows = generate_conversations(300, seed=keys_per_run + bytes_per_run)
    assert collect_trie_stats(
        prefix_trie.build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA))
    ) == reference_trie_stats(rows)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(60_000, 1)
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "bot", "z"),
        ],
        *[
            (2, -5, "", ""),
            (2, 1, "bot", "z"),
            (2, 2, "user", "a"),
            (2, 2, "user", "a"),
        ],
        *[(3, 0, "a:", "b"), (4, 0, "a", ":b"), (None, 0, "user", "nobody's")],
        *[
            (5, 0, "user", long_text + " é"),
            (5, 0, "user", long_text + " z"),
            (2**62, 0, "user", long_text + " z"),
        ],
    ]
    conversations = spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id long")
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS key", "2 AS tie", "3 AS turn_id")
    assert collect_trie_stats(
        prefix_trie.build_prefix_trie(turns, conversations)
    ) == reference_trie_stats(rows, turnless=[0])


def test_empty_input_returns_empty_trie(spark):
    trie = prefix_trie.build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA))
    assert (
        trie.nodes.count(),
        trie.ends.count(),
        prefix_trie.member_digests(trie.ends).count(),
    ) == (0, 0, 0)


def test_large_group_digest_covers_all_members_in_numeric_order(spark):
    ids = range(-200_000, 900_000, 37)
    ids_df = spark.range(ids.start, ids.stop, ids.step)
    end_nodes = ids_df.selectExpr(
        "id AS conv_id", "binary(string(id % 5 = 0)) AS node_id"
    )
    expected = {
        str(is_multiple_of_5)
        .lower()
        .encode(): ",".join(
            str(conv_id) for conv_id in ids if (conv_id % 5 == 0) == is_multiple_of_5
        )
        for is_multiple_of_5 in (True, False)
    }
    actual = dict(prefix_trie.member_digests(end_nodes).collect())
    assert actual == {
        node_id: hashlib.sha256(joined_ids.encode()).hexdigest()
        for node_id, joined_ids in expected.items()
    }
