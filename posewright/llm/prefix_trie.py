"""Builds a trie over conversation turns to find shared prefixes and count the words saved by sharing them.

Each turn is encoded as a fixed-width id, and a conversation's *key* concatenates its ids. Distinct keys are sorted
and split into runs of bounded size. Each run is inserted into an adaptive radix tree, whose turn-aligned depths are
the trie's nodes. Only nodes on the paths to a run's first and last key can have members in other runs. Those two
boundary keys pass to the next level, with partial aggregates of the completed subtrees along them, until one run
remains. Conversations with a common first turn are therefore spread over as many tasks as they need, avoiding skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from posewright.llm import radix_tree
from posewright.llm.batches import prepare_workers
from posewright.runtime.shaping import Lookup
from posewright.runtime.storage import materialize, materialize_and_measure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A turn id is one big-endian number: a hash of its role and text, followed by its word count.
HASH_BYTES, COUNT_BYTES = 16, 4
TURN_BYTES = HASH_BYTES + COUNT_BYTES
# A run is full at either limit, but never below FEWEST_KEYS, so each level has fewer keys than the previous one.
KEYS_PER_RUN = 16_384
BYTES_PER_RUN = 2 << 20
FEWEST_KEYS = 4

# Rows with a ``key`` are input to the next level. All other rows are finalized nodes.
_LEVEL_SCHEMA = """
    node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, words long, n_convs long,
    n_ends long, n_children long, n_leaves long, saved_tokens long, key binary,
    tallies array<struct<depth: long, smallest: long, members: long, ends: long, children: long, leaves: long,
                         saved: long>>"""


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has one row per distinct prefix, including the empty prefix.

    - ``node_id``, ``parent_id``: hashes of the prefix and its parent, stable across tries with the same turns.
    - ``depth``, ``words``: the number of turns, and the word count of the last turn.
    - ``conv_id``, ``parent_conv_id``: the minimum conversation id with this prefix, and with the parent's.
    - ``n_convs``, ``n_ends``: the number of conversations with this prefix, and how many of them end here.
    - ``n_children``, ``n_leaves``: the number of children, and of leaves in the node's subtree.
    - ``saved_tokens``: the sum of (``n_convs`` - 1) x ``words`` over the node and its descendants.

    ``ends`` maps each conversation's ``conv_id`` to the ``node_id`` at which it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie from ``turns`` (``conv_id``, ``turn``, ``role`` and ``text``). Other columns are ignored.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as empty,
    duplicate rows count as repeated turns, and rows with a null ``conv_id`` are dropped. A ``conv_id`` found only in
    ``conversations`` has no turns and ends at the root. If there are no conversations, the trie has no nodes.

    Texts of any length are hashed in full map-side and shuffled only to break ties. Identical conversations are
    pre-aggregated before the shuffle. A single conversation's key, at 20 bytes per turn, must fit in one row.
    """
    prepare_workers(turns.sparkSession)
    keyed_df = _build_conversation_keys(turns, conversations)
    stats_sql = f"struct(length(key) div {TURN_BYTES}, min(conv_id), count(*), count(*), 0, 0, 0)"
    stats = F.expr(f"array({stats_sql})").cast(
        StructType.fromDDL(_LEVEL_SCHEMA)["tallies"].dataType
    )
    level, pending = _build_level(
        keyed_df.groupBy("key").agg(stats.alias("tallies")).repartitionByRange("key"),
        last=False,
    )
    levels = [level]
    while pending["keys"]:
        keys = level.where("key IS NOT NULL").select("key", "tallies")
        num_partitions = pending["keys"] // KEYS_PER_RUN
        keys = (
            keys.repartitionByRange(num_partitions, "key")
            if num_partitions > 1
            else keys.repartition(1)
        )
        level, pending = _build_level(
            keys, last=not _is_run_full(pending["keys"], pending["bytes"])
        )
        levels.append(level)

    first_df, *later_dfs = (
        level.where("key IS NULL").drop("key", "tallies") for level in levels
    )
    boundary_df = reduce(DataFrame.union, later_dfs, first_df.limit(0))
    parents_df = boundary_df.selectExpr(
        "node_id AS parent_id", "conv_id AS smallest", "n_children AS children"
    )
    nodes = Lookup.of(parents_df, ["parent_id"], "children").attach(
        first_df.union(boundary_df), "node_id", "left"
    )
    nodes = nodes.withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "smallest")
    ).select(first_df.columns)
    return PrefixTrie(
        nodes, keyed_df.select("conv_id", _hash(F.col("key")).alias("node_id"))
    )


def member_digests(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node_id``: the SHA-256 of its ``conv_id``s, ascending and comma-separated.

    Id ranges are sorted and serialized in parallel. Hashing is sequential, so a single task then streams a
    node's chunks in order, without holding them in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = hasher = None
        for batch in batches:
            digests = {}
            for node_id, ids in zip(*batch.to_pydict().values()):
                if node_id == current_id:
                    hasher.update(b"," + ids)
                    continue
                if current_id is not None:
                    digests[current_id] = hasher.hexdigest()
                current_id, hasher = node_id, hashlib.sha256(ids)
            if digests:
                yield pa.record_batch(
                    {"node_id": list(digests), "ends_sha256": list(digests.values())}
                )
        if current_id is not None:
            yield pa.record_batch(
                {"node_id": [current_id], "ends_sha256": [hasher.hexdigest()]}
            )

    prepare_workers(ends.sparkSession)
    serialized_ids = F.expr(
        "binary(array_join(sort_array(collect_list(conv_id)), ',')) AS ids"
    )
    chunks_df = ends.groupBy("node_id", F.shiftright("conv_id", 16).alias("piece")).agg(
        serialized_ids
    )
    sorted_df = (
        chunks_df.repartition("node_id")
        .sortWithinPartitions("node_id", "piece")
        .select("node_id", "ids")
    )
    return sorted_df.mapInArrow(hash_partition, "node_id binary, ends_sha256 string")


def _hash(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * HASH_BYTES))


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each ``conv_id`` with its ``key``, the ordered concatenation of its turn ids."""
    turns_df = turns.selectExpr(
        "bigint(conv_id)",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    word_count = F.unhex(
        F.lpad(F.hex(F.regexp_count("text", F.lit(WORD_PATTERN))), 2 * COUNT_BYTES, "0")
    )
    turn_id = F.concat(
        _hash(F.concat_ws(":", F.length("role"), "role", "text")), word_count
    )
    turns_df = turns_df.where("conv_id IS NOT NULL").withColumn("turn_id", turn_id)

    def concat_turn_ids(ranked_df: DataFrame) -> DataFrame:
        sorted_turns = F.expr(
            "sort_array(collect_list(struct(turn, tie, turn_id))) AS turns"
        )
        key_sql = (
            "unhex(array_join(transform(turns, one -> hex(one.turn_id)), '')) AS key"
        )
        return ranked_df.groupBy("conv_id").agg(sorted_turns).selectExpr("*", key_sql)

    has_ties = "exists(transform(turns, (a, n) -> n > 0 AND a.turn <=> turns[n - 1].turn AND a != turns[n - 1]), x -> x)"
    keyed_df = concat_turn_ids(turns_df.withColumn("tie", F.lit(0))).selectExpr(
        "conv_id", "key", f"{has_ties} AS tied"
    )
    keyed_df, metrics = materialize_and_measure(keyed_df, ties="count_if(tied)")
    if metrics["ties"]:
        tied_df = Lookup.of(
            keyed_df.where("tied").select("conv_id"), ["conv_id"]
        ).attach(turns_df, how="left_semi")
        rank_sql = "rank() OVER (PARTITION BY conv_id, turn ORDER BY role, text) AS tie"
        resolved_df = materialize(
            concat_turn_ids(tied_df.selectExpr("*", rank_sql)).selectExpr(
                "conv_id", "key", "true"
            )
        )
        keyed_df = keyed_df.where("NOT tied").union(resolved_df)
    if conversations is not None:
        conv_ids_df = (
            conversations.selectExpr("bigint(conv_id)")
            .where("conv_id IS NOT NULL")
            .distinct()
        )
        empty_convs_df = conv_ids_df.join(
            keyed_df.hint("merge"), "conv_id", "left_anti"
        )
        keyed_df = keyed_df.union(
            materialize(empty_convs_df.selectExpr("conv_id", "X''", "false"))
        )
    return keyed_df.drop("tied")


def _is_run_full(keys: int, size: int) -> bool:
    return keys >= FEWEST_KEYS and (keys >= KEYS_PER_RUN or size >= BYTES_PER_RUN)


def _build_level(keys: DataFrame, last: bool) -> tuple[DataFrame, dict]:
    """Build one level from range-partitioned ``keys``. Also return the count and byte size of its pending keys."""
    schema = to_arrow_schema(StructType.fromDDL(_LEVEL_SCHEMA))

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        run, size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            run.append(row)
            size += len(row["key"])
            if _is_run_full(len(run), size):
                yield run
                run, size = [], 0
        if run:
            yield run

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in split_into_runs(batches):
            tree = radix_tree.Node()
            for row in run:
                for stats in row["tallies"]:
                    node = tree.insert(row["key"][: TURN_BYTES * stats["depth"]])
                    node.value = _NodeStats(**stats).plus(node.value)
            open_keys = [] if last else sorted({run[0]["key"], run[-1]["key"]})
            yield pa.RecordBatch.from_pylist(
                list(_flatten_tree(tree, open_keys)), schema
            )

    level = keys.sortWithinPartitions("key").mapInArrow(build_trees, _LEVEL_SCHEMA)
    return materialize_and_measure(
        level, keys="count(key)", bytes="coalesce(sum(length(key)), 0)"
    )


@dataclass(slots=True)
class _NodeStats:
    """Partial aggregates for a node, from the conversations that end there and from its finalized children."""

    depth: int
    smallest: int = 2**63 - 1
    members: int = 0
    ends: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def plus(self, other: _NodeStats | None) -> _NodeStats:
        if other:
            self.smallest = min(self.smallest, other.smallest)
            self.members += other.members
            self.ends += other.ends
            self.children += other.children
            self.leaves += other.leaves
            self.saved += other.saved
        return self


class _TraversalFrame:
    """A trie node on the traversal stack. ``open_keys`` are the run's boundary keys that pass through it."""

    __slots__ = ("hash", "node_id", "words", "tally", "open_keys", "child_rows")

    def __init__(self, hasher, depth: int, words: int, open_keys: list[bytes]):
        self.hash = hasher
        self.node_id = hasher.digest()[:HASH_BYTES]
        self.words = words
        self.tally = _NodeStats(depth)
        self.open_keys = open_keys
        self.child_rows = []

    def child(self, turn_id: bytes) -> _TraversalFrame:
        hasher, depth = self.hash.copy(), self.tally.depth
        hasher.update(turn_id)
        open_keys = [
            key for key in self.open_keys if key.startswith(turn_id, TURN_BYTES * depth)
        ]
        return _TraversalFrame(
            hasher, depth + 1, int.from_bytes(turn_id[HASH_BYTES:]), open_keys
        )

    def finish(self, parent: _TraversalFrame | None) -> dict:
        """Return this node's row, merging its stats into the parent and setting its children's ``parent_conv_id``."""
        stats = self.tally
        num_leaves = stats.leaves or 1
        saved_tokens = stats.saved + (stats.members - 1) * self.words
        row = {
            "node_id": self.node_id,
            "parent_id": parent and parent.node_id,
            "depth": stats.depth,
            "conv_id": stats.smallest,
            "words": self.words,
            "n_convs": stats.members,
            "n_ends": stats.ends,
            "n_children": stats.children,
            "n_leaves": num_leaves,
            "saved_tokens": saved_tokens,
        }
        for child_row in self.child_rows:
            child_row["parent_conv_id"] = stats.smallest
        if parent:
            parent.child_rows.append(row)
            parent.tally.plus(
                _NodeStats(
                    stats.depth - 1,
                    stats.smallest,
                    stats.members,
                    0,
                    1,
                    num_leaves,
                    saved_tokens,
                )
            )
        return row


def _flatten_tree(tree: radix_tree.Node, open_keys: list[bytes]) -> Iterable[dict]:
    """Return a run's finalized nodes, plus a row for each of ``open_keys`` with the partial aggregates on its path."""
    rows = []
    pending_stats = {key: [] for key in open_keys}
    stack = [_TraversalFrame(hashlib.sha256(), 0, 0, open_keys)]
    path = bytearray()

    def unwind_to(depth: int) -> None:
        while len(stack) > depth + 1:
            frame = stack.pop()
            if not frame.open_keys:
                rows.append(frame.finish(stack[-1] if stack else None))
            elif frame.tally.members:
                pending_stats[frame.open_keys[0]].append(asdict(frame.tally))

    for start, node in tree.walk():
        unwind_to(start // TURN_BYTES)
        path[start:] = node.prefix
        # A branch inside a turn id is not a trie node, and one compressed path may span many trie nodes.
        for end in range(TURN_BYTES * len(stack), len(path) + 1, TURN_BYTES):
            stack.append(stack[-1].child(bytes(path[end - TURN_BYTES : end])))
        stack[-1].tally.plus(node.value)
    unwind_to(-1)
    return [
        *rows,
        *(
            {"key": key, "tallies": stats}
            for key, stats in pending_stats.items()
            if stats
        ),
    ]
