"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node stores its children in the smallest of four layouts that fits them. Paths are compressed: a non-branching
run of bytes is stored once, as the ``prefix`` of the node where it ends. A key may be a prefix of another key.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator


class SortedLayout:
    """Node4 and Node16 layout: parallel arrays of sorted key bytes and their children."""

    __slots__ = ("capacity", "_bytes", "_children")

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._bytes = bytearray()
        self._children = []

    def __len__(self) -> int:
        return len(self._children)

    def get(self, byte: int) -> Node | None:
        index = self._bytes.find(byte)
        return None if index < 0 else self._children[index]

    def add(self, byte: int, child: Node) -> None:
        index = bisect(self._bytes, byte)
        self._bytes.insert(index, byte)
        self._children.insert(index, child)

    def in_order(self) -> list[Node]:
        return self._children

    def larger(self) -> SortedLayout | IndexedLayout:
        return SortedLayout(16) if self.capacity == 4 else IndexedLayout()


class IndexedLayout:
    """Node48 layout: up to 48 children, with an index from byte value to 1-based child slot (0 if absent)."""

    __slots__ = ("_numbers", "_children")
    capacity = 48

    def __init__(self):
        self._numbers, self._children = bytearray(256), []

    def __len__(self) -> int:
        return len(self._children)

    def get(self, byte: int) -> Node | None:
        slot = self._numbers[byte]
        return self._children[slot - 1] if slot else None

    def add(self, byte: int, child: Node) -> None:
        self._children.append(child)
        self._numbers[byte] = len(self._children)

    def in_order(self) -> list[Node]:
        return [self._children[slot - 1] for slot in self._numbers if slot]

    def larger(self) -> DirectLayout:
        return DirectLayout()


class DirectLayout:
    """Node256 layout: children indexed directly by byte value."""

    __slots__ = ("_count", "_children")
    capacity = 256

    def __init__(self):
        self._count, self._children = 0, [None] * 256

    def __len__(self) -> int:
        return self._count

    def get(self, byte: int) -> Node | None:
        return self._children[byte]

    def add(self, byte: int, child: Node) -> None:
        self._children[byte] = child
        self._count += 1

    def in_order(self) -> list[Node]:
        return [child for child in self._children if child]


class Node:
    """A radix tree node. The root node represents the whole tree.

    ``prefix`` is the edge label from the parent. ``value`` is None unless a key ends at this node.
    """

    __slots__ = ("prefix", "value", "layout")

    def __init__(self, prefix: bytes = b"", value=None, layout=None):
        self.prefix = prefix
        self.value = value
        self.layout = layout

    def insert(self, key: bytes) -> Node:
        """Return the node for ``key``, creating it if needed."""
        node, depth = self, 0
        while True:
            if not key.startswith(node.prefix, depth):
                node._split(_common_prefix_length(node.prefix, memoryview(key)[depth:]))
            depth += len(node.prefix)
            if depth == len(key):
                return node
            node = (node.layout and node.layout.get(key[depth])) or node._adopt(
                Node(key[depth:])
            )

    def walk(self) -> Iterator[tuple[int, Node]]:
        """Yield ``(depth, node)`` in pre-order, sorted by key. ``depth`` is the byte offset of the node's prefix."""
        stack = [(0, self)]
        while stack:
            depth, node = stack.pop()
            yield depth, node
            if node.layout:
                stack += [
                    (depth + len(node.prefix), child)
                    for child in reversed(node.layout.in_order())
                ]

    def _split(self, prefix_length: int) -> None:
        child = Node(self.prefix[prefix_length:], self.value, self.layout)
        self.prefix, self.value, self.layout = self.prefix[:prefix_length], None, None
        self._adopt(child)

    def _adopt(self, child: Node) -> Node:
        children = [child]
        if self.layout is None:
            self.layout = SortedLayout(4)
        elif len(self.layout) == self.layout.capacity:
            children += self.layout.in_order()
            self.layout = self.layout.larger()
        for node in children:
            self.layout.add(node.prefix[0], node)
        return child


def _common_prefix_length(a: Iterable[int], b: Iterable[int]) -> int:
    length = 0
    for byte_a, byte_b in zip(a, b):
        if byte_a != byte_b:
            break
        length += 1
    return length
