"""An adaptive radix tree over byte strings.

A node holds the bytes that all keys below it share (path compression) and its
children by their first byte. Children are kept in a sorted list while there
are up to 16 of them, behind a table of 256 one-byte places up to 48, and in a
list of 256 beyond that; a node changes its layout as it grows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class SortedLayout:
    """Up to ``room`` children beside their sorted first bytes: 4, then 16."""

    __slots__ = ("room", "firsts", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.firsts, self.nodes = room, bytearray(), []

    def get(self, first: int) -> Node | None:
        at = self.firsts.find(first)
        return self.nodes[at] if at >= 0 else None

    def put(self, first: int, node: Node):
        """Add or replace a child; returns the layout to go on with."""
        at = bisect_left(self.firsts, first)
        if at < len(self.firsts) and self.firsts[at] == first:
            self.nodes[at] = node
        elif len(self.nodes) < self.room:
            self.firsts.insert(at, first)
            self.nodes.insert(at, node)
        elif self.room == 4:
            self.room = 16
            return self.put(first, node)
        else:
            return grown(self, IndexedLayout()).put(first, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return iter(self.nodes)


class IndexedLayout:
    """Up to 48 children; ``places`` holds one more than the place of each first byte, or 0."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, first: int) -> Node | None:
        at = self.places[first]
        return self.nodes[at - 1] if at else None

    def put(self, first: int, node: Node):
        at = self.places[first]
        if at:
            self.nodes[at - 1] = node
        elif len(self.nodes) < 48:
            self.nodes.append(node)
            self.places[first] = len(self.nodes)
        else:
            return grown(self, DirectLayout()).put(first, node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[at - 1] for at in self.places if at)


class DirectLayout:
    """A place for each first byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, first: int) -> Node | None:
        return self.nodes[first]

    def put(self, first: int, node: Node):
        self.nodes[first] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


def grown(small, large):
    """``large`` with the children of ``small``."""
    for node in small:
        large.put(node.path[0], node)
    return large


class Node:
    """``path`` leads here from the parent; ``value`` belongs to the key that ends here, if one does."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value, self.children = path, value, SortedLayout()


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes are equal."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size  # the first `low` bytes are equal, the first `high` are not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle)
    return low


class RadixTree:
    """A map from byte strings to values other than None."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], value))
                return
            if key.startswith(child.path, at):
                node, at = child, at + len(child.path)
                continue
            same = shared_length(child.path, key[at : at + len(child.path)])
            fork = Node(child.path[:same])
            child.path = child.path[same:]
            fork.children = fork.children.put(child.path[0], child)
            node.children = node.children.put(fork.path[0], fork)
            node, at = fork, at + same
        node.value = value
