"""A memory-bounded compressed radix trie that groups identical byte-string keys and tracks each key's smallest id."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Estimated memory overhead of a node or entry, excluding its label bytes.
_OBJECT_BYTES = 256


class Entry(NamedTuple):
    """A group of ``copies`` rows with the same key. ``first`` is their smallest identifier and the entry's sort key."""

    first: tuple
    copies: int


@dataclass(slots=True)
class Node:
    """A trie node. Terminal nodes have ``entries`` and store the smallest identifier among them in ``owner``."""

    label: bytes
    children: dict[int, Node] = field(default_factory=dict)
    entries: list[Entry] = field(default_factory=list)
    owner: tuple | None = None
    is_spilled: bool = False
    size: int = 0


class PatriciaTrie:
    """A trie that holds about ``max_bytes`` of distinct keys, plus twice the size of the longest key.

    Above that limit it *spills* subtrees: their keys are returned to the caller, as is any later key under a spilled
    prefix. The entries for a given key are therefore either all retained or all spilled.
    """

    def __init__(self, max_bytes: int) -> None:
        self._root = Node(b"")
        self._max_bytes = max_bytes
        self._longest = 0

    def insert(self, key: bytes, entry: Entry) -> Iterator[tuple[bytes, Entry]]:
        """Insert an entry and yield any ``(key, entry)`` pairs spilled as a result."""
        path = self._descend(key)
        node = path[-1]
        if node.is_spilled:
            yield key, entry
            return
        if not node.entries:
            added_bytes = _OBJECT_BYTES + (0 if node.children else len(node.label))
            for ancestor in path:
                ancestor.size += added_bytes
        node.entries.append(entry)
        node.owner = min(node.owner or entry.first, entry.first)
        self._longest = max(self._longest, _OBJECT_BYTES + len(key))
        if self._root.size > self._max_bytes + 2 * self._longest:
            yield from self._spill()

    def terminals(self) -> Iterator[tuple[bytes, Node]]:
        """Iterate over the keys that were not spilled, with their terminal nodes."""
        return _iter_terminals(self._root, b"")

    def _descend(self, key: bytes) -> list[Node]:
        """Return the path from the root to the key's node, creating it if needed, or to the spilled node covering it."""
        path, depth = [self._root], 0
        while depth < len(key) and not path[-1].is_spilled:
            siblings = path[-1].children
            node = siblings.get(key[depth]) or Node(key[depth:])
            if not key.startswith(node.label, depth):
                prefix_length = _common_prefix_length(node.label, key, depth)
                split_node = Node(
                    node.label[:prefix_length],
                    {node.label[prefix_length]: node},
                    size=node.size,
                )
                node.label, node = node.label[prefix_length:], split_node
            siblings[key[depth]] = node
            path.append(node)
            depth += len(node.label)
        return path

    def _spill(self) -> Iterator[tuple[bytes, Entry]]:
        """Spill the largest subtree of the deepest node holding over half the total size, retaining at least half."""
        path = [self._root]
        while heavy_children := [
            child
            for child in path[-1].children.values()
            if 2 * child.size > self._root.size
        ]:
            path += heavy_children
        prefix = b"".join(node.label for node in path)
        subtree = max(path[-1].children.values(), key=lambda child: child.size)
        path[-1].children[subtree.label[0]] = Node(subtree.label[:1], is_spilled=True)
        for ancestor in path:
            ancestor.size -= subtree.size
        return (
            (key, entry)
            for key, node in _iter_terminals(subtree, prefix)
            for entry in node.entries
        )


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the common prefix length of ``label`` and ``key[depth:]``. Binary search keeps long labels cheap."""
    return bisect_left(
        range(1, len(label) + 1),
        True,
        key=lambda length: not key.startswith(label[:length], depth),
    )


def _iter_terminals(root: Node, prefix: bytes) -> Iterator[tuple[bytes, Node]]:
    stack = [(prefix, root)]
    while stack:
        parent_key, node = stack.pop()
        key = parent_key + node.label
        stack.extend((key, child) for child in node.children.values())
        if node.entries:
            yield key, node
