"""A compressed radix trie over byte strings (Morrison, 1968) that supports detaching subtrees."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np

# Approximate memory used by a node, its children dict and a small value, excluding the label.
_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.value: Any = None


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    size = min(len(label), len(key) - start)
    mismatches = np.frombuffer(label, np.uint8, size) != np.frombuffer(
        key, np.uint8, size, start
    )
    return int(mismatches.argmax()) if mismatches.any() else size


def _walk(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, _Node]]:
    stack = [(prefix, root)]
    while stack:
        parent_path, node = stack.pop()
        path = parent_path + node.label
        yield path, node
        stack.extend((path, child) for child in node.children.values())


class PatriciaTrie:
    """Maps byte strings to values, using ``merge`` to combine the values of duplicate keys."""

    def __init__(self, merge: Callable[[Any, Any], Any]) -> None:
        self._merge = merge
        self._root = _Node(b"")
        self.n_keys = 0
        self.n_bytes = 0

    def insert(self, key: bytes, value: Any) -> None:
        """Insert ``value`` at ``key``, merging it with any existing value. ``value`` must not be None."""
        node, offset = self._root, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = _Node(key[offset:])
                self.n_bytes += _NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, offset):
                prefix_length = _common_prefix_length(child.label, key, offset)
                split_node = node.children[key[offset]] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
                self.n_bytes += _NODE_BYTES
            node, offset = child, offset + len(child.label)
        self.n_keys += node.value is None
        node.value = value if node.value is None else self._merge(node.value, value)

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Iterate over all ``(key, value)`` pairs."""
        return (
            (key, node.value)
            for key, node in _walk(self._root, b"")
            if node.value is not None
        )

    def detach_last_subtree(self) -> tuple[bytes, list[tuple[bytes, Any]]]:
        """Remove the last subtree of the topmost branching node. Requires at least two keys.

        Returns a prefix and the removed items, which are exactly those whose keys sort at or after it.
        """
        parent, prefix = self._root, b""
        while parent.value is None and len(parent.children) == 1:
            [parent] = parent.children.values()
            prefix += parent.label
        subtree = parent.children.pop(max(parent.children))
        removed = []
        for key, node in _walk(subtree, prefix):
            self.n_bytes -= _NODE_BYTES + len(node.label)
            if node.value is not None:
                removed.append((key, node.value))
        self.n_keys -= len(removed)
        return prefix + subtree.label[:1], removed
