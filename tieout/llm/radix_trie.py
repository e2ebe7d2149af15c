"""A Patricia trie: a path-compressed radix trie of byte strings."""

from __future__ import annotations

import numpy as np


class Node:
    """A trie node with its incoming edge label. Terminal nodes store their key's count and smallest row id."""

    __slots__ = ("label", "children", "count", "smallest_id")

    def __init__(self, label: bytes = b""):
        self.label = label
        self.children: dict[int, Node] = {}
        self.count = 0
        self.smallest_id: int | None = None


def insert(root: Node, key: bytes, row_id: int | None, count: int = 1) -> Node:
    """Insert ``count`` occurrences of ``key`` and return its terminal node, which stays valid across later inserts."""
    node, depth = root, 0
    while depth < len(key):
        child = node.children.get(key[depth])
        if child is None:
            child = node.children[key[depth]] = Node(key[depth:])
        elif not key.startswith(child.label, depth):
            child = node.children[key[depth]] = _split_edge(
                child, _common_prefix_length(child.label, key, depth)
            )
        node, depth = child, depth + len(child.label)
    node.count += count
    if row_id is not None and (node.smallest_id is None or row_id < node.smallest_id):
        node.smallest_id = row_id
    return node


def _split_edge(node: Node, prefix_length: int) -> Node:
    parent = Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the length of the longest common prefix of ``label`` and ``key[depth:]``."""
    length = min(len(label), len(key) - depth)
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, depth
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length
