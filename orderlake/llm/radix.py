"""An adaptive radix tree over byte strings.

A node keeps the bytes that all its keys share (path compression) and one
child for each byte that may follow. The table of children changes its layout
as it grows: a short sorted list, then 256 small slots that point into a list,
then 256 children directly.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

#: Most children of a sorted list, and of a slot table.
LISTED, SLOTTED = 16, 48


class Node:
    """Keys below ``edge``, the bytes after the parent's; ``value`` belongs to the key that ends here."""

    __slots__ = ("edge", "value", "layout", "children")

    def __init__(self, edge: bytes, value: object = None):
        self.edge, self.value = edge, value
        self.layout: bytearray | None = bytearray()  # sorted first bytes, or 256 slots, or None for direct children
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        layout = self.layout
        if layout is None:
            return self.children[byte]
        if len(layout) == 256:
            return self.children[layout[byte] - 1] if layout[byte] else None
        at = bisect_left(layout, byte)
        return self.children[at] if at < len(layout) and layout[at] == byte else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte, layout = node.edge[0], self.layout
        if layout is None:
            self.children[byte] = node
        elif len(layout) == 256:
            if layout[byte]:
                self.children[layout[byte] - 1] = node
            elif len(self.children) < SLOTTED:
                self.children.append(node)
                layout[byte] = len(self.children)
            else:
                self.children = [self.children[slot - 1] if slot else None for slot in layout]
                self.children[byte], self.layout = node, None
        else:
            at = bisect_left(layout, byte)
            if at < len(layout) and layout[at] == byte:
                self.children[at] = node
            elif len(layout) < LISTED:
                layout.insert(at, byte)
                self.children.insert(at, node)
            else:
                self.layout = bytearray(256)
                for slot, known in enumerate(layout, 1):
                    self.layout[known] = slot
                self.put(node)

    def in_order(self) -> Iterator[Node]:
        """Children by rising first byte."""
        if self.layout is None:
            return (node for node in self.children if node is not None)
        if len(self.layout) == 256:
            return (self.children[slot - 1] for slot in self.layout if slot)
        return iter(self.children)


def shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings have in common."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, value: object) -> None:
    """Store ``value`` under ``key``; ``root`` is a node without an edge."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], value))
            return
        edge = below.edge
        if not key.startswith(edge, at):
            same = shared_length(edge, key[at : at + len(edge)])
            parting = Node(edge[:same])
            below.edge = edge[same:]
            parting.put(below)
            node.put(parting)
            below = parting
        node, at = below, at + len(below.edge)
    node.value = value
