"""Strings that share their beginnings: each is a node that adds a piece to its parent's string.

Nodes know ancestors 1, 2, 4, ... steps up and a rolling hash of their whole string, so the first
character in which two long strings differ is found without spelling them out.
"""

from __future__ import annotations

MODULUS = (1 << 61) - 1
BASE = 911_382_323


def rolling(text: str, start: int = 0) -> int:
    """The hash of a string whose beginning has the hash ``start``."""
    for c in text:
        start = (start * BASE + ord(c)) % MODULUS
    return start


class Trail:
    __slots__ = ("ancestors", "piece", "length", "hash")

    def __init__(self, parent: Trail | None = None, piece: str = ""):
        self.piece, self.ancestors = piece, []
        self.length = (parent.length if parent else 0) + len(piece)
        self.hash = rolling(piece, parent.hash if parent else 0)
        while parent is not None:
            self.ancestors.append(parent)
            step = len(self.ancestors) - 1
            parent = parent.ancestors[step] if step < len(parent.ancestors) else None

    def holder(self, length: int) -> Trail:
        """The node on the way here whose piece holds character number ``length`` (from 1)."""
        node = self
        while node.ancestors and node.ancestors[0].length >= length:
            node = next(a for a in reversed(node.ancestors) if a.length >= length)
        return node

    def prefix_hash(self, length: int) -> int:
        if length == 0:
            return 0
        node = self.holder(length)
        before = node.ancestors[0] if node.ancestors else None
        return rolling(node.piece[:length - (before.length if before else 0)], before.hash if before else 0)

    def character(self, index: int) -> str:
        node = self.holder(index + 1)
        return node.piece[index - node.length]

    def pieces(self) -> list[str]:
        node, found = self, []
        while node.ancestors:
            found.append(node.piece)
            node = node.ancestors[0]
        return found[::-1]

    def text(self) -> str:
        return "".join(self.pieces())


def really_shared(a: Trail, b: Trail, length: int) -> bool:
    """Whether two strings agree in their first ``length`` characters, compared back to the node that they share."""
    x, y, x_tail, y_tail = a.holder(length), b.holder(length), [], []
    while x is not y and (x.ancestors or y.ancestors):
        if x.ancestors and (x.length >= y.length or not y.ancestors):
            x_tail.append(x.piece)
            x = x.ancestors[0]
        else:
            y_tail.append(y.piece)
            y = y.ancestors[0]
    rest = length - x.length
    return "".join(reversed(x_tail))[:rest] == "".join(reversed(y_tail))[:rest]


def first_difference(a: Trail, b: Trail) -> int:
    """How many characters two strings have in common from their beginning."""
    low, high = 0, min(a.length, b.length)
    while low < high:
        middle = (low + high + 1) // 2
        if a.prefix_hash(middle) == b.prefix_hash(middle):
            low = middle
        else:
            high = middle - 1
    if low and not really_shared(a, b, low):  # different strings with one hash
        return next(i for i, (x, y) in enumerate(zip(a.text(), b.text())) if x != y)
    return low


def precedes(a: Trail, b: Trail) -> bool:
    """Whether the string of ``a`` stands before that of ``b`` in order of code points."""
    shared = first_difference(a, b)
    if shared in (a.length, b.length):
        return a.length < b.length
    return a.character(shared) < b.character(shared)
