"""BK-trees over 64-bit fingerprints with the Hamming distance."""

from __future__ import annotations

from collections.abc import Iterable


class BKTree:
    """Every node keeps its children by their Hamming distance to it."""

    def __init__(self, members: Iterable[int] = ()):
        self.root: tuple[int, dict] | None = None
        for value in members:
            self.add(value)

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while True:
            distance = (node ^ value).bit_count()
            if distance == 0:
                return
            child = children.get(distance)
            if child is None:
                children[distance] = (value, {})
                return
            node, children = child

    def within(self, value: int, radius: int) -> list[int]:
        """Members at most ``radius`` bits from ``value``.

        By the triangle inequality they all lie below edges whose length
        differs from the parent's own distance by the radius at most.
        """
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node, children = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            if children:
                for edge in range(distance - radius, distance + radius + 1):
                    if edge in children:
                        open_nodes.append(children[edge])
        return found
