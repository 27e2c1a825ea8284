"""A tree that cuts space into cells holding about equally many points.

It is built from a sample of bounded size and is small enough to go along with every task.  Once the extent
of the points in each cell is known, ``within`` tells which cells a ball around a point can touch.
"""

from __future__ import annotations

import numpy as np


class Cells:
    """Cells of at least ``least`` of the sampled ``points``, numbered from 0."""

    def __init__(self, points: np.ndarray, least: int):
        self.nodes: list[tuple[int, float, int, int] | int] = []
        self.count = 0
        self._split(points, least)

    def _split(self, points: np.ndarray, least: int) -> int:
        """Cut at the median of the widest dimension that leaves enough points on both sides."""
        at = len(self.nodes)
        self.nodes.append(self.count)
        if len(points) >= 2 * least:
            for dimension in np.argsort(points.min(axis=0) - points.max(axis=0), kind="stable"):
                values = points[:, dimension]
                middle = np.median(values)
                for cut in (middle, np.nextafter(middle, -np.inf)):  # whole numbers often lie on the median itself
                    low = values <= cut
                    if least <= low.sum() <= len(points) - least:
                        self.nodes[at] = (int(dimension), float(cut), self._split(points[low], least), self._split(points[~low], least))
                        return at
        self.count += 1
        return at

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        cells = np.zeros(len(points), np.int32)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            if isinstance(node, int):
                cells[rows] = node
            elif len(rows):
                dimension, cut, low, high = node
                below = points[rows, dimension] <= cut
                waiting += [(low, rows[below]), (high, rows[~below])]
        return cells

    def fit(self, low: np.ndarray, high: np.ndarray) -> None:
        """Take note of the smallest and largest values in each cell, by cell and dimension; NaN where it is empty."""
        self.boxes = [None] * len(self.nodes)
        for at in range(len(self.nodes) - 1, -1, -1):  # a node's parts come after it
            node = self.nodes[at]
            if isinstance(node, int):
                self.boxes[at] = low[node], high[node]
            else:
                parts = [self.boxes[part] for part in node[2:]]
                self.boxes[at] = np.fmin(parts[0][0], parts[1][0]), np.fmax(parts[0][1], parts[1][1])

    def within(self, points: np.ndarray, squared: np.ndarray) -> list[list[int]]:
        """For each point the cells with a part no farther than the root of ``squared``."""
        found: list[list[int]] = [[] for _ in points]
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            at, rows = waiting.pop()
            low, high = self.boxes[at]
            outside = np.maximum(np.maximum(low - points[rows], points[rows] - high), 0)
            rows = rows[(outside ** 2).sum(axis=1) <= squared[rows] * (1 + 1e-12)]
            node = self.nodes[at]
            if isinstance(node, int):
                for row in rows.tolist():
                    found[row].append(node)
            elif len(rows):
                waiting += [(part, rows) for part in node[2:]]
        return found
