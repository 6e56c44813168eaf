"""An R-tree over count vectors, for finding candidate sets that may meet a Jaccard threshold.

Tokens are hashed into buckets, and each set is represented as a point whose coordinates are its token
counts per bucket. The overlap of two sets is at most the sum of their coordinate-wise minima, and a
bounding box's upper corner bounds that sum for every point inside it (Zhang, Wu, Wang and Xing,
"A transformation-based framework for KNN set similarity search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 8

# Maximum number of coordinates compared per search batch.
_COORDINATES_PER_BATCH = 2**22


def count_vector(token_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Count a set's token hashes per bucket. ``n_buckets`` must be a power of two."""
    return np.bincount(
        token_hashes.view(np.int64) & (n_buckets - 1), minlength=n_buckets
    )


class _BoundingBoxes(NamedTuple):
    """Bounding boxes for one tree level. Only the minimum set size is needed in place of a lower corner."""

    first_cell: np.ndarray
    smallest: np.ndarray
    last_cell: np.ndarray
    largest: np.ndarray
    corner: np.ndarray

    def parents(self) -> _BoundingBoxes:
        offsets = np.arange(0, len(self.corner), FAN_OUT)
        lower_bounds = (
            np.minimum.reduceat(bound, offsets)
            for bound in (self.first_cell, self.smallest)
        )
        upper_bounds = (
            np.maximum.reduceat(bound, offsets)
            for bound in (self.last_cell, self.largest, self.corner)
        )
        return _BoundingBoxes(*lower_bounds, *upper_bounds)


class CountTree:
    """A packed R-tree. Each point has a *cell* (blocking key) and only matches queries in the same cell."""

    def __init__(self, points: np.ndarray, cells: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = order = np.lexsort((points[:, 1], points[:, 0], sizes, cells))
        self._levels = [
            _BoundingBoxes(
                cells[order], sizes[order], cells[order], sizes[order], points[order]
            )
        ]
        while len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def search(
        self, points: np.ndarray, cells: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) whose Jaccard upper bound meets ``threshold``."""
        if not len(self._order):
            return
        sizes = points.sum(axis=1, dtype=np.int64)
        batch_size = max(1, _COORDINATES_PER_BATCH // points.shape[1])
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(points)),
                np.zeros(len(points), np.int64),
            )
        ]
        while stack:
            height, queries, nodes = stack.pop()
            if len(queries) > batch_size:
                stack.append((height, queries[batch_size:], nodes[batch_size:]))
                queries = queries[:batch_size]
                nodes = nodes[:batch_size]
            boxes = self._levels[height]
            in_cell_range = (boxes.first_cell[nodes] <= cells[queries]) & (
                cells[queries] <= boxes.last_cell[nodes]
            )
            queries = queries[in_cell_range]
            nodes = nodes[in_cell_range]

            minima = np.minimum(
                points.take(queries, axis=0), boxes.corner.take(nodes, axis=0)
            )
            max_overlap = np.minimum(
                minima.sum(axis=1, dtype=np.uint32), boxes.largest[nodes]
            )
            min_union = sizes[queries] + np.maximum(
                boxes.smallest[nodes] - max_overlap, 0
            )
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]

            if height == 0:
                yield queries, self._order[nodes]
            elif len(queries):
                children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                in_bounds = children < len(self._levels[height - 1].corner)
                stack.append(
                    (
                        height - 1,
                        np.repeat(queries, FAN_OUT)[in_bounds],
                        children[in_bounds],
                    )
                )
