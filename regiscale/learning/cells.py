"""Partition a feature space into balanced k-d tree cells. This runs on executors, so it depends only on NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_DISTANCES_PER_BLOCK = 250_000


class KDTree(NamedTuple):
    """A k-d tree with one array entry per node. Its leaves are the cells: disjoint boxes that cover the space."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, leaf_size: int, smallest: int) -> KDTree:
        """Build a tree from ``sample``, splitting nodes over ``leaf_size`` into children of at least ``smallest`` points."""
        unbounded = np.full(sample.shape[1], np.inf)
        nodes = [(sample, -unbounded, unbounded)]
        splits = []
        for points, low, high in nodes:
            split = (
                _find_best_split(points, smallest) if len(points) > leaf_size else None
            )
            splits.append(
                (0, 0.0, -1, low, high)
                if split is None
                else (*split, len(nodes), low, high)
            )
            if split is not None:
                axis, threshold = split
                axis_mask = np.arange(len(low)) == axis
                is_left = points[:, axis] <= threshold
                nodes.append(
                    (points[is_left], low, np.where(axis_mask, threshold, high))
                )
                nodes.append(
                    (points[~is_left], np.where(axis_mask, threshold, low), high)
                )
        return cls(*(np.array(column) for column in zip(*splits, strict=True)))

    def containing(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        node_ids = np.zeros(len(points), dtype=np.int64)
        while (rows := np.flatnonzero(self.left[node_ids] >= 0)).size:
            internal_ids = node_ids[rows]
            node_ids[rows] = self.left[internal_ids] + (
                points[rows, self.axis[internal_ids]] > self.cut[internal_ids]
            )
        return node_ids

    def within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell ids, with one entry per cell within a point's radius."""
        rows = np.arange(len(points))
        node_ids = np.zeros(len(points), dtype=np.int64)
        while (is_internal := self.left[node_ids] >= 0).any():
            left_ids = self.left[node_ids[is_internal]]
            rows = np.concatenate(
                [rows[~is_internal], rows[is_internal], rows[is_internal]]
            )
            node_ids = np.concatenate([node_ids[~is_internal], left_ids, left_ids + 1])
            deltas = points[rows] - np.clip(
                points[rows], self.low[node_ids], self.high[node_ids]
            )
            is_within_radius = (
                sum(delta**2 for delta in deltas.T) <= squared_radius[rows]
            )
            rows = rows[is_within_radius]
            node_ids = node_ids[is_within_radius]
        return rows, node_ids


def find_nearest_within_radius(
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
    squared_radius: np.ndarray | None,
    leaf_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of query indices, candidate indices and squared distances covering each query's nearest neighbours.

    Ties are included. The candidates are indexed in their own k-d tree, and each query searches only the cells within
    its radius. Without a radius it searches only the cell that contains it, so the result is approximate.
    """
    tree = KDTree.around(candidates, leaf_size, count)
    candidates_by_cell = _group_by_cell(
        np.arange(len(candidates)), tree.containing(candidates)
    )
    if squared_radius is None:
        rows = np.arange(len(queries))
        cell_ids = tree.containing(queries)
        squared_radius = np.full(len(queries), np.inf)
    else:
        rows, cell_ids = tree.within(queries, squared_radius)
    for cell_id, query_indices in _group_by_cell(rows, cell_ids).items():
        candidate_indices = candidates_by_cell[cell_id]
        kth = min(count, len(candidate_indices)) - 1
        for block in np.array_split(
            query_indices,
            1 + len(query_indices) * len(candidate_indices) // _DISTANCES_PER_BLOCK,
        ):
            squared_distances = sum(
                (a[:, None] - b) ** 2
                for a, b in zip(
                    queries[block].T, candidates[candidate_indices].T, strict=True
                )
            )
            cutoff = np.minimum(
                np.partition(squared_distances, kth, axis=1)[:, kth],
                squared_radius[block],
            )
            match_rows, match_columns = np.nonzero(squared_distances <= cutoff[:, None])
            yield block[match_rows], candidate_indices[
                match_columns
            ], squared_distances[match_rows, match_columns]


def _group_by_cell(rows: np.ndarray, cell_ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cell_ids)
    unique_ids, start_indices = np.unique(cell_ids[order], return_index=True)
    return dict(zip(unique_ids, np.split(rows[order], start_indices)[1:], strict=True))


def _find_best_split(points: np.ndarray, smallest: int) -> tuple[int, float] | None:
    """Return the axis and threshold that best combine high variance with a balanced split. Ties stay on one side."""
    sorted_values = np.sort(points, axis=0)
    left_sizes = np.arange(1, len(points))
    min_child_sizes = np.minimum(left_sizes, len(points) - left_sizes)[:, None]
    scores = np.where(
        (sorted_values[:-1] < sorted_values[1:]) & (min_child_sizes >= smallest),
        min_child_sizes * points.std(axis=0),
        0.0,
    )
    split_index, axis = np.unravel_index(scores.argmax(), scores.shape)
    return (
        (int(axis), float(sorted_values[split_index, axis]))
        if scores[split_index, axis] > 0
        else None
    )
