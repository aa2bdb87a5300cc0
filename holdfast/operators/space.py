"""Executor-side helpers for nearest-neighbour search: k-d tree partitioning and search within a cell."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 96
# Well above the relative rounding error of a distance, so rounding never prunes a true neighbour.
_DISTANCE_TOLERANCE = 1e-12


def to_feature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = batch["features"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def limit_duplicate_points(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of up to ``k`` copies of each point, keeping those with the lowest IDs.

    The remaining duplicates can never be among a query's ``k`` nearest neighbours.
    """
    order = np.lexsort((ids, *points.T))
    keep_mask = np.ones(len(order), bool)
    keep_mask[k:] = (points[order[k:]] != points[order[:-k]]).any(axis=1)
    return order[keep_mask]


class KDTree:
    """A k-d tree built by median splits until each leaf has at most ``leaf_size`` points or only identical ones.

    Node 0 is the root.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        node_rows, splits = [np.arange(len(points))], []
        for rows in node_rows:
            values = points[rows]
            if len(rows) <= leaf_size or (values == values[0]).all():
                splits.append((0, 0.0, -1))
                continue
            # The square root prevents a few extreme sentinel values from dominating the choice of split axis.
            axis = (
                np.sqrt(np.abs(values - np.median(values, axis=0)))
                .mean(axis=0)
                .argmax()
            )
            column = values[:, axis]
            threshold = min(np.median(column), column[column < column.max()].max())
            splits.append((axis, threshold, len(node_rows)))
            node_rows += [rows[column <= threshold], rows[column > threshold]]
        self.axis, self.threshold, self.left = map(np.array, zip(*splits))
        self.low, self.high = (
            np.full((len(splits), points.shape[1]), bound)
            for bound in (np.inf, -np.inf)
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), int)
        while (rows := np.flatnonzero(self.left[nodes] >= 0)).size:
            parents = nodes[rows]
            nodes[rows] = self.left[parents] + (
                points[rows, self.axis[parents]] > self.threshold[parents]
            )
        return nodes

    def rows_by_leaf(self, points: np.ndarray) -> dict[int, np.ndarray]:
        leaves = self.leaf_of(points)
        order = np.argsort(leaves, kind="stable")
        unique_leaves, starts = np.unique(leaves[order], return_index=True)
        return dict(zip(unique_leaves, np.split(order, starts[1:])))

    def set_boxes(self, boxes: Mapping[int, tuple]) -> None:
        """Set the leaf bounding boxes and propagate them up to the internal nodes."""
        for leaf, (low, high) in boxes.items():
            self.low[leaf], self.high[leaf] = low, high
        for node in np.flatnonzero(self.left >= 0)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            self.low[node], self.high[node] = self.low[children].min(axis=0), self.high[
                children
            ].max(axis=0)

    def other_leaves(
        self, queries: np.ndarray, radii: np.ndarray, radius_scale: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries within ``radii * radius_scale`` of its bounding box.

        Queries that belong to the leaf itself are excluded.
        """
        query_leaves = self.leaf_of(queries)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            deltas = queries[rows]
            deltas -= np.clip(deltas, self.low[node], self.high[node])
            rows = rows[
                np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
                <= radii[rows] * (radius_scale + _DISTANCE_TOLERANCE)
            ]
            if self.left[node] < 0:
                if (rows := rows[query_leaves[rows] != node]).size:
                    yield node, rows
            elif rows.size:
                stack += [(self.left[node], rows), (self.left[node] + 1, rows)]


def find_nearest_in_cell(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    k: int,
    radius_scale: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, distances, point indices) for each query's ``k`` nearest points within its radius.

    Blocks of points are pruned the same way the Spark job prunes cells. Within a block, a matrix product filters
    out most pairs, and exact distances are computed from coordinate differences only for the remaining candidates.
    """
    tree = KDTree(points, _BLOCK_ROWS)
    blocks = tree.rows_by_leaf(points)
    tree.set_boxes(
        {
            leaf: (points[rows].min(axis=0), points[rows].max(axis=0))
            for leaf, rows in blocks.items()
        }
    )
    query_sq_norms, point_sq_norms = (
        np.einsum("ij,ij->i", x, x) * (1 - _DISTANCE_TOLERANCE)
        for x in (queries, points)
    )
    top_k_distances = np.repeat(radii[:, None], k, axis=1)
    radii, candidates = top_k_distances[:, k - 1], []

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        block = blocks[leaf]
        partial_sq_distances = (
            queries[rows] @ (-2 * points[block].T) + point_sq_norms[block]
        )
        query_idx, point_idx = np.nonzero(
            ~(partial_sq_distances > (radii[rows] ** 2 - query_sq_norms[rows])[:, None])
        )
        distances = np.sqrt(
            sum(np.square(queries[rows[query_idx]] - points[block[point_idx]]).T)
        )
        matched_rows, first_idx, inverse_idx = np.unique(
            rows[query_idx], return_index=True, return_inverse=True
        )
        positions = np.arange(len(query_idx)) - first_idx[inverse_idx]
        new_distances = np.full(
            (len(matched_rows), positions.max(initial=0) + 1), np.inf
        )
        new_distances[inverse_idx, positions] = distances
        top_k_distances[matched_rows] = np.partition(
            np.hstack([top_k_distances[matched_rows], new_distances]), k - 1, axis=1
        )[:, :k]
        in_radius = distances <= radii[rows[query_idx]]
        candidates.append(
            (
                rows[query_idx[in_radius]],
                distances[in_radius],
                block[point_idx[in_radius]],
            )
        )

    for leaf, rows in tree.rows_by_leaf(queries).items():
        search_leaf(leaf, rows)
    for leaf, rows in tree.other_leaves(queries, radii, radius_scale):
        search_leaf(leaf, rows)
    query_idx, distances, point_idx = map(np.concatenate, zip(*candidates))
    order = np.flatnonzero(distances <= radii[query_idx])
    order = order[
        np.lexsort((ids[point_idx[order]], distances[order], query_idx[order]))
    ]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], distances[top_k], point_idx[top_k]
