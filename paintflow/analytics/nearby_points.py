"""The per-task step of defect clustering: links nearby points within one batch using NumPy."""

import numpy as np
import pandas as pd


def with_cluster_anchors(
    points: pd.DataFrame, group_cols: list[str], radius: int
) -> pd.DataFrame:
    """Add ``anchor_x`` and ``anchor_y``, the smallest ``(x, y)`` in each point's cluster.

    Points with the same ``group_cols`` are linked transitively when at most ``radius`` apart.
    """
    points = points.iloc[np.lexsort([points[name] for name in ("y", "x", *group_cols)])]
    keys = points[group_cols].to_numpy(np.int64)
    group_ids = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])
    x = points["x"].to_numpy(np.int64)
    y = points["y"].to_numpy(np.int64)
    anchor_idx = _connected_components(
        len(points), *_build_neighbour_edges(group_ids, x, y, radius)
    )
    return points.assign(anchor_x=x[anchor_idx], anchor_y=y[anchor_idx])


def _build_neighbour_edges(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray, radius: int
) -> np.ndarray:
    """Build edges between sorted points that connect all neighbours without listing every pair.

    A point links only to the nearest point above and below it in each column within ``radius``.
    Any other neighbour in that column is connected to one of those two within the column.
    """
    is_column_start = np.r_[True, (group_ids[1:] != group_ids[:-1]) | (x[1:] != x[:-1])]
    column_ids = np.cumsum(is_column_start) - 1
    column_starts = np.flatnonzero(is_column_start)
    column_stride = 2**33
    sort_key = column_ids * column_stride + y
    lower_idx = np.flatnonzero(~is_column_start[1:] & (np.diff(y) <= radius))
    edges = [np.stack([lower_idx, lower_idx + 1])]
    active = np.arange(len(x))
    for offset in range(1, radius + 1):
        active = active[column_ids[active] + offset < len(column_starts)]
        start_idx = column_starts[column_ids[active] + offset]
        active = active[
            (group_ids[start_idx] == group_ids[active])
            & (x[start_idx] - x[active] <= radius)
        ]
        upper_idx = np.searchsorted(sort_key, sort_key[active] + offset * column_stride)
        for candidate in (np.minimum(upper_idx, len(x) - 1), upper_idx - 1):
            dx = (x[candidate] - x[active]).astype(float)
            dy = (y[candidate] - y[active]).astype(float)
            is_neighbour = (column_ids[candidate] == column_ids[active] + offset) & (
                dx * dx + dy * dy <= radius**2
            )
            edges.append(np.stack([active[is_neighbour], candidate[is_neighbour]]))
    return np.concatenate(edges, axis=1)


def _connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node index in its connected component."""
    root = np.arange(count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
