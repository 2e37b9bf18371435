"""Brute-force reference implementations of the models, written directly from their definitions."""

import math

import numpy as np
import pandas as pd


def average_path_length(n: int) -> float:
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def scores_from_nodes(nodes: pd.DataFrame, features: pd.DataFrame) -> np.ndarray:
    """Compute raw isolation forest scores by traversing a table of tree nodes."""
    nodes_by_id = {(node.tree_id, node.node_id): node for node in nodes.itertuples()}
    columns = {name: column.to_numpy() for name, column in features.items()}
    total = np.zeros(len(features))

    def traverse(tree_id: int, node_id: int, indices: np.ndarray) -> None:
        node = nodes_by_id[tree_id, node_id]
        if node.feature is None:
            total[indices] += node.depth + average_path_length(node.n_rows)
            return
        left_mask = columns[f"scaled_{node.feature}"][indices] <= node.cut
        traverse(tree_id, 2 * node_id, indices[left_mask])
        traverse(tree_id, 2 * node_id + 1, indices[~left_mask])

    tree_ids = nodes["tree_id"].unique()
    for tree_id in tree_ids:
        traverse(tree_id, 1, np.arange(len(features)))
    return -(
        2 ** (-total / len(tree_ids) / average_path_length(nodes_by_id[0, 1].n_rows))
    )


def independent_path_lengths(points: np.ndarray, n_trees: int = 200) -> np.ndarray:
    """Compute mean path lengths in a recursively built forest with an independent RNG."""
    rng = np.random.default_rng(7)
    total = np.zeros(len(points))
    sample_size = min(256, len(points))

    def grow_tree(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_axes):
            total[indices] += depth + average_path_length(len(sample))
            return
        axis = rng.choice(splittable_axes)
        split = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        grow_tree(
            sample[sample[:, axis] <= split],
            indices[points[indices, axis] <= split],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, axis] > split],
            indices[points[indices, axis] > split],
            depth + 1,
        )

    for _ in range(n_trees):
        grow_tree(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return total / n_trees


def nearest_neighbours(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k nearest neighbours and distances, using the full distance matrix."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    nearest = distances.round(9).argsort(axis=1, kind="stable")[
        :, : min(k, len(points) - 1)
    ]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def local_outlier_factors(points: np.ndarray, k: int = 20) -> np.ndarray:
    nearest, distances = nearest_neighbours(points, k)
    density = 1 / (
        np.maximum(distances, distances[:, -1][nearest]).mean(axis=1) + 1e-10
    )
    return density[nearest].mean(axis=1) / density


def _loess(values: np.ndarray, span: int, positions: range) -> np.ndarray:
    fitted = []
    for position in positions:
        distance = np.abs(np.arange(len(values)) - position)
        weight = (
            np.clip(1 - (distance / np.sort(distance)[span - 1]) ** 3, 0, None) ** 3
        )
        line = np.polynomial.Polynomial.fit(
            np.arange(len(values)), values, 1, w=np.sqrt(weight)
        )
        fitted.append(line(position))
    return np.array(fitted)


def stl_decompose(observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the STL trend and seasonal components (period 8, spans 7, 17 and 9, 5 iterations)."""
    positions = range(len(observed))
    trend = np.zeros(len(observed))
    for _ in range(5):
        cycles = np.zeros(len(observed) + 16)
        for phase in range(8):
            subseries = (observed - trend)[phase::8]
            cycles[phase::8] = _loess(subseries, 7, range(-1, len(subseries) + 1))
        low_pass = (
            pd.Series(cycles)
            .rolling(8)
            .mean()
            .rolling(8)
            .mean()
            .rolling(3)
            .mean()
            .dropna()
        )
        seasonal = cycles[8:-8] - _loess(low_pass.to_numpy(), 9, positions)
        trend = _loess(observed - seasonal, 17, positions)
    return trend, seasonal
