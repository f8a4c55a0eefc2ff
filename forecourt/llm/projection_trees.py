"""Construction and best-first traversal of array-backed random-projection trees."""

from collections.abc import Iterator

import numpy as np

from forecourt.llm.saving import Arrays
from forecourt.llm.vectors import pad_or_truncate


def max_norm_factors(vectors: np.ndarray) -> np.ndarray:
    """Return the maximum L2 norm of the vectors as two factors, since the product may overflow."""
    max_abs = np.abs(vectors).max()
    return np.array([max_abs, np.linalg.norm(vectors / max_abs, axis=1).max()])


def project_onto_sphere(vectors: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scale the vectors and append a component that gives each unit norm.

    The largest inner product then corresponds to the smallest angle. `scale` comes from
    `max_norm_factors`. Vectors that exceed that norm keep only their direction.
    """
    max_abs, max_norm = scale
    scaled = vectors / np.maximum(
        max_abs, np.abs(vectors).max(axis=1, keepdims=True) / max_norm
    )
    scaled /= np.maximum(max_norm, np.linalg.norm(scaled, axis=1, keepdims=True))
    extra_component = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.column_stack((scaled, extra_component)).astype(np.float32)


def normalize_queries(queries: np.ndarray) -> np.ndarray:
    """Scale queries to unit norm and append a zero component to match `project_onto_sphere`."""
    tiny = np.finfo(float).tiny
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True).clip(tiny)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True).clip(tiny)
    return pad_or_truncate(scaled, queries.shape[1] + 1).astype(np.float32)


def build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a tree and return its hyperplane normals, split thresholds and point indices per leaf.

    The root is node 1, and node n has children 2n and 2n + 1. Each node projects its points onto
    the line through two randomly chosen ones and splits them at the median.
    """
    order = np.arange(len(points))
    normals = np.zeros((1 << depth, points.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    for level in range(depth):
        count = 1 << level
        bounds = np.arange(2 * count + 1) * len(points) // (2 * count)
        starts = bounds[:-1:2]
        mids = bounds[1::2]
        sizes = np.diff(bounds[::2])
        pivot_a = rng.integers(sizes)
        pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
        directions = points[order[starts + pivot_a]] - points[order[starts + pivot_b]]
        directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-20)
        nodes = np.empty_like(order)
        nodes[order] = np.repeat(np.arange(count), sizes)
        projected = np.einsum("ij,ij->i", points, directions.take(nodes, axis=0))
        order = np.argsort(4.0 * nodes + projected)
        normals[count : 2 * count] = directions
        thresholds[count : 2 * count] = (
            projected[order[mids - 1]] + projected[order[mids]]
        ) / 2
    bounds = np.arange((1 << depth) + 1) * len(points) >> depth
    positions = bounds[:-1, None] + np.arange(np.diff(bounds).max())
    return (
        normals,
        thresholds,
        order[np.minimum(positions, bounds[1:, None] - 1)].astype(np.int32),
    )


def find_leaves(
    normals: np.ndarray, thresholds: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the leaf index of each point in a single tree."""
    nodes = np.ones(len(points), np.int32)
    for _ in range(len(thresholds).bit_length() - 1):
        nodes = 2 * nodes + (
            np.einsum("ij,ij->i", points, normals[nodes]) > thresholds[nodes]
        )
    return nodes - len(thresholds)


def traverse_forest(forest: Arrays, queries: np.ndarray) -> Iterator[np.ndarray]:
    """Visit one more leaf per query at each step, yielding a mask of the points visited so far.

    Each query has one priority queue across all trees, stored as a row of `costs` and `nodes`. It
    pops the lowest-cost node, descends on its own side of each hyperplane, and pushes the other
    side with its squared distance to the hyperplane added to the cost. The traversal is vectorized
    across queries.
    """
    num_trees, num_leaves, _ = forest["normals"].shape
    depth = num_leaves.bit_length() - 1
    points = normalize_queries(queries)
    rows = np.arange(len(queries))
    visited = np.zeros((len(queries), forest["leaves"].max() + 1), bool)
    costs = np.zeros((len(queries), num_trees), np.float32)
    nodes = np.tile(
        2 * num_leaves * np.arange(num_trees, dtype=np.int32) + 1, (len(queries), 1)
    )
    queue_ends = np.full(len(queries), num_trees)
    for _ in range(num_trees * num_leaves):
        if queue_ends.max() + depth > costs.shape[1]:
            padding = ((0, 0), (0, 16 * depth))
            costs = np.pad(costs, padding, constant_values=np.inf)
            nodes = np.pad(nodes, padding)
        min_slots = costs.argmin(axis=1)
        cost, (tree, node) = costs[rows, min_slots], divmod(
            nodes[rows, min_slots], 2 * num_leaves
        )
        costs[rows, min_slots] = np.inf
        while len(active := np.flatnonzero(node < num_leaves)):
            node_index = (tree[active], node[active])
            projected = np.einsum(
                "ij,ij->i", points[active], forest["normals"][node_index]
            )
            margins = projected - forest["cuts"][node_index]
            node[active] = 2 * node[active] + (margins > 0)
            costs[active, queue_ends[active]] = cost[active] + margins**2
            nodes[active, queue_ends[active]] = 2 * num_leaves * tree[active] + (
                node[active] ^ 1
            )
            queue_ends[active] += 1
        visited[rows[:, None], forest["leaves"][tree, node - num_leaves]] = True
        yield visited
