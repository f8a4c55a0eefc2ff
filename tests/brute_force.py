"""Brute-force reference implementations of the library's distributed search algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import numpy as np

Position = tuple[float, float]


def position(row: dict) -> Position:
    """Return a row's (latitude, longitude)."""
    return row["latitude"], row["longitude"]


def distances_km(
    origins: Sequence[Position], targets: Sequence[Position]
) -> np.ndarray:
    """Return the haversine distance from every origin to every target."""
    a = np.reshape(origins, (-1, 1, 2))
    b = np.reshape(targets, (1, -1, 2))
    hav = np.sin(np.radians(b - a) / 2) ** 2
    cos_product = np.cos(np.radians(a[..., 0])) * np.cos(np.radians(b[..., 0]))
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(hav[..., 0] + cos_product * hav[..., 1], 1)))
    )


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        costs = [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left != right),
                )
            )
        prev_costs = costs
    return prev_costs[-1]


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the `keys` columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)
