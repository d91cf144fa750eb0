"""Brute-force reference implementations of the algorithms, for small inputs."""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, result = {*nodes, *neighbours}, []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        result.append(component)
    return result


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from the angle between position vectors, independently of the library's formula."""
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    east = math.cos(lat_b) * math.sin(lon_b - lon_a)
    north = math.cos(lat_a) * math.sin(lat_b) - math.sin(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_b - lon_a)
    dot = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
        lat_b
    ) * math.cos(lon_b - lon_a)
    return 6371 * math.atan2(math.hypot(east, north), dot)


def clusters(
    positions: dict[str, tuple[float, float]], radius_km: float
) -> list[tuple[str, str, int]]:
    edges = [
        (a, b)
        for a, b in combinations(positions, 2)
        if distance_km(positions[a], positions[b]) <= radius_km
    ]
    return sorted(
        (name, min(cluster), len(cluster))
        for cluster in components(positions, edges)
        for name in cluster
    )


def pagerank(nodes: list, weights: dict[tuple, int], damping: float) -> dict:
    """Compute PageRank by solving directly for the stationary distribution."""
    n = len(nodes)
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
            ),
        )
    )


def allocation(counts: dict[tuple, int], iterations: int) -> dict[tuple, float]:
    estimates = {cell: float(n) for cell, n in counts.items() if None not in cell}
    for _ in range(iterations):
        row_totals, column_totals = Counter(), Counter()
        for (row, column), value in estimates.items():
            row_totals[row] += value
            column_totals[column] += value
        estimates = {
            (row, column): counts[row, column]
            + counts.get((row, None), 0) * value / row_totals[row]
            + counts.get((None, column), 0) * value / column_totals[column]
            for (row, column), value in estimates.items()
        }
    return estimates
