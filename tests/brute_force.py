"""Brute-force reference implementations in plain Python, favouring clarity over speed."""

import itertools
from collections import Counter, defaultdict

import numpy as np


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def build_weighted_adjacency(weighted_groups) -> dict[str, Counter]:
    """Map each node to its neighbours and their summed edge weights, given (members, weight) pairs."""
    adjacency = defaultdict(Counter)
    for members, weight in weighted_groups:
        for a, b in itertools.permutations(members, 2):
            adjacency[a][b] += weight
    return dict(adjacency)


def bfs_distances(adjacency: dict, source) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def pagerank(adjacency: dict[str, Counter], damping: float = 0.85) -> dict[str, float]:
    node_index = {node: i for i, node in enumerate(adjacency)}
    coefficients = np.eye(len(adjacency))
    for node, neighbours in adjacency.items():
        for neighbour, weight in neighbours.items():
            coefficients[node_index[neighbour], node_index[node]] -= (
                damping * weight / neighbours.total()
            )
    return dict(
        zip(
            adjacency,
            np.linalg.solve(
                coefficients, np.full(len(adjacency), (1 - damping) / len(adjacency))
            ),
            strict=True,
        )
    )


def modularity(adjacency: dict[str, Counter], community: dict) -> float:
    total_weight = sum(neighbours.total() for neighbours in adjacency.values())
    internal_weight = sum(
        weight
        for a in adjacency
        for b, weight in adjacency[a].items()
        if community[a] == community[b]
    )
    volumes = Counter()
    for node, neighbours in adjacency.items():
        volumes[community[node]] += neighbours.total()
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )
