"""Single-machine, dense-matrix reference implementations for testing the distributed graph algorithms."""

from __future__ import annotations

import numpy as np


def page_rank(
    nodes: list[int], edges: list[tuple], damping: float = 0.85
) -> dict[int, float]:
    n = len(nodes)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - damping * transition_matrix.T, np.full(n, (1 - damping) / n)
            ),
        )
    )


def all_pairs_shortest_paths(edges: list[tuple]) -> list[tuple]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    costs = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, cost in edges:
        costs[nodes.index(source), nodes.index(target)] = cost
    for k in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [k]] + costs[[k], :])
    return [
        (nodes[i], nodes[j], float(costs[i, j]))
        for i, j in np.argwhere(np.isfinite(costs))
        if i != j
    ]
