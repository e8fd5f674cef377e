"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance in code points."""
    costs = list(range(len(target) + 1))
    for row, left in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, right in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left != right),
                )
            )
    return costs[-1]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for source, target in edges:
        merged = component_by_node.get(source, {source}) | component_by_node.get(
            target, {target}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def page_rank(nodes: Iterable[Hashable], weights: Mapping[tuple, int]) -> dict:
    """Compute the PageRank fixed point by solving a linear system."""
    index = {node: position for position, node in enumerate(nodes)}
    count = len(index)
    adjacency = np.zeros((count, count))
    for (source, target), weight in weights.items():
        adjacency[index[source], index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(count) - 0.85 * transitions.T, np.full(count, 0.15) / count
            ),
        )
    )
