"""Single-machine reference implementations of the distributed algorithms."""

import heapq
from collections import defaultdict

import numpy as np


def exact_page_rank(edges: list[tuple], damping: float = 0.85) -> dict[int, float]:
    """Compute PageRank for (origin, target, weight) edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for origin, target, weight in edges:
        weights[node_index[origin], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def paths(edges: list[tuple]) -> list[tuple]:
    """Return all-pairs shortest paths (Dijkstra) as sorted (origin, target, cost, hops) tuples."""
    adjacency = defaultdict(list)
    for origin, target, cost in edges:
        adjacency[origin].append((target, cost))
    shortest_paths = []
    for origin in list(adjacency):
        visited, queue = {}, [(0, 0, origin)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in visited:
                visited[node] = cost, hops
                for target, edge_cost in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
        shortest_paths += [
            (origin, node, *best) for node, best in visited.items() if node != origin
        ]
    return sorted(shortest_paths)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
