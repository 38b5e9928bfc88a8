"""Solver for the hourly transportation problem of assigning surplus cabs to deficit zones."""

import numpy as np
import pandas as pd


def solve_min_cost_flow(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Compute the integer min-cost maximum flow from supply rows to demand columns.

    Costs are integer-valued, or infinite where no edge exists. Uses successive shortest paths:
    augment along the cheapest path to unmet demand, rerouting existing flow where beneficial.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    supply, demand = supply.copy(), demand.copy()
    while path := _find_augmenting_path(cost, flow, supply > 0, demand > 0):
        rows, columns = path
        reverse_edges = rows[:-1], columns[1:]
        bottleneck = min(supply[rows[-1]], demand[columns[0]], *flow[reverse_edges])
        flow[rows, columns] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[rows[-1]] -= bottleneck
        demand[columns[0]] -= bottleneck
    return flow


def _find_augmenting_path(
    cost: np.ndarray, flow: np.ndarray, has_supply: np.ndarray, has_demand: np.ndarray
) -> tuple[list[int], list[int]] | None:
    """Return the rows and columns of the cheapest augmenting path, from demand back to supply."""
    reverse_cost = np.where(flow > 0, -cost, np.inf)
    row_dist = np.where(has_supply, 0.0, np.inf)
    column_dist = np.full(cost.shape[1], np.inf)
    row_parent = np.full(cost.shape[0], -1)
    column_parent = np.full(cost.shape[1], -1)
    while _relax(column_dist, column_parent, (row_dist[:, None] + cost).T):
        _relax(row_dist, row_parent, column_dist + reverse_cost)
    demand_dist = np.where(has_demand, column_dist, np.inf)
    if np.isinf(demand_dist).all():
        return None
    rows = []
    columns = []
    column = demand_dist.argmin()
    while column >= 0:
        columns.append(column)
        rows.append(column_parent[column])
        column = row_parent[rows[-1]]
    return rows, columns


def _relax(best: np.ndarray, parent: np.ndarray, candidates: np.ndarray) -> bool:
    """Relax ``best`` in place with the row minima of ``candidates``; return whether it changed."""
    min_dist = candidates.min(axis=1)
    improved = min_dist < best
    best[improved], parent[improved] = min_dist[improved], candidates[improved].argmin(
        axis=1
    )
    return improved.any()


def choose_moves(options: pd.DataFrame) -> pd.DataFrame:
    """Select the optimal moves and add their ``cab_count``.

    ``options`` has one candidate move per row, with columns origin, target, cost, spare and short.
    """
    _, first_origin_idx, row_idx = np.unique(
        options["origin"], return_index=True, return_inverse=True
    )
    _, first_target_idx, col_idx = np.unique(
        options["target"], return_index=True, return_inverse=True
    )
    cost = np.full((len(first_origin_idx), len(first_target_idx)), np.inf)
    cost[row_idx, col_idx] = options["cost"]
    supply = options["spare"].to_numpy()
    demand = options["short"].to_numpy()
    cab_counts = solve_min_cost_flow(
        cost, supply[first_origin_idx], demand[first_target_idx]
    )[row_idx, col_idx]
    return options.assign(cab_count=cab_counts)[cab_counts > 0]
