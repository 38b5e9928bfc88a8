"""Test zone ranks, travel times and the rebalancing plan against brute-force references."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from rainfare.fleet.flows import zone_flow_rank
from rainfare.fleet.rebalancing import fleet_rebalancing_plan, plan_rebalancing
from rainfare.fleet.routes import zone_travel_times
from rainfare.fleet.transport import solve_min_cost_flow
from rainfare.schemas import TRIPS, WEATHER_DAYS, ZONE_DISTANCES, ZONES
from tests import brute_force
from tests.compare import select
from tests.rows import create_dataframe, parse_date, trip, to_sorted_tuples


def test_zone_ranks_match_exact_page_rank(spark, data_dir):
    sql = """SELECT pulocationid, dolocationid, count(*) FROM clean
             WHERE pulocationid + dolocationid IS NOT NULL GROUP BY ALL"""
    edges = select(data_dir, sql)
    departures, arrivals = Counter(), Counter()
    for origin, target, trip_count in edges:
        departures[origin] += trip_count
        arrivals[target] += trip_count
    assert to_sorted_tuples(zone_flow_rank(spark, data_dir)) == [
        (zone, departures[zone], arrivals[zone], pytest.approx(rank, abs=1e-10))
        for zone, rank in brute_force.exact_page_rank(edges).items()
    ]


def test_travel_times_match_dijkstra(spark, data_dir):
    sql = """SELECT pulocationid, dolocationid, quantile_disc(seconds, 0.5) FROM facts
             WHERE seconds > 0 AND pulocationid <> dolocationid GROUP BY ALL HAVING count(*) >= 3"""
    edges = select(data_dir, sql)
    direct_seconds = {edge[:2]: edge[2] for edge in edges}
    expected = [
        (*path, direct_seconds.get(path[:2])) for path in brute_force.paths(edges)
    ]
    assert to_sorted_tuples(zone_travel_times(spark, data_dir)) == expected


@pytest.mark.parametrize("seed", range(40))
def test_solver_finds_max_flow_at_min_cost(seed):
    rng = np.random.default_rng(seed)
    cost = np.where(rng.random((3, 3)) < 0.3, np.inf, rng.integers(1, 9, (3, 3)))
    cabs = rng.integers(3, size=6)
    riders = rng.integers(3, size=6)
    supply = np.bincount(cabs, minlength=3)
    demand = np.bincount(riders, minlength=3)
    assignment_costs = (cost[cabs, order] for order in itertools.permutations(riders))
    optimum = min(
        (np.isinf(costs).sum(), costs[np.isfinite(costs)].sum())
        for costs in assignment_costs
    )

    flow = solve_min_cost_flow(cost, supply, demand)

    assert (
        flow.min() >= 0
        and all(flow.sum(axis=1) <= supply)
        and all(flow.sum(axis=0) <= demand)
    )
    assert (6 - flow.sum(), (flow[flow > 0] * cost[flow > 0]).sum()) == optimum


def plan_fleet_moves(
    spark, freed: dict[int, int], wanted: dict[int, int]
) -> list[tuple]:
    """Return the 08:00 moves given cab supply and demand per zone on each of two wet days."""
    days = ["2023-03-01", "2023-03-02"]
    trips = [
        trip(f"{day} {hour}", pulocationid=zone, dolocationid=zone)
        for day in days
        for hour, counts in (("07:00", freed), ("08:00", wanted))
        for zone in Counter(counts).elements()
    ]
    zones = create_dataframe(spark, ZONES, [(zone, "Velmoor") for zone in range(1, 7)])
    weather = create_dataframe(
        spark, WEATHER_DAYS, [(parse_date(day), 5.0, 1.0, 8.0) for day in days]
    )
    distance_rows = [(1, 1, 3, 1.0), (2, 1, 4, 2.0), (3, 2, 3, 2.0), (4, 2, 4, 9.0)]
    distances = create_dataframe(spark, ZONE_DISTANCES, distance_rows)
    plan = plan_rebalancing(
        create_dataframe(spark, TRIPS, trips), zones, weather, distances
    )
    return to_sorted_tuples(
        plan.filter("pickup_hour = 8"),
        "from_zone",
        "to_zone",
        "cab_count",
        "empty_miles",
    )


def test_plan_beats_greedy_assignment_and_reports_unreachable_demand(spark):
    moves = plan_fleet_moves(
        spark, freed={1: 10, 2: 10, 6: 10}, wanted={3: 10, 4: 10, 5: 10}
    )
    assert moves == [(None, 5, 10, None), (1, 4, 10, 20.0), (2, 3, 10, 20.0)]


def test_plan_moves_only_enough_cabs_to_cover_shortfall(spark):
    plans = [
        plan_fleet_moves(spark, freed={1: 30, 3: 5}, wanted={1: 1, 3: n})
        for n in (5, 7, 12)
    ]
    assert plans == [[], [(1, 3, 2, 2.0)], [(1, 3, 7, 7.0)]]


def test_no_pairwise_swap_reduces_plan_distance(spark, data_dir):
    sql = """SELECT from_zone, to_zone, min(road_miles) FROM zone_distances
             WHERE road_miles > 0 AND NOT isnan(road_miles) GROUP BY ALL"""
    miles = {row[:2]: row[2] for row in select(data_dir, sql)}
    moves_by_slot = defaultdict(list)
    for move in (
        fleet_rebalancing_plan(spark, data_dir)
        .filter("from_zone IS NOT NULL")
        .collect()
    ):
        assert (
            move.cab_count > 0
            and move.miles_per_cab == miles[move.from_zone, move.to_zone]
        )
        moves_by_slot[move.severity, move.pickup_hour].append(
            (move.from_zone, move.to_zone)
        )

    assert {severity for severity, _ in moves_by_slot} == {"MEDIUM", "HIGH"}
    for moves in moves_by_slot.values():
        for (a, x), (b, y) in itertools.combinations(moves, 2):
            swapped_miles = miles.get((a, y), np.inf) + miles.get((b, x), np.inf)
            assert miles[a, x] + miles[b, y] <= swapped_miles + 1e-9
