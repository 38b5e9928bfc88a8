"""Test that pricing follows the experiment data and leaves fares unchanged without evidence."""

import itertools
import math
import os

import numpy as np
import pytest

from rainfare.models.pricing import (
    PricingConfig,
    dynamic_pricing_policy,
    estimate_elasticities,
    optimize_multipliers,
    compute_baseline_demand,
    compute_elasticity_stats,
)
from rainfare.sources.inputs import open_inputs
from tests.compare import select
from tests.rows import parse_datetime, parse_date, trip, to_sorted_tuples, write_tables

DATE_BY_SEVERITY = {"LOW": "2023-03-01", "MEDIUM": "2023-03-02", "HIGH": "2023-03-03"}
WEATHER = [
    (parse_date(day), 5.0, 1.0, mm)
    for day, mm in zip(DATE_BY_SEVERITY.values(), (0.0, 0.3, 9.0))
]
MULTIPLIERS = (0.85, 0.95, 1.0, 1.05, 1.15)
TRUE_ELASTICITIES = {
    (1, "HIGH"): 0.2,
    (1, "LOW"): 1.0,
    (2, "HIGH"): 0.6,
    (2, "LOW"): 1.4,
    (3, "HIGH"): 1.0,
    (3, "LOW"): 1.8,
}


def write_pricing_tables(folder, quotes) -> str:
    """Write trips for three zones per severity; quotes are (zone, severity, multiplier, booked)."""
    trips = [
        trip(f"{day} 08:00", pulocationid=zone)
        for day in DATE_BY_SEVERITY.values()
        for zone in (1, 2, 3)
    ]
    quote_times = {
        severity: parse_datetime(f"{day} 08:00")
        for severity, day in DATE_BY_SEVERITY.items()
    }
    quote_rows = [
        (n, quote_times[severity], zone, 10.0, *rest)
        for n, (zone, severity, *rest) in enumerate(quotes)
    ]
    return write_tables(
        folder,
        trips=trips,
        weather_days=WEATHER,
        price_quotes=quote_rows + quote_rows[:50] * 99,
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    quotes = [
        (*segment, multiplier, rider < 5000 * math.exp(-elasticity * (multiplier - 1)))
        for (segment, elasticity), multiplier in itertools.product(
            TRUE_ELASTICITIES.items(), MULTIPLIERS
        )
        for rider in range(7000)
    ]
    return write_pricing_tables(
        tmp_path_factory.mktemp("planted"), [*quotes, (1, "LOW", 115.0, True)]
    )


@pytest.mark.parametrize("prior", [0.5, 2.0])
def test_recovers_wet_and_dry_elasticities_regardless_of_prior(
    spark, planted_dir, prior
):
    policy = dynamic_pricing_policy(
        spark, planted_dir, PricingConfig(prior_elasticity=prior)
    )
    segments = {(row.pulocationid, row.severity): row for row in policy.collect()}
    assert {
        key: segments[key].elasticity for key in TRUE_ELASTICITIES
    } == pytest.approx(TRUE_ELASTICITIES, abs=0.1)
    assert [segments[key].multiplier for key in TRUE_ELASTICITIES] == [
        1.15,
        1.0,
        1.15,
        0.85,
        1.0,
        0.85,
    ]
    without_quotes = [segments[zone, "MEDIUM"] for zone in (1, 2, 3)]
    assert {(row.quotes, row.supported, row.multiplier) for row in without_quotes} == {
        (0, False, 1.0)
    }


def test_sparse_quotes_leave_fares_unchanged_despite_duplicates(spark, tmp_path):
    quotes = [(1, "LOW", multiplier, multiplier < 1) for multiplier in MULTIPLIERS * 4]
    policy = dynamic_pricing_policy(spark, write_pricing_tables(tmp_path, quotes))
    assert set(to_sorted_tuples(policy, "supported", "multiplier")) == {(False, 1.0)}


def test_policy_beats_every_fixed_multiplier_on_held_out_quotes(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    inputs = open_inputs(spark, data_dir)
    elasticity_stats = compute_elasticity_stats(
        inputs.price_quotes.filter("quote_id % 2 = 0"), inputs.weather_days
    )
    baseline_demand = compute_baseline_demand(inputs.clean_trips, inputs.weather_days)
    policy = optimize_multipliers(
        estimate_elasticities(baseline_demand, elasticity_stats, inputs.zones)
    ).collect()
    multiplier_by_segment = {
        row[:3]: min(MULTIPLIERS, key=lambda m: abs(m - row.multiplier))
        for row in policy
    }
    sql = """SELECT pulocationid, hour(quoted_at), severity, multiplier, count(DISTINCT quote_id)
             FROM price_quotes JOIN graded_weather ON weather_date = quoted_at::DATE
             WHERE booked AND quote_id % 2 = 1 GROUP BY ALL"""
    bookings = [
        row for row in select(data_dir, sql) if row[:3] in multiplier_by_segment
    ]

    policy_revenue = sum(
        row[3] * row[4] for row in bookings if row[3] == multiplier_by_segment[row[:3]]
    )

    assert all(
        policy_revenue > sum(m * row[4] for row in bookings if row[3] == m)
        for m in MULTIPLIERS
    )


def test_multiplier_maximizes_expected_fares_in_supported_segments(spark, data_dir):
    policy = dynamic_pricing_policy(spark, data_dir).collect()
    sql = """SELECT DISTINCT pulocationid, pickup_hour, severity FROM facts
             WHERE pulocationid IS NOT NULL AND severity IS NOT NULL"""
    assert sorted(row[:3] for row in policy) == sorted(select(data_dir, sql))
    candidates = np.linspace(0.85, 1.15, 31)
    for row in policy:
        fares = (
            row.base_fares
            * candidates
            * np.exp(-max(row.elasticity, 0) * (candidates - 1))
        )
        expected = fares.max() if row.supported else row.base_fares
        assert row.expected_fares == pytest.approx(expected, rel=1e-6)
