"""Test sketches, sampling and the bootstrap against exact results and error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from rainfare.insights.dashboard import dashboard_trip_sample
from rainfare.insights.sketches import approx_distinct_routes, approx_trip_percentiles
from rainfare.insights.weather_impact import weather_loss_interval
from rainfare.quality.profiles import approx_column_profile
from rainfare.schemas import TRIPS
from tests.compare import select


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT pickup_borough, name, list(value) FROM (
        UNPIVOT (SELECT *, seconds / 60 AS trip_duration_minutes FROM facts)
        ON fare_amount, trip_distance, trip_duration_minutes) GROUP BY ALL"""
    exact = {
        (borough, name): np.sort(values)
        for borough, name, values in select(data_dir, sql)
    }
    rows = approx_trip_percentiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (*k, p) for k in exact for p in (50, 90, 99)
    )
    for borough, name, pct, count, estimate in rows:
        ranks = np.flatnonzero(exact[borough, name] == estimate) + 1
        assert count == len(exact[borough, name])
        assert np.abs(ranks - count * pct / 100).min() <= 0.002 * count + 1


def test_approx_distinct_routes_are_close_to_exact_counts(spark, data_dir):
    sql = """SELECT kind, start, count(*), count(DISTINCT route) FROM (
        SELECT unnest(['day', 'month', 'all']) AS kind, (pulocationid, dolocationid) AS route,
               unnest([pickup_date, date_trunc('month', pickup_date)::DATE, NULL]) AS start
        FROM facts WHERE pickup_date IS NOT NULL AND pulocationid + dolocationid IS NOT NULL)
        GROUP BY ALL"""
    expected = {
        row[:2]: (row[2], approx_count(row[3])) for row in select(data_dir, sql)
    }
    assert {
        row[:2]: row[2:] for row in approx_distinct_routes(spark, data_dir).collect()
    } == expected


def test_approx_column_profile_is_close_to_exact_counts(spark, data_dir):
    columns = dict(zip(TRIPS.names, zip(*select(data_dir, "SELECT * FROM trips"))))
    rows = approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == TRIPS.names
    for name, non_missing_count, estimate in rows:
        non_missing = [
            value for value in columns[name] if value is not None and value == value
        ]
        assert (non_missing_count, estimate) == (
            len(non_missing),
            approx_count(len(set(non_missing))),
        )
        assert bool(non_missing) <= estimate <= non_missing_count


def test_stratified_sample_has_expected_size_weights_and_distribution(spark, data_dir):
    sample_df = dashboard_trip_sample(spark, data_dir)
    population = defaultdict(list)
    sampled = defaultdict(list)
    for row in select(
        data_dir, f"SELECT {', '.join(sample_df.columns[:-1])} FROM facts"
    ):
        population[row[:2]].append(row)
    for row in sample_df.collect():
        sampled[row[:2]].append(row)

    assert set(sampled) == set(population)
    for stratum, trips in population.items():
        size = min(len(trips), max(100, math.ceil(len(trips) / 100)))
        assert [row.weight for row in sampled[stratum]] == [len(trips) / size] * size
        assert Counter(row[:-1] for row in sampled[stratum]) <= Counter(trips)
        fares = np.sort([row[-1] for row in trips])
        sampled_fares = np.sort([row.fare_amount for row in sampled[stratum]])
        cdf_diffs = (
            np.searchsorted(fares, fares) / len(trips)
            - np.searchsorted(sampled_fares, fares) / size
        )
        assert np.abs(cdf_diffs).max() <= 0.3
    assert Counter(dashboard_trip_sample(spark, data_dir).collect()) == Counter(
        sample_df.collect()
    )


def test_loss_interval_matches_bootstrap_with_more_resamples(spark, data_dir):
    revenue_by_severity = dict(
        select(data_dir, "SELECT severity, list(revenue) FROM city_days GROUP BY 1")
    )
    rng = np.random.default_rng(0)

    def resample_means(severity):
        return rng.choice(
            sorted(revenue_by_severity[severity]),
            (100_000, len(revenue_by_severity[severity])),
        ).mean(axis=1)

    rows = weather_loss_interval(spark, data_dir).collect()
    assert {row.severity for row in rows} == {"MEDIUM", "HIGH"}
    for row in rows:
        wet = revenue_by_severity[row.severity]
        dry = revenue_by_severity["LOW"]
        bounds = np.percentile(
            100 * (1 - resample_means(row.severity) / resample_means("LOW")),
            [2.5, 97.5],
        )
        assert (row.day_count, row.low_day_count) == (len(wet), len(dry))
        assert row.loss_pct == pytest.approx(100 * (1 - np.mean(wet) / np.mean(dry)))
        assert [row.lower_pct, row.upper_pct] == pytest.approx(
            bounds, abs=np.ptp(bounds) / 10
        )
