"""Tests that each query with a SQL specification returns the same result as that SQL."""

import pytest

from rainfare.catalog import QUERIES
from rainfare.sql_specs import load_specs
from tests.compare import assert_matches_sql

SPECS = load_specs()


def test_every_sql_spec_has_a_registered_query():
    assert set(SPECS) <= set(QUERIES)


@pytest.mark.parametrize("name", SPECS)
def test_query_matches_sql_spec(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SPECS[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in SPECS:
        assert_matches_sql(result, SPECS[name], empty_dir)
    else:
        expected_row_counts = {
            "approx_column_profile": 20,
            "daily_revenue_forecast": 30,
            "fare_weather_regression": 1,
        }
        assert len(result.collect()) == expected_row_counts.get(name, 0)
