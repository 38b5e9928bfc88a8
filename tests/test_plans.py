"""Test the physical plan properties that determine job cost at scale."""

import re

import pytest

from rainfare.catalog import QUERIES
from rainfare.sql_specs import load_specs
from tests.compare import assert_matches_sql

FULL_ROW_SHUFFLE_PATTERN = r"Exchange hashpartitioning\(.*airport_fee.*\n"

# Reports that run as a single lazy plan from the raw trips to the result.
SINGLE_PASS_REPORTS = [
    "approx_trip_percentiles",
    "borough_sensitivity",
    "borough_summary",
    "charge_total_mismatches",
    "cross_filter_cube",
    "drilldown_rollup",
    "executive_summary",
    "filter_weather_mart",
    "fleet_allocation",
    "hourly_weather_impact",
    "monthly_pricing_opportunity",
    "peak_hours",
    "revenue_fit_quadrants",
    "revenue_trend",
    "severity_threshold_sweep",
    "severity_waterfall",
    "temperature_revenue_matrix",
    "top_routes_by_borough",
    "unmatched_join_keys",
    "vendor_monthly_share",
    "weather_correlation",
    "weather_loss_breakdown",
    "wet_spell_revenue",
    "zone_borough_history",
    "zone_net_flow",
]


@pytest.fixture
def plan_of(spark, city_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)

    def explain_query(name: str) -> str:
        QUERIES[name](session, city_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", SINGLE_PASS_REPORTS)
def test_valid_trips_are_shuffled_once_after_map_side_deduplication(plan_of, name):
    plan = plan_of(name)
    (shuffle_child,) = re.findall(f"{FULL_ROW_SHUFFLE_PATTERN}(.*)", plan)
    assert "HashAggregate" in shuffle_child
    assert (
        "GreaterThan(trip_distance,0.0)" in plan
        and "GreaterThan(fare_amount,0.0)" in plan
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_dashboard_filters_are_pushed_below_shuffle(plan_of):
    plan = plan_of("filter_weather_mart")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2023-02-01" in plan
    assert "LessThan(tpep_pickup_datetime,2023-05-01" in plan
    _, before_shuffle = re.split(FULL_ROW_SHUFFLE_PATTERN, plan)
    assert before_shuffle.count("LeftSemi") == 2


def test_profile_prunes_columns_and_avoids_hash_shuffle(plan_of):
    plan = plan_of("valid_record_rate")
    assert "total_amount" not in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["daily_aggregations", "reversed_fare_matching", "trips_in_progress"]
)
def test_results_match_sql_with_auto_broadcast_disabled(spark, odd_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(QUERIES[name](session, odd_dir), load_specs()[name], odd_dir)
