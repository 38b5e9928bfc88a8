"""Tests for trip cleaning, enrichment and aggregation, using rows that are easy to verify."""

import pytest

from rainfare.functions.severity import SeverityBands
from rainfare.operators.aggregates import (
    aggregate_by_day_and_borough,
    aggregate_by_hour_and_weekday,
)
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.enrichment import (
    enrich_trips,
    with_pickup_borough,
    with_trip_metrics,
)
from rainfare.plans.marts import filter_mart, build_mart_rows
from rainfare.schemas import PROCESSED_TRIPS, TRIPS, WEATHER_DAYS, ZONES
from tests.rows import (
    NAN,
    parse_datetime,
    create_dataframe,
    parse_date,
    trip,
    to_sorted_tuples,
)


def clean_and_enrich_trips(spark, trips, zones=((1, "Velmoor"),), weather=()):
    cleaned_trips = clean_trips(create_dataframe(spark, TRIPS, trips))
    return enrich_trips(
        cleaned_trips,
        create_dataframe(spark, ZONES, zones),
        create_dataframe(spark, WEATHER_DAYS, weather),
    )


def test_clean_trips_deduplicates_before_filling_nulls(spark):
    rows = [
        trip(vendorid=None),
        trip(vendorid=None),
        trip(vendorid=0),
        trip(total_amount=NAN),
    ]
    cleaned_trips = clean_trips(create_dataframe(spark, TRIPS, rows))
    assert to_sorted_tuples(cleaned_trips, "vendorid", "total_amount") == [
        (0, 12.0),
        (0, 12.0),
        (1, 0.0),
    ]


def test_clean_trips_drops_rows_without_positive_distance_and_fare(spark):
    invalid_values = [None, NAN, 0.0, -1.0]
    rows = [
        trip(**{name: value})
        for name in ("trip_distance", "fare_amount")
        for value in invalid_values
    ]
    assert clean_trips(create_dataframe(spark, TRIPS, rows)).count() == 0


def test_clean_trips_deduplicates_by_key_and_ignores_column_name_case(spark):
    schema = "trip_id long, VendorID long, Trip_Distance double, Fare_Amount double"
    trips = create_dataframe(
        spark, schema, [(1, None, 1.0, 5.0), (1, None, 1.5, 5.0), (2, 4, 1.0, 5.0)]
    )
    assert to_sorted_tuples(clean_trips(trips, ["trip_id"]), "trip_id", "VendorID") == [
        (1, 0),
        (2, 4),
    ]


def test_duration_truncates_timestamps_to_seconds_and_ignores_daylight_saving(spark):
    dst_trip = trip(
        "2023-03-12 01:30:00.9",
        tpep_dropoff_datetime=parse_datetime("2023-03-12 03:30:00.1"),
    )
    (row,) = with_trip_metrics(create_dataframe(spark, TRIPS, [dst_trip])).collect()
    assert (row.trip_duration_minutes, row.avg_speed_mph, row.fare_per_mile) == (
        120.0,
        1.0,
        5.0,
    )
    assert (row.pickup_hour, row.pickup_day_of_week, row.pickup_month) == (1, 1, 3)


def test_undefined_rates_are_zero(spark):
    rows = [trip(minutes=0), trip(minutes=-3), trip(None, trip_distance=0.0)]
    metrics = with_trip_metrics(create_dataframe(spark, TRIPS, rows))
    assert to_sorted_tuples(
        metrics, "trip_duration_minutes", "avg_speed_mph", "fare_per_mile"
    ) == [
        (None, 0.0, 0.0),
        (-3.0, 0.0, 5.0),
        (0.0, 0.0, 5.0),
    ]


def test_enrichment_keeps_unmatched_trips_and_matches_declared_schema(spark):
    processed_trips = clean_and_enrich_trips(
        spark, [trip(pulocationid=99), trip(None, pulocationid=None)]
    )
    assert (
        to_sorted_tuples(processed_trips, "pickup_borough", "precip")
        == [(None, None)] * 2
    )
    assert processed_trips.schema.simpleString() == PROCESSED_TRIPS.simpleString()


def test_zone_left_join_returns_all_matches_for_duplicate_join_key(spark):
    zones = create_dataframe(spark, ZONES, [(1, "A"), (1, "B")])
    trips_with_borough = with_pickup_borough(
        create_dataframe(spark, TRIPS, [trip()]), zones
    )
    assert to_sorted_tuples(trips_with_borough, "pickup_borough") == [("A",), ("B",)]


def test_severity_at_threshold_is_independent_of_trip_count(spark):
    precip_by_date = {
        "2023-03-01": 0.1,
        "2023-03-02": 0.5,
        "2023-03-03": 0.6,
        "2023-03-04": None,
    }
    trips = [trip(day, minutes=n) for day in precip_by_date for n in range(3)]
    weather = [
        (parse_date(day), 1.0, 0.0, precip) for day, precip in precip_by_date.items()
    ]
    mart = build_mart_rows(
        aggregate_by_day_and_borough(
            clean_and_enrich_trips(spark, trips, weather=weather)
        )
    )
    expected_severities = [(None, "LOW"), (0.1, "LOW"), (0.5, "MEDIUM"), (0.6, "HIGH")]
    assert (
        to_sorted_tuples(mart, "avg_precip", "precipitation_severity")
        == expected_severities
    )


def test_fare_stddev_is_null_for_single_trip(spark):
    assert to_sorted_tuples(
        aggregate_by_hour_and_weekday(clean_and_enrich_trips(spark, [trip()]))
    ) == [(8, 4, 1, 10.0, None)]


@pytest.mark.parametrize(
    "filters, kept",
    [
        ({}, [None, "A", "a "]),
        ({"boroughs": ["A"]}, ["A"]),
        ({"boroughs": []}, []),
        ({"first_date": parse_date("2023-03-02")}, ["a "]),
        ({"last_date": parse_date("2023-03-01")}, ["A"]),
        ({"min_precip": 0.0}, ["A", "a "]),
    ],
)
def test_mart_filters_are_optional_and_exclude_nulls(spark, filters, kept):
    schema = "pickup_date timestamp_ntz, pickup_borough string, avg_precip double"
    mart = create_dataframe(
        spark,
        schema,
        [
            (parse_datetime("2023-03-01"), "A", 0.0),
            (parse_datetime("2023-03-02"), "a ", 0.5),
            (),
        ],
    )
    assert to_sorted_tuples(filter_mart(mart, **filters), "pickup_borough") == [
        (borough,) for borough in kept
    ]


def test_severity_bands_require_ascending_thresholds():
    with pytest.raises(ValueError):
        SeverityBands(medium_above=2.0, high_above=1.0)
