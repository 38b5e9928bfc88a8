"""Test reports on small synthetic datasets against hand-calculated results."""

import math

import pytest

from rainfare.catalog import QUERIES
from rainfare.storage.reports import load_latest_report
from tests.compare import assert_same_rows
from tests.rows import (
    parse_datetime,
    parse_date,
    trip,
    make_upload_record,
    make_weather_json,
    write_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name: str, expected: list[tuple], **tables) -> None:
        result_df = QUERIES[query_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(result_df.collect(), expected)

    return assert_query_result


def march_date(day: int):
    return parse_date(f"2023-03-{day:02d}")


def city_days(*days: tuple[int, float, float, float]) -> dict[str, list]:
    """Build one trip and one weather row per (day of March, temperature, precipitation, revenue)."""
    return {
        "trips": [
            trip(f"{march_date(day)} 08:00", total_amount=revenue)
            for day, _, _, revenue in days
        ],
        "weather_days": [
            (march_date(day), temperature, 0.0, precip_mm)
            for day, temperature, precip_mm, _ in days
        ],
    }


def test_weather_gaps_are_days_with_no_reading_in_any_fetch(check):
    first_payload = make_weather_json(
        ["2023-03-01", "2023-03-02", "2023-03-03"], [1, None, None]
    )
    second_payload = make_weather_json(
        ["2023-03-03", "2023-03-07", "2023-03-08"], [0, 0, None]
    )
    docs = [
        (1, 5, parse_datetime("2023-04-01"), first_payload),
        (2, 5, parse_datetime("2023-04-02"), second_payload),
    ]
    expected = [
        (5, march_date(2), march_date(2), 1),
        (5, march_date(4), march_date(6), 3),
    ]
    check("site_weather_gaps", expected, weather_docs=docs)


def test_weather_revisions_compare_latest_reading_with_first(check):
    days = ["2023-03-01", "2023-03-02", "2023-03-03", "2023-03-04"]
    docs = [
        (2, 5, parse_datetime("2023-04-01"), make_weather_json(days, [0, 1, 0, 9])),
        (1, 5, parse_datetime("2023-04-02"), make_weather_json(days[:3], [0, 4, 0.25])),
    ]
    check("site_weather_revisions", [(5, 4, 3, 2, 1, 3.0)], weather_docs=docs)


def test_threshold_sweep_splits_days_at_each_precipitation_value(check):
    # The total sum of squares about the mean of 70 is 2,600; the splits explain 1,350 and 2,400.
    expected = [
        (0.0, 1, 2, 100.0, 55.0, 45.0, 27 / 52),
        (1.0, 2, 1, 90.0, 30.0, 200 / 3, 12 / 13),
    ]
    tables = city_days((1, 5.0, 0.0, 100.0), (2, 5.0, 1.0, 80.0), (3, 5.0, 6.0, 30.0))
    check("severity_threshold_sweep", expected, **tables)


def test_wet_days_are_compared_with_dry_days_in_same_temperature_band(check):
    days = (
        (1, 5.0, 0.0, 100.0),
        (2, 9.9, 2.0, 70.0),
        (3, 7.0, 2.0, 50.0),
        (4, -0.1, 2.0, 10.0),
    )
    expected = [
        (5, "LOW", 1, 100.0, 0.0, 0.0, 0.0),
        (5, "HIGH", 2, 60.0, -40.0, -40.0, -80.0),
        (-5, "HIGH", 1, 10.0, None, None, None),
    ]
    check("temperature_revenue_matrix", expected, **city_days(*days))


def test_revenue_loss_is_decomposed_into_volume_fare_tip_and_other_effects(check):
    dry_trips = [trip(minutes=n, tip_amount=2.0, total_amount=13.0) for n in range(4)]
    wet_trips = [
        trip("2023-03-02", n, fare_amount=12.0, tip_amount=1.0, total_amount=15.0)
        for n in range(2)
    ]
    weather = [(march_date(1), 5.0, 0.0, 0.0), (march_date(2), 5.0, 0.0, 9.0)]
    expected = [(None, "HIGH", -22.0, -26.0, 4.0, -2.0, 2.0)]
    check(
        "weather_loss_breakdown",
        expected,
        trips=dry_trips + wet_trips,
        weather_days=weather,
    )


def test_reissue_diff_counts_duplicate_rows_individually(check):
    original_trips = [trip(), trip(), trip(minutes=5)]
    latest_reissue = [trip(minutes=minutes, revision=2) for minutes in (10, 6, 7, 7)]
    reissues = [trip(minutes=5, revision=1), *latest_reissue]
    expected = [(march_date(1), 1, 2, 1, 2, 3)]
    check("reissue_row_changes", expected, trips=original_trips, trip_reissues=reissues)


def test_zone_trips_are_split_at_borough_change_date(check):
    csv_lines = [
        (1, march_date(2), 2, "1,Old,Renamed,"),
        (2, march_date(3), 2, "1,New,Renamed,"),
    ]
    trips = [trip(f"{march_date(day)} 08:00") for day in (1, 2, 3)]
    expected = [
        (1, None, march_date(2), "Old", 2, 24.0),
        (1, march_date(3), None, "New", 1, 12.0),
    ]
    check(
        "zone_borough_history",
        expected,
        trips=trips,
        zones=[(1, "Old")],
        zone_csv_lines=csv_lines,
    )


def test_only_valid_uploads_count_towards_daily_revenue(check):
    uploads = [
        make_upload_record(1),
        make_upload_record(1),
        make_upload_record(2, fare_amount="0"),
        make_upload_record(3, vendorid="x"),
    ]
    expected = [(march_date(1), 1, 36.0, 1, 12.0, 25.0)]
    check(
        "upload_revenue_share",
        expected,
        trips=[trip(total_amount=36.0)],
        trip_uploads=uploads,
    )


def test_zone_loss_baseline_uses_only_dry_days_of_same_weekday(check):
    wednesdays = (1, 5.0, 0.0, 100.0), (8, 5.0, 0.0, 60.0), (15, 5.0, 9.0, 20.0)
    tables = city_days(*wednesdays, (16, 5.0, 9.0, 7.0), (17, 5.0, 0.0, 900.0))
    check("zone_weather_loss", [(1, 80.0, 20.0, 0.25)], **tables)


def test_wet_spell_ends_at_first_dry_day(check):
    days = (
        (1, 5.0, 0.1, 100.0),
        (2, 5.0, 2.0, 70.0),
        (3, 5.0, 3.0, 50.0),
        (4, 5.0, 0.0, 90.0),
    )
    expected = [(march_date(2), march_date(3), 2, 5.0, 2, 60.0, 100.0, 90.0)]
    check("wet_spell_revenue", expected, **city_days(*days))


@pytest.mark.parametrize("pickups, is_anomaly", [(5, False), (6, True)])
def test_demand_is_anomalous_beyond_three_standard_deviations(
    check, pickups, is_anomaly
):
    # Alternating pickup counts of 1 and 3 have a mean of 2 and a standard deviation just over 1.
    daily_counts = enumerate([1, 3] * 14 + [pickups], 1)
    trips = [
        trip(f"{march_date(day)} 08:00", n)
        for day, count in daily_counts
        for n in range(count)
    ]
    expected = [
        (1, march_date(29), pickups, 2.0, math.sqrt(28 / 27), None)
    ] * is_anomaly
    check("zone_demand_anomalies", expected, trips=trips)


def test_outlier_counts_are_stored_alongside_output(spark, tmp_path):
    trips = [trip(vendorid=n) for n in range(20)] + [trip(fare_amount=500.0)]
    QUERIES["outliers_3sigma"](
        spark, write_tables(tmp_path, trips=trips), f"{tmp_path}/out"
    )
    outlier_counts = load_latest_report(spark, f"{tmp_path}/out", "outliers_3sigma")
    assert {measure: count for measure, count in outlier_counts.items() if count} == {
        "fare_amount": 1
    }


def test_experiment_arms_are_compared_with_equal_allocation_and_control(check):
    outcomes = [(1.0, n < 8) for n in range(16)] + [(1.15, n < 2) for n in range(8)]
    outcomes += [(0.85, False), (2.0, True), (1.0, None)]
    quotes = [
        (n, parse_datetime("2023-03-01 08:00"), 1, 10.0, *outcome)
        for n, outcome in enumerate(outcomes)
    ]
    # 25 valid quotes: equal allocation gives an expected 5 per arm, with a standard deviation of 2.
    expected = [
        ("HIGH", 0.85, 1, 0, -2.0, 0.0, 0.0, None),
        ("HIGH", 1.0, 16, 8, 5.5, 0.5, 1.0, None),
        ("HIGH", 1.15, 8, 2, 1.5, 0.25, 0.575, 0.575 * math.sqrt(0.75 / 2 + 0.5 / 8)),
    ]
    weather = [(march_date(1), 5.0, 0.0, 3.0)]
    check(
        "price_experiment_readout",
        expected,
        price_quotes=quotes + quotes[:3],
        weather_days=weather,
    )


def test_detour_exceeds_shortest_reference_distance_by_more_than_tolerance(check):
    trips = [
        trip(trip_distance=miles, fare_amount=20.0) for miles in (2.0, 3.0, 4.0, 8.0)
    ]
    trips += [trip(dolocationid=9), trip(vendorid=2, pulocationid=2, dolocationid=1)]
    zone_distances = [(1, 1, 2, 2.0), (2, 1, 2, 7.0), (3, 2, 1, 0.0)]
    expected = [(1, "LOW", 5, 4, 2, 50.0, 10.0 + 15.0), (2, "LOW", 1, 0, 0, None, 0.0)]
    weather = [(march_date(1), 5.0, 0.0, 0.0)]
    check(
        "vendor_detours",
        expected,
        trips=trips,
        zone_distances=zone_distances,
        weather_days=weather,
    )
