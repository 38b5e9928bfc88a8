"""Tests that incremental loads and merges are idempotent, order-independent and crash-safe."""

from pathlib import Path

import pytest

from rainfare.operators.aggregates import aggregate_by_day_and_borough
from rainfare.plans.incremental import DailyTable
from rainfare.plans.reissues import TripStore, apply_trip_reissues
from rainfare.plans.upload_ingest import UploadStore
from rainfare.plans.weather_upkeep import RevisableMart, SiteWeatherTable
from rainfare.plans.zone_upkeep import ZoneLookup
from rainfare.schemas import (
    TRIP_REISSUES,
    TRIP_UPLOADS,
    TRIPS,
    WEATHER_DAYS,
    WEATHER_DOCS,
    WEATHER_UPDATES,
    ZONE_CSV_LINES,
    ZONES,
)
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import DeliveryError
from rainfare.storage.journal import Journal
from tests.rows import (
    parse_datetime,
    create_dataframe,
    parse_date,
    trip,
    to_sorted_tuples,
    make_upload_record,
    make_weather_json,
    write_parquet_file,
)


def power_cut(*_):
    raise OSError("power cut")


def test_retrying_interrupted_monthly_load_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    zones = create_dataframe(spark, ZONES, [(1, "Velmoor")])
    late_trip = trip(
        minutes=20, fare_amount=20.0, source_month=parse_date("2023-04-01")
    )
    april_path = write_parquet_file(tmp_path / "in/april.parquet", TRIPS, [late_trip])
    table = DailyTable(spark, str(tmp_path))
    table.load(
        write_parquet_file(tmp_path / "in/march.parquet", TRIPS, [trip(), trip()]),
        zones,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", power_cut)
        table.load(april_path, zones)

    reopened_table = DailyTable(spark, str(tmp_path))
    assert [reopened_table.load(april_path, zones) for _ in range(2)] == [
        [parse_date("2023-04-01")],
        [],
    ]
    assert to_sorted_tuples(
        reopened_table.read(create_dataframe(spark, WEATHER_DAYS, []))
    ) == [
        (parse_datetime("2023-03-01"), "Velmoor", 2, 2.0, 15.0, 24.0, 15.0, None, None)
    ]


def test_backfill_loads_months_in_chronological_order_regardless_of_age(
    spark, tmp_path
):
    months = [
        parse_date("0001-01-01"),
        *[parse_date(f"2022-{month:02d}-01") for month in range(1, 13)],
    ]
    for i, month in enumerate(reversed(months)):
        write_parquet_file(
            tmp_path / f"in/{i}.parquet", TRIPS, [trip(source_month=month)]
        )
    table = DailyTable(spark, str(tmp_path))
    assert table.load(f"{tmp_path}/in", create_dataframe(spark, ZONES, [])) == months
    assert to_sorted_tuples(
        table.read(create_dataframe(spark, WEATHER_DAYS, [])), "trip_count"
    ) == [(13,)]


def test_load_rejects_trips_with_null_source_month(spark, tmp_path):
    trips_path = write_parquet_file(
        tmp_path / "in/a.parquet", TRIPS, [trip(), trip(source_month=None)]
    )
    with pytest.raises(ValueError, match="source_month"):
        DailyTable(spark, str(tmp_path)).load(
            trips_path, create_dataframe(spark, ZONES, [])
        )


def test_load_skips_processed_files_and_rejects_new_files_for_loaded_months(
    spark, tmp_path
):
    table = DailyTable(spark, str(tmp_path))
    zones = create_dataframe(spark, ZONES, [])
    input_dir = tmp_path / "in coming"
    for part in ("a", "b"):
        write_parquet_file(input_dir / f"march_{part}.parquet", TRIPS, [trip()])
    assert table.load(str(input_dir), zones) == [parse_date("2023-03-01")]

    (input_dir / "march_a.parquet").write_text("made unreadable for the test")
    write_parquet_file(
        input_dir / "april.parquet",
        TRIPS,
        [trip(source_month=parse_date("2023-04-01"))],
    )
    assert table.load(str(input_dir), zones) == [parse_date("2023-04-01")]

    write_parquet_file(input_dir / "march_c.parquet", TRIPS, [trip(minutes=3)])
    with pytest.raises(
        DeliveryError, match="march_c.parquet is new, but 2023-03-01 was loaded"
    ):
        table.load(str(input_dir), zones)
    assert to_sorted_tuples(
        table.read(create_dataframe(spark, WEATHER_DAYS, [])), "trip_count"
    ) == [(2,)]


def test_partially_written_reissue_is_rewritten_on_retry(spark, tmp_path, monkeypatch):
    reissue = create_dataframe(
        spark, TRIP_REISSUES, [trip(minutes=n, revision=1) for n in range(8)]
    )
    store = TripStore(spark, str(tmp_path))
    store.start_with(create_dataframe(spark, TRIPS, [trip()]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", power_cut)
        store.apply(reissue.repartition(2))
    Path(store.read().inputFiles()[0].removeprefix("file://")).unlink()
    assert 0 < store.read().count() < 8

    store.apply(reissue)

    assert to_sorted_tuples(store.read()) == to_sorted_tuples(reissue)


def test_only_newer_revision_overwrites_partition(spark, tmp_path):
    def make_reissue(revision):
        return create_dataframe(
            spark,
            TRIP_REISSUES,
            [trip(revision=revision, total_amount=float(revision))],
        )

    store = TripStore(spark, str(tmp_path))
    store.start_with(
        create_dataframe(spark, TRIPS, [trip(), trip(minutes=5), trip(vendorid=None)])
    )
    other_vendor_files = {
        path for path in store.read().inputFiles() if "vendorid=1" not in path
    }
    store.apply(make_reissue(2))
    files_after_reissue = set(store.read().inputFiles())
    store.apply(make_reissue(2))
    store.apply(make_reissue(1))

    assert other_vendor_files < files_after_reissue == set(store.read().inputFiles())
    stored_rows = to_sorted_tuples(store.read(), "vendorid", "revision", "total_amount")
    assert stored_rows == [(None, None, 12.0), (1, 2, 2.0)]


def test_apply_trip_reissues_returns_same_report_on_rerun(spark, odd_dir, tmp_path):
    first_report, second_report = (
        to_sorted_tuples(apply_trip_reissues(spark, odd_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_report == second_report


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_weather_upsert_keeps_latest_fetch_including_nulls_regardless_of_order(
    spark, tmp_path, order
):
    docs = [
        (
            9,
            1,
            parse_datetime("2023-03-01"),
            make_weather_json(["2023-01-31", "2023-02-01"], [1, 2]),
        ),
        (
            3,
            1,
            parse_datetime("2023-04-01"),
            make_weather_json(["2023-02-01", "2023-02-01"], [5, None]),
        ),
    ]
    table = SiteWeatherTable(spark, str(tmp_path))
    for doc_index in order:
        table.merge(create_dataframe(spark, WEATHER_DOCS, [docs[doc_index]]))
    expected = [(parse_date("2023-01-31"), 1.0, 9), (parse_date("2023-02-01"), None, 3)]
    assert (
        to_sorted_tuples(table.read(), "weather_date", "precip", "doc_id") == expected
    )


def test_weather_revision_updates_matching_mart_rows_once_and_ignores_stale_updates(
    spark, odd_dir, tmp_path
):
    mart = RevisableMart(spark, str(tmp_path))
    mart.rebuild(
        aggregate_by_day_and_borough(open_inputs(spark, odd_dir).processed_trips)
    )
    original_rows = to_sorted_tuples(mart.read())
    revised_date = parse_datetime("2023-03-01")
    update = create_dataframe(
        spark,
        WEATHER_UPDATES,
        [(1, parse_datetime("2023-07-02"), "2023-03-01", "", "", "4")],
    )
    stale_update = create_dataframe(
        spark,
        WEATHER_UPDATES,
        [(2, parse_datetime("2023-07-01"), "2023-03-01", "", "", "0.3")],
    )

    assert mart.revise(update).count() == sum(
        row[0] == revised_date for row in original_rows
    )
    assert mart.revise(update).count() == 0
    assert mart.revise(stale_update).count() == 0
    assert to_sorted_tuples(mart.read()) == [
        (*r[:3], 4.0, "HIGH") if r[0] == revised_date else r for r in original_rows
    ]


def test_zone_lookup_upsert_handles_out_of_order_versions(spark, tmp_path):
    june_updates = create_dataframe(
        spark, ZONE_CSV_LINES, [(1, parse_date("2023-06-01"), 2, "1,June,,")]
    )
    april_updates = create_dataframe(
        spark,
        ZONE_CSV_LINES,
        [(n, parse_date("2023-04-01"), 2, f"{n},April,,") for n in (1, 3)],
    )
    zones = create_dataframe(
        spark, ZONES, [(1, "First", "Quay", "Core"), (2, "First", "Park", "Core")]
    )
    lookup = ZoneLookup(spark, str(tmp_path))
    for updates in (june_updates, april_updates, april_updates):
        lookup.start_with(zones)
        lookup.merge(updates)
    assert to_sorted_tuples(lookup.read()) == [
        (1, "June", None, None),
        (2, "First", "Park", "Core"),
        (3, "April", None, None),
    ]


def test_ingest_deduplicates_uploads_and_quarantines_invalid_records_with_raw_values(
    spark, tmp_path
):
    first_batch = [
        make_upload_record(1),
        make_upload_record(1),
        make_upload_record(2, fare_amount=" 1,5", vendorid="x"),
    ]
    store = UploadStore(spark, str(tmp_path))
    for rows in (
        first_batch,
        first_batch + [make_upload_record(3, fare_amount="")],
        first_batch,
    ):
        store.ingest(create_dataframe(spark, TRIP_UPLOADS, rows))
    assert to_sorted_tuples(store.accepted(), "record_id", "fare_amount") == [
        (1, 10.0),
        (3, None),
    ]
    assert to_sorted_tuples(
        store.quarantined(), "record_id", "fare_amount", "bad_columns"
    ) == [(2, " 1,5", "fare_amount,vendorid")]
