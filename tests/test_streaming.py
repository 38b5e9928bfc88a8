"""Tests that batch boundaries, cross-batch duplicates and crashes do not affect stream results."""

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rainfare.schemas import PICKUP, TRIPS
from rainfare.sources.inputs import open_inputs
from rainfare.sql_specs import load_specs
from rainfare.storage.scratch import get_shared_folder
from rainfare.streaming.job import DedupStateStore
from rainfare.streaming.trips import (
    BusyPeriodStream,
    DemandWindowStream,
    ProcessedTripStream,
    WeatherMartStream,
    stream_daily_weather_impact,
)
from rainfare.streaming.uploads import UploadMonitor
from tests import odd_tables
from tests.compare import assert_matches_sql
from tests.rows import (
    parse_datetime,
    create_dataframe,
    trip,
    to_sorted_tuples,
    write_parquet_file,
)

SPECS = load_specs()


def create_streaming_job(job_class, spark, base_dir, lookup_dir):
    extra_args = (
        ()
        if issubclass(job_class, UploadMonitor)
        else (open_inputs(spark, lookup_dir),)
    )
    return job_class(spark, str(base_dir / "inbox"), str(base_dir / "job"), *extra_args)


@pytest.mark.parametrize(
    "kind, expected",
    [
        (ProcessedTripStream, "transform_processed_trips"),
        (WeatherMartStream, "stream_daily_weather_impact"),
        (DemandWindowStream, "stream_borough_demand_windows"),
        (BusyPeriodStream, "stream_zone_busy_periods"),
        (UploadMonitor, "stream_upload_monitor"),
    ],
)
def test_crash_after_batch_write_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, kind, expected
):
    class CrashingStream(kind):
        def store(self, new_rows, batch_id):
            super().store(new_rows, batch_id)
            raise OSError("power cut")

    rows = odd_tables.trip_uploads() if kind is UploadMonitor else odd_tables.trips()
    chunk_size = len(rows) // 3
    write_parquet_file(
        tmp_path / "inbox/first.parquet", kind.schema, rows[: 2 * chunk_size]
    )
    create_streaming_job(kind, spark, tmp_path, odd_dir).catch_up()
    write_parquet_file(
        tmp_path / "inbox/overlapping.parquet", kind.schema, rows[chunk_size:]
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        create_streaming_job(CrashingStream, spark, tmp_path, odd_dir).catch_up()

    restarted_job = create_streaming_job(kind, spark, tmp_path, odd_dir)
    restarted_job.catch_up()
    assert_matches_sql(restarted_job.result(), SPECS[expected], odd_dir)


def test_late_trip_merges_busy_periods_across_month_boundary_in_running_stream(
    spark, odd_dir, tmp_path
):
    pickups = [
        "2023-03-31 23:10",
        "2023-03-31 23:40",
        "2023-04-01 00:40",
        "2023-04-01 00:41",
    ]
    write_parquet_file(tmp_path / "inbox/on_time.parquet", TRIPS, map(trip, pickups))
    job = create_streaming_job(BusyPeriodStream, spark, tmp_path, odd_dir)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert to_sorted_tuples(job.result(), "trip_count") == [(2,), (2,)]
        write_parquet_file(tmp_path / "late.parquet", TRIPS, [trip("2023-04-01 00:10")])
        (tmp_path / "late.parquet").rename(tmp_path / "inbox/late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.result()) == [
        (1, parse_datetime(pickups[0]), parse_datetime(pickups[-1]), 5, 60.0)
    ]


def test_stream_handles_batches_without_new_trips_and_null_source_month(
    spark, odd_dir, tmp_path
):
    batches = [
        [trip(fare_amount=0.0)],
        [trip(source_month=None)],
        [trip(source_month=None)],
    ]
    for i, rows in enumerate(batches):
        write_parquet_file(tmp_path / f"inbox/{i}.parquet", TRIPS, rows)
    job = create_streaming_job(WeatherMartStream, spark, tmp_path, odd_dir)
    query = job.start(max_batch_bytes=1)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert to_sorted_tuples(job.result(), "trip_count") == [(1,)]


def test_multi_file_table_is_streamed_in_place(spark, odd_dir, tmp_path):
    rows = odd_tables.trips()
    job_dir = tmp_path / "job"
    for i in range(3):
        write_parquet_file(tmp_path / f"table/{i}.parquet", TRIPS, rows[i::3])

    for _ in range(2):
        source_options = {"inbox": str(tmp_path / "table"), "max_batch_bytes": 1}
        mart = stream_daily_weather_impact(
            spark, odd_dir, str(job_dir), **source_options
        )

    assert_matches_sql(mart, SPECS["stream_daily_weather_impact"], odd_dir)
    assert sorted(path.name for path in job_dir.glob("checkpoint/commits/?")) == [
        "0",
        "1",
        "2",
    ]
    assert not (job_dir / "inbox").exists()


def test_stream_fails_on_missing_required_column(spark, odd_dir, tmp_path):
    write_parquet_file(tmp_path / "inbox/short.parquet", TRIPS[:11], [trip()])
    with pytest.raises(
        StreamingQueryException, match="lacks required column total_amount"
    ):
        create_streaming_job(WeatherMartStream, spark, tmp_path, odd_dir).catch_up()


def test_dedup_probe_prunes_columns_and_pushes_down_day_filter(spark, tmp_path, capsys):
    state_store = DedupStateStore(
        str(tmp_path), F.col("source_month"), F.to_date(PICKUP)
    )
    state_store.admit(
        create_dataframe(
            spark, TRIPS, [trip(f"2023-03-0{day}") for day in range(1, 8)]
        ),
        0,
    )
    hash_matches = state_store.probe(
        create_dataframe(spark, TRIPS, [trip("2023-03-01")]), 1, {"2023-03-01": [19417]}
    )

    hash_matches.explain("formatted")

    plan = capsys.readouterr().out
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<row_hash:bigint,day:int>"]
    assert "EqualTo(day,19417)" in plan and to_sorted_tuples(hash_matches, "day") == [
        (19417,)
    ]


def test_dedup_compares_full_rows_on_hash_collision(spark, tmp_path):
    # The hash function skips nulls, so these two rows have the same hash.
    existing_trip = trip(extra=1.0, tip_amount=None)
    colliding_trip = trip(extra=None, tip_amount=1.0)
    state_store = DedupStateStore(
        str(tmp_path), F.col("source_month"), F.to_date(PICKUP)
    )
    state_store.admit(create_dataframe(spark, TRIPS, [existing_trip]), 0)
    assert to_sorted_tuples(
        state_store.admit(
            create_dataframe(spark, TRIPS, [existing_trip, colliding_trip]), 1
        ),
        "tip_amount",
    ) == [(1.0,)]


def test_scratch_data_and_old_versions_do_not_accumulate_across_batches(
    spark, odd_dir, tmp_path
):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    dir_entry_counts = []

    class InstrumentedStream(WeatherMartStream):
        def store(self, new_rows, batch_id):
            super().store(new_rows, batch_id)
            dir_entry_counts.append(
                len([*scratch_dir.iterdir(), *tmp_path.glob("job/mart/data/*")])
            )

    for i in range(20):
        write_parquet_file(tmp_path / f"inbox/{i}.parquet", TRIPS, [trip(minutes=i)])
    mart = create_streaming_job(InstrumentedStream, spark, tmp_path, odd_dir).catch_up(
        max_batch_bytes=1
    )
    assert to_sorted_tuples(mart, "trip_count") == [(20,)]
    assert dir_entry_counts[1:] == [dir_entry_counts[1]] * 19


def test_late_arriving_file_with_old_mtime_is_processed(spark, odd_dir, tmp_path):
    job = create_streaming_job(WeatherMartStream, spark, tmp_path, odd_dir)
    write_parquet_file(tmp_path / "inbox/fresh.parquet", TRIPS, [trip()])
    job.catch_up()
    late_file = write_parquet_file(
        tmp_path / "inbox/held_back.parquet", TRIPS, [trip(minutes=20)]
    )
    one_year_ago = os.path.getmtime(late_file) - 365 * 24 * 3600
    os.utime(late_file, (one_year_ago, one_year_ago))
    job.catch_up()
    assert to_sorted_tuples(job.result(), "trip_count") == [(2,)]
