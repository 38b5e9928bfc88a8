"""End-to-end tests for the batch job and CLI, including failure recovery."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from rainfare.catalog import QUERIES
from rainfare.cli import main
from rainfare.insights.demand import borough_summary
from rainfare.plans.etl import BatchJob, RetryPolicy
from rainfare.plans.extract import SourceFiles
from rainfare.plans.marts import filter_weather_mart
from rainfare.plans.transform import transform_processed_trips
from rainfare.schemas import STRING, TRIPS, extend_schema, struct_of
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import ReadOptions
from tests.rows import trip, to_sorted_tuples, make_weather_json, write_parquet_file

RECORDS = [
    trip(),
    trip(),
    trip(fare_amount=-10.0),
    trip("2023-03-02 09:00", vendorid=None, total_amount=30.0),
    trip(None, pulocationid=99, total_amount=None),
]
EXPECTED_TABLE_REPORT = [
    ("daily_aggregations", "table", 3, 3, 42.0),
    ("hourly_patterns", "table", 3, 3, None),
    ("vendor_performance", "table", 2, 3, 42.0),
    ("vw_daily_revenue", "view", 3, None, 42.0),
    ("vw_vendor_summary", "view", 2, 3, 42.0),
]


@pytest.fixture
def sources(tmp_path) -> SourceFiles:
    input_dir = tmp_path / "in"
    write_parquet_file(input_dir / "trips" / "2023-03.parquet", TRIPS, RECORDS)
    (input_dir / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Velmoor,Quay,Core\n"
    )
    (input_dir / "weather.json").write_text(
        make_weather_json(["2023-03-01", "2023-03-02"], [0, 7])
    )
    return SourceFiles(
        f"{input_dir}/trips/*", f"{input_dir}/zones.csv", f"{input_dir}/weather.json"
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def make_stop_listener(last_step):
    def listener(step):
        if step == last_step:
            raise OSError("power cut")

    return listener


def build_etl_args(sources, out):
    path_args = [
        "--trips",
        sources.trips,
        "--zones",
        sources.zones,
        "--weather",
        sources.weather,
    ]
    return ["etl", *path_args, "--output", out, "--retry-delay", "0"]


def test_run_loads_all_tables_and_is_idempotent(spark, sources, out):
    for by_day in (False, True):
        job = BatchJob(spark, sources, out, "twice", by_day=by_day)
        result = job.run()
        assert (result.status, result.exit_code, result.steps_reused) == (
            "success",
            0,
            [],
        )
        assert result.loaded_rows == {
            name: row_count for name, _, row_count, *_ in EXPECTED_TABLE_REPORT[:3]
        }
        assert to_sorted_tuples(job.table_report()) == EXPECTED_TABLE_REPORT
        assert result.location == f"file:{out}"
        assert result.tables + result.views == [
            name for name, *_ in EXPECTED_TABLE_REPORT
        ]
    assert spark.read.parquet(f"{out}/exports/vendor_performance").count() == 2
    assert Path(out, "processed/trips/pickup_date=2023-03-02").is_dir()


def test_keep_undeclared_preserves_extra_columns(spark, sources, out):
    rows = [trip(note="a"), trip(note="b"), trip(note="b")]
    write_parquet_file(
        Path(sources.trips).with_name("more.parquet"),
        extend_schema(TRIPS, note=STRING),
        rows,
    )
    job = BatchJob(
        spark, replace(sources, trip_options=ReadOptions(keep_undeclared=True)), out
    )
    assert job.run().status == "success"
    expected = [(None, 5, 3, 42.0), ("a", 1, 1, 12.0), ("b", 2, 1, 12.0)]
    assert to_sorted_tuples(job.trips_report(struct_of(note=STRING))) == expected
    assert to_sorted_tuples(job.table_report())[0] == (
        "daily_aggregations",
        "table",
        3,
        5,
        66.0,
    )


def test_run_fails_if_any_trip_file_lacks_required_column(spark, sources, out):
    trips_dir = Path(sources.trips).parent
    write_parquet_file(trips_dir / "2023-04.parquet", TRIPS[:10], [trip()])
    result = BatchJob(
        spark, replace(sources, trips=str(trips_dir)), out, retry=RetryPolicy(1)
    ).run()
    assert "2023-04.parquet lacks required column fare_amount" in result.error


def test_extraction_retries_until_late_source_arrives(spark, sources, out, tmp_path):
    late_path = tmp_path / "late.json"
    delays = []

    def fake_wait(seconds):
        delays.append(seconds)
        if len(delays) == 2:
            late_path.write_text(make_weather_json(["2023-03-01"]))

    late_sources = SourceFiles(sources.trips, sources.zones, str(late_path))
    assert (
        BatchJob(spark, late_sources, out, retry=RetryPolicy(wait=fake_wait))
        .run()
        .status
        == "success"
    )
    assert delays == [10.0, 10.0]


def test_extraction_fails_after_three_attempts(spark, sources, out):
    delays = []
    missing_sources = SourceFiles(
        sources.trips, sources.zones + ".absent", sources.weather
    )
    result = BatchJob(
        spark, missing_sources, out, retry=RetryPolicy(wait=delays.append)
    ).run()
    assert (result.status, result.exit_code, len(delays)) == ("failed", 1, 2)
    assert "zones.csv.absent" in result.error


@pytest.mark.parametrize(
    "text", ['{"error": true}', make_weather_json(["2023-03-01"])[:-9]]
)
def test_run_fails_if_weather_file_has_no_daily_records(spark, sources, out, text):
    # The inputs are a synthetic error response and a synthetic truncated download.
    Path(sources.weather).write_text(text)
    result = BatchJob(spark, sources, out, retry=RetryPolicy(attempts=1)).run()
    assert "weather.json gives no weather" in result.error


def test_restart_resumes_and_rebuilds_partial_output(spark, sources, out):
    failed_run = BatchJob(spark, sources, out).run(
        make_stop_listener("daily_aggregations")
    )
    assert (failed_run.status, failed_run.error) == ("failed", "OSError: power cut")
    partial_dir = Path(out, "processed/hourly_patterns")
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_text("PAR1")
    with pytest.raises(ValueError, match="has not finished"):
        open_inputs(spark, out)

    job = BatchJob(spark, sources, out)
    assert job.run().steps_run == ["hourly_patterns", "vendor_performance"]
    assert to_sorted_tuples(job.table_report()) == EXPECTED_TABLE_REPORT
    assert to_sorted_tuples(job.output_report()) == [
        ("daily_aggregations", 3, 3),
        ("hourly_patterns", 3, 3),
        ("processed_trips", 3, 3),
        ("raw_trips", 5, 5),
        ("vendor_performance", 2, 3),
    ]


def test_restart_reruns_all_steps_if_source_changed(spark, sources, out):
    BatchJob(spark, sources, out).run(make_stop_listener("processed_trips"))
    write_parquet_file(
        Path(sources.trips).with_name("2023-04.parquet"), TRIPS, [trip(vendorid=7)]
    )
    result = BatchJob(spark, sources, out).run()
    assert (result.steps_reused, result.loaded_rows["vendor_performance"]) == ([], 3)


def test_run_fails_on_duplicate_lookup_keys(spark, sources, out):
    Path(sources.zones).write_text("id,borough,zone,service\n1,A,a,s\n1,B,b,s\n")
    assert "locationid 1 occurs 2 times" in BatchJob(spark, sources, out).run().error


def test_cli_builds_exports_and_reports_from_source_files(spark, sources, out, capsys):
    output_args = ["--output", out, "--database", "commands"]
    assert main(["export", *output_args]) == 1
    assert main([*build_etl_args(sources, out), "--database", "commands"]) == 0
    assert json.loads(capsys.readouterr().out)["status"] == "success"
    assert main(["marts", *output_args, "--bands", "0.1", "10"]) == 0
    for _ in range(2):
        assert main(["export", *output_args, "--target", f"{out}/dashboard"]) == 0
    exported_df = spark.read.parquet(f"{out}/dashboard")
    expected = [(0.0, "LOW"), (12.0, "LOW"), (30.0, "MEDIUM")]
    assert (
        to_sorted_tuples(exported_df, "total_revenue", "precipitation_severity")
        == expected
    )

    capsys.readouterr()
    assert main(["test-mart", *output_args]) == 1
    failed_tests = [
        test
        for test, failures in json.loads(capsys.readouterr().out).items()
        if failures
    ]
    assert failed_tests == ["revenue_positive", "date_not_null", "borough_not_null"]
    assert main(["test-mart", *output_args, "--warn-only", *failed_tests]) == 0

    assert (
        main(["query", "severity_waterfall", "--data", out, "--save", f"{out}/report"])
        == 0
    )
    report = spark.read.parquet(f"{out}/report")
    assert to_sorted_tuples(report, "severity", "delta_vs_low") == [
        ("HIGH", 18.0),
        ("LOW", 0.0),
    ]
    assert not any(
        "/raw/trips" in path for path in borough_summary(spark, out).inputFiles()
    )


def test_dashboard_filters_work_on_date_partitioned_trips(spark, sources, out):
    BatchJob(spark, sources, out, by_day=True).run()
    assert to_sorted_tuples(
        filter_weather_mart(spark, out), "total_revenue", "avg_precip"
    ) == [(30.0, 7.0)]
    assert filter_weather_mart(spark, out, None, None, None, None).count() == 3


def test_in_place_reprocessing_reads_from_snapshots(spark, sources, out):
    BatchJob(spark, sources, out).run()
    assert transform_processed_trips(spark, out, output_dir=out).count() == 3


def test_failed_run_exits_with_code_one(spark, sources, out, capsys):
    missing_sources = SourceFiles(f"{out}/nothing", sources.zones, sources.weather)
    assert main(build_etl_args(missing_sources, out)) == 1
    assert json.loads(capsys.readouterr().out)["status"] == "failed"


def test_monthly_files_are_loaded_once(spark, sources, odd_dir, out, capsys):
    command = [
        "load-months",
        "--trips",
        sources.trips,
        "--lookups",
        odd_dir,
        "--output",
        out,
    ]
    assert [main(command), main(command)] == [0, 0]
    assert capsys.readouterr().out == '{"loaded": ["2023-03-01"]}\n{"loaded": []}\n'
    assert to_sorted_tuples(spark.table("daily_aggregations"), "daily_revenue") == [
        (0.0,),
        (12.0,),
        (30.0,),
    ]


def test_cli_stream_processes_available_files(spark, sources, odd_dir, out, capsys):
    path_args = ["--inbox", str(Path(sources.trips).parent), "--output", out]
    assert main(["stream", "weather-mart", *path_args]) == 1
    assert main(["stream", "weather-mart", *path_args, "--lookups", odd_dir]) == 0
    assert "Velmoor" in capsys.readouterr().out


def test_cli_lists_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "peak_hours: The hours of each weekday" in capsys.readouterr().out


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in guide] == []
