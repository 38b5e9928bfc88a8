"""Reading drifting Parquet, CSV and JSON. The broken inputs are made up for the tests."""

import csv
import datetime as dt
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainfare.insights.demand import borough_summary
from rainfare.operators.weather import (
    flatten_documents,
    inspect_documents,
    prepare_weather,
)
from rainfare.plans.extract import extract_raw_snapshots, extract_trips
from rainfare.schemas import PICKUP, TRIPS, ZONE_CSV_LINES
from rainfare.sources.trip_files import (
    REQUIRED_COLUMNS,
    DeliveryError,
    ReadOptions,
    read_trip_files,
)
from rainfare.sources.weather import (
    flatten_weather_docs,
    read_weather_files,
    validate_weather_docs,
)
from rainfare.sources.zone_csv import parse_zone_lines, read_zone_files
from rainfare.storage.reports import load_latest_report
from tests import odd_tables
from tests.rows import (
    NAN,
    parse_datetime,
    create_dataframe,
    parse_date,
    trip,
    to_sorted_tuples,
    make_weather_json,
    write_parquet_file,
)

MINIMAL_TRIP = {name: trip()[name] for name in REQUIRED_COLUMNS}


def deliver(path, record):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist([record]), path)


@pytest.mark.parametrize("glob", ["", "/*"])
def test_extract_matches_columns_by_name_regardless_of_case_order_and_numeric_type(
    spark, tmp_path, glob
):
    input_dir = tmp_path / "in coming"
    output_dir = str(tmp_path / "out")
    drifted_record = {
        name.upper(): value for name, value in reversed(MINIMAL_TRIP.items())
    }
    deliver(
        input_dir / "a_2023-04.parquet",
        {**drifted_record, "FARE_AMOUNT": 7, "MTA_tax": 0.5, "x": "y"},
    )
    write_parquet_file(input_dir / "b[1] 100%.parquet", TRIPS, [trip(airport_fee=1.25)])

    trips = extract_trips(spark, f"{input_dir}{glob}", output_dir)

    assert trips.schema.simpleString() == TRIPS.simpleString()
    assert to_sorted_tuples(
        trips, "source_month", "fare_amount", "airport_fee", "transit_tax"
    ) == [
        (parse_date("2023-03-01"), 10.0, 1.25, None),
        (parse_date("2023-04-01"), 7.0, None, 0.5),
    ]
    drifted_report, conforming_report = load_latest_report(
        spark, output_dir, "deliveries"
    ).values()
    assert conforming_report == {"absent": [], "undeclared": []}
    assert "airport_fee" in drifted_report["absent"] and drifted_report[
        "undeclared"
    ] == ["x"]


def test_files_with_same_schema_share_a_scan_and_infer_source_month_from_path(
    spark, tmp_path
):
    for name in (
        "2023-01.parquet",
        "2023-02/part.parquet",
        "2022-12/late_2023-03.parquet",
    ):
        deliver(tmp_path / name, MINIMAL_TRIP)
    trips = read_trip_files(spark, str(tmp_path))
    assert to_sorted_tuples(trips, "source_month") == [
        (parse_date(f"2023-0{month}-01"),) for month in (1, 2, 3)
    ]
    assert "Union" not in trips._jdf.queryExecution().optimizedPlan().toString()


def test_partition_columns_are_read_from_path(spark, tmp_path):
    trips = create_dataframe(spark, TRIPS, [trip(), trip(vendorid=None)])
    trips.write.partitionBy("source_month", "vendorid").parquet(f"{tmp_path}/trips")
    assert to_sorted_tuples(
        read_trip_files(spark, f"{tmp_path}/trips")
    ) == to_sorted_tuples(trips)


@pytest.mark.parametrize("query", [extract_raw_snapshots, borough_summary])
def test_single_invalid_file_fails_jobs_and_reports(spark, tmp_path, query):
    write_parquet_file(tmp_path / "trips.parquet/a.parquet", TRIPS, [trip()])
    deliver(
        tmp_path / "trips.parquet/b.parquet",
        {n: MINIMAL_TRIP[n] for n in REQUIRED_COLUMNS[1:]},
    )
    with pytest.raises(DeliveryError, match="b.parquet lacks required column vendorid"):
        query(spark, str(tmp_path))


@pytest.mark.parametrize("session_zone", ["America/New_York", "Asia/Tokyo"])
def test_reads_tz_aware_timestamps_and_nan_ids_independently_of_session_time_zone(
    spark, tmp_path, session_zone
):
    pickup_utc = parse_datetime("2023-03-01 02:00:00.000007").replace(
        tzinfo=dt.timezone.utc
    )
    deliver(
        tmp_path / "zoned.parquet",
        {**MINIMAL_TRIP, PICKUP: pickup_utc, "vendorid": NAN},
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)

    def read_trips(**options):
        trips = read_trip_files(session, str(tmp_path), ReadOptions(**options))
        return to_sorted_tuples(trips, "vendorid", PICKUP)

    assert read_trips() == [(None, parse_datetime("2023-03-01 02:00:00.000007"))]
    assert read_trips(time_zone="Europe/Paris") == [
        (None, parse_datetime("2023-03-01 03:00:00.000007"))
    ]


def test_keep_undeclared_preserves_extra_columns_and_rejects_type_or_name_conflicts(
    spark, tmp_path
):
    deliver(tmp_path / "a.parquet", MINIMAL_TRIP)
    deliver(tmp_path / "b.parquet", {**MINIMAL_TRIP, "meter": 1})
    deliver(tmp_path / "c.parquet", {**MINIMAL_TRIP, "note": "x", "METER": 2})
    options = ReadOptions(keep_undeclared=True)
    undeclared_values = to_sorted_tuples(
        read_trip_files(spark, str(tmp_path), options), "meter", "note"
    )
    assert undeclared_values == [(None, None), (1, None), (2, "x")]
    for name, expected_error in {
        "meter": "another type",
        "precip": "processing uses",
    }.items():
        deliver(tmp_path / "d.parquet", {**MINIMAL_TRIP, name: "text"})
        with pytest.raises(DeliveryError, match=expected_error):
            read_trip_files(spark, str(tmp_path), options)


@pytest.mark.parametrize(
    "record, complaint",
    [
        (
            {n: v for n, v in MINIMAL_TRIP.items() if n != "fare_amount"},
            "lacks required column fare",
        ),
        ({**MINIMAL_TRIP, "trip_distance": "2 mi"}, "has trip_distance as string"),
        (None, "no trip delivery"),
    ],
)
def test_invalid_or_missing_trip_file_raises_delivery_error(
    spark, tmp_path, record, complaint
):
    if record:
        deliver(tmp_path / "march.parquet", record)
    with pytest.raises(DeliveryError, match=complaint):
        read_trip_files(spark, f"{tmp_path}/*")


def test_zone_csv_lines_round_trip_with_full_or_minimal_quoting(spark):
    rng = random.Random(3)
    expected_zones, lines = [], []
    for location_id in range(600):
        fields = ["".join(rng.choices('a ,"\\#Å\t', k=rng.randrange(5))) for _ in "bns"]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [location_id, *fields]
        )
        lines.append(
            (location_id, parse_date("2023-01-01"), location_id + 2, buffer.getvalue())
        )
        expected_zones.append((location_id, *[field or None for field in fields]))
    parsed_zones = parse_zone_lines(create_dataframe(spark, ZONE_CSV_LINES, lines))
    assert (
        to_sorted_tuples(
            parsed_zones, "locationid", "borough", "zone_name", "service_zone"
        )
        == expected_zones
    )


def test_read_zone_files_preserves_string_values(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        'LocationID,Borough,Zone,s\n1,N/A,"a, ""b""",\n2,x ,"",c\n'
    )
    assert to_sorted_tuples(read_zone_files(spark, str(tmp_path))) == [
        (1, "N/A", 'a, "b"', None),
        (2, "x ", "", "c"),
    ]


def test_prepare_weather_is_consistent_across_raw_json_parsed_json_and_flat_rows(
    spark, tmp_path
):
    document = make_weather_json(["2023-01-01", "nope"], [3])
    (tmp_path / "weather.json").write_text(document, encoding="utf-8-sig")
    flat_schema = "date string, temp_max string, temp_min long, precip double"
    input_dfs = [
        read_weather_files(spark, str(tmp_path)),
        spark.read.json(str(tmp_path), multiLine=True),
        create_dataframe(
            spark,
            flat_schema,
            [("2023-01-01", " 9.5", -1, 3.0), ("nope", "95e-1", -1, None)],
        ),
    ]
    expected = [(None, 9.5, -1.0, None), (parse_date("2023-01-01"), 9.5, -1.0, 3.0)]
    assert [to_sorted_tuples(prepare_weather(df)) for df in input_dfs] == [expected] * 3


def test_validation_and_flattening_agree_on_json_validity(spark):
    valid_json = make_weather_json(["2023-01-01"])
    duplicate_key_json = valid_json.replace('"time"', '"note": 1, "note": 2, "time"')
    json_texts = [
        duplicate_key_json,
        valid_json + '],"x":[1',
        valid_json + '],"closed":true} junk',
        f"{valid_json},{{}}]}} x",
    ]
    docs = create_dataframe(
        spark, "doc_id long, json_text string", enumerate(json_texts)
    )
    assert to_sorted_tuples(flatten_documents(docs), "doc_id") == [(0,)]
    expected_statuses = [
        (0, "ok"),
        (1, "unreadable"),
        (2, "unreadable"),
        (3, "unreadable"),
    ]
    assert (
        to_sorted_tuples(inspect_documents(docs), "doc_id", "status")
        == expected_statuses
    )


def test_quarantine_contains_exactly_the_documents_that_yield_no_rows(
    spark, odd_dir, tmp_path
):
    validation_results = validate_weather_docs(spark, odd_dir, str(tmp_path))
    status_by_doc_id = dict(to_sorted_tuples(validation_results, "doc_id", "status"))
    flattened_doc_ids = {
        row.doc_id for row in flatten_weather_docs(spark, odd_dir).collect()
    }
    quarantined_docs = spark.read.parquet(f"{tmp_path}/quarantine/weather_docs")
    assert to_sorted_tuples(quarantined_docs, "doc_id", "json_text", "status") == [
        (doc_id, json_text, status_by_doc_id[doc_id])
        for doc_id, _, _, json_text in odd_tables.weather_docs()
        if doc_id not in flattened_doc_ids
    ]
