"""Command-line interface. Every command exits with code 0 on success and 1 on failure."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rainfare.catalog import QUERIES
from rainfare.functions.severity import PRICING_BANDS, STANDARD_BANDS, SeverityBands
from rainfare.plans import marts
from rainfare.plans.etl import BatchJob, RetryPolicy
from rainfare.plans.extract import SourceFiles
from rainfare.plans.incremental import DailyTable
from rainfare.quality.data_tests import run_tests, build_weather_mart_tests
from rainfare.session import build_session, tune_partitions
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import ReadOptions
from rainfare.storage.files import HadoopFileSystem, export_parquet
from rainfare.storage.warehouse import Warehouse
from rainfare.streaming import trips as trip_streams
from rainfare.streaming.job import MAX_BATCH_BYTES
from rainfare.streaming.uploads import UploadMonitor

log = logging.getLogger(__name__)

_TRIP_STREAMS = {
    "processed-trips": trip_streams.ProcessedTripStream,
    "weather-mart": trip_streams.WeatherMartStream,
    "demand-windows": trip_streams.DemandWindowStream,
    "busy-periods": trip_streams.BusyPeriodStream,
}


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the batch ETL job that builds tables, views and exports from the source files."""
    tune_partitions(spark, HadoopFileSystem(spark).size(args.trips))
    options = ReadOptions(args.keep_undeclared, args.time_zone)
    sources = SourceFiles(args.trips, args.zones, args.weather, options)
    retry_policy = RetryPolicy(args.attempts, args.retry_delay)
    result = BatchJob(
        spark, sources, args.output, args.database, retry_policy, args.by_day
    ).run()
    print(json.dumps({"status": result.status, **dataclasses.asdict(result)}))
    return result.exit_code


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the weather and dashboard marts from the loaded daily table."""
    warehouse = Warehouse(spark, args.output, args.database)
    weather_mart = marts.build_weather_mart(warehouse, SeverityBands(*args.bands))
    dashboard_mart = marts.build_dashboard_mart(
        warehouse, SeverityBands(*args.pricing_bands), args.rate
    )
    print(
        json.dumps(
            {
                marts.WEATHER_MART: weather_mart.count(),
                marts.DASHBOARD_MART: dashboard_mart.count(),
            }
        )
    )
    return 0


def _test_mart(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data quality tests on a stored mart; failures not in --warn-only fail the command."""
    sources = open_inputs(spark, args.data or args.output)
    mart = Warehouse(spark, args.output, args.database).table(args.table)
    results = run_tests(
        mart, build_weather_mart_tests(sources.trips, sources.weather_days)
    ).collect()
    print(json.dumps({row.test_name: row.failing_rows for row in results}))
    return int(
        any(not row.passed and row.test_name not in args.warn_only for row in results)
    )


def _export_table(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export a stored table as Parquet, and summarize the exported files."""
    warehouse = Warehouse(spark, args.output, args.database)
    if args.table in (marts.WEATHER_MART, marts.DASHBOARD_MART):
        marts.export_mart(warehouse, args.table, args.target).show(truncate=False)
    else:
        print(
            json.dumps({args.table: warehouse.export(args.table, args.target).count()})
        )
    return 0


def _load_months(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally load monthly trip files into the daily table, skipping those already loaded."""
    tune_partitions(spark, HadoopFileSystem(spark).size(args.trips))
    table = DailyTable(spark, args.output)
    lookups = open_inputs(spark, args.lookups)
    loaded_months = table.load(args.trips, lookups.zones)
    warehouse = Warehouse(spark, args.output, args.database)
    warehouse.replace_table("daily_aggregations", table.read(lookups.weather_days))
    print(json.dumps({"loaded": [month.isoformat() for month in loaded_months]}))
    return 0


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on files arriving in an input directory."""
    if args.job == "upload-monitor":
        job = UploadMonitor(spark, args.inbox, args.output)
    elif args.lookups:
        lookups = open_inputs(spark, args.lookups)
        job = _TRIP_STREAMS[args.job](spark, args.inbox, args.output, lookups)
    else:
        raise ValueError(f"{args.job} needs --lookups")
    tune_partitions(spark, args.max_batch_bytes)
    job.start(args.every, args.max_batch_bytes).awaitTermination()
    job.result().show(truncate=False)
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a registered query, and show or save its result."""
    tune_partitions(spark, open_inputs(spark, args.data).trip_bytes())
    query = QUERIES[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, output_dir=args.output)
        if accepts_output_dir
        else query(spark, args.data)
    )
    if args.save:
        export_parquet(result, args.save)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _list_queries() -> int:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainfare", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_warehouse_command(name: str, action) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument(
            "--output", required=True, help="folder of the tables and their exports"
        )
        subparser.add_argument(
            "--database", help="database of the tables; default: the current one"
        )
        return subparser

    etl_parser = add_warehouse_command("etl", _run_etl)
    etl_parser.add_argument(
        "--trips", required=True, help="Parquet file, folder or glob"
    )
    etl_parser.add_argument("--zones", required=True, help="CSV with a header line")
    etl_parser.add_argument(
        "--weather", required=True, help="JSON documents, one per file"
    )
    etl_parser.add_argument(
        "--attempts", type=int, default=RetryPolicy.attempts, help="tries of extraction"
    )
    etl_parser.add_argument(
        "--retry-delay", type=float, default=RetryPolicy.delay_seconds, help="seconds"
    )
    etl_parser.add_argument(
        "--by-day", action="store_true", help="a folder of trips per pickup date"
    )
    etl_parser.add_argument(
        "--keep-undeclared", action="store_true", help="keep further trip columns"
    )
    etl_parser.add_argument(
        "--time-zone", default="UTC", help="the city's, if times are stored in UTC"
    )

    marts_parser = add_warehouse_command("marts", _build_marts)
    for flag, bands in (
        ("--bands", STANDARD_BANDS),
        ("--pricing-bands", PRICING_BANDS),
    ):
        default = dataclasses.astuple(bands)
        marts_parser.add_argument(
            flag, nargs=2, type=float, default=default, metavar=("MEDIUM", "HIGH")
        )
    marts_parser.add_argument("--rate", type=float, default=marts.PRICING_RATE)

    test_parser = add_warehouse_command("test-mart", _test_mart)
    test_parser.add_argument("--table", default=marts.WEATHER_MART)
    test_parser.add_argument(
        "--data", help="data folder with trips and weather; default: --output"
    )
    test_parser.add_argument("--warn-only", nargs="+", default=[], metavar="TEST")

    export_parser = add_warehouse_command("export", _export_table)
    export_parser.add_argument("--table", default=marts.WEATHER_MART)
    export_parser.add_argument("--target", help="default: <output>/exports/<table>")

    load_parser = add_warehouse_command("load-months", _load_months)
    load_parser.add_argument(
        "--trips", required=True, help="glob of monthly deliveries"
    )
    load_parser.add_argument(
        "--lookups", required=True, help="data folder with zones and weather"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=[*_TRIP_STREAMS, "upload-monitor"])
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder of the result and the progress"
    )
    stream_parser.add_argument(
        "--lookups", help="data folder with the zones and the weather"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )
    stream_parser.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="input tables, or a batch job's output folder"
    )
    query_parser.add_argument(
        "--output", help="folder for what the query stores on its way"
    )
    query_parser.add_argument(
        "--save", help="overwrite this folder with the result as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.action is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rainfare").setLevel(logging.INFO)
    try:
        if active_session := SparkSession.getActiveSession():
            return args.action(active_session, args)
        with build_session() as spark:
            return args.action(spark, args)
    except Exception:
        log.exception("the command failed")
        return 1
