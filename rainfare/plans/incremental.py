"""Incremental loading of monthly trip files into the daily table."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_seconds, day_start
from rainfare.operators.aggregates import DAILY_KEY
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.enrichment import with_pickup_borough, with_weather
from rainfare.operators.frames import add_up
from rainfare.schemas import BIGINT, DOUBLE, PICKUP, STRING, TIMESTAMP_NTZ, struct_of
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import (
    DeliveryError,
    ReadOptions,
    validate_delivery_schemas,
    find_trip_files,
    read_deliveries,
)
from rainfare.storage.footers import normalize_uri
from rainfare.storage.merge_table import MergeTable
from rainfare.storage.scratch import resolve_output_folder

_DAILY_SUMS_SCHEMA = struct_of(
    pickup_date=TIMESTAMP_NTZ,
    pickup_borough=STRING,
    trip_count=BIGINT,
    miles=DOUBLE,
    fares=DOUBLE,
    daily_revenue=DOUBLE,
    timed_trips=BIGINT,
    seconds=DOUBLE,
)


def _compute_daily_sums(trips: DataFrame, zones: DataFrame) -> DataFrame:
    enriched = with_pickup_borough(clean_trips(trips), zones).withColumns(
        {"pickup_date": day_start(PICKUP), "seconds": duration_seconds().cast("double")}
    )
    return enriched.groupBy(*DAILY_KEY).agg(
        F.count("*").alias("trip_count"),
        F.sum("trip_distance").alias("miles"),
        F.sum("fare_amount").alias("fares"),
        F.sum("total_amount").alias("daily_revenue"),
        F.count("seconds").alias("timed_trips"),
        F.sum("seconds").alias("seconds"),
    )


def _group_files_into_loads(
    months_by_file: dict[str, set[str]],
) -> list[tuple[list[str], list[str]]]:
    """Group files that share a month into ``(months, files)`` batches, sorted by date."""
    batches: list[tuple[set[str], list[str]]] = []
    for file, months in months_by_file.items():
        overlapping = [batch for batch in batches if batch[0] & months]
        batches = [batch for batch in batches if not batch[0] & months]
        files = [
            file,
            *(path for _, batch_files in overlapping for path in batch_files),
        ]
        batches.append(
            (months.union(*(batch_months for batch_months, _ in overlapping)), files)
        )
    return sorted((sorted(months), sorted(files)) for months, files in batches)


class DailyTable:
    """The daily aggregate, stored as sums and counts to support incremental monthly loads.

    Duplicate trips share a ``source_month``, so each month is cleaned independently and all of
    its files must be loaded together. Late-arriving trips are added to the totals for their
    pickup dates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._sums = MergeTable(spark, f"{folder}/daily_sums", _DAILY_SUMS_SCHEMA)

    def load(self, pattern: str, zones: DataFrame) -> list[dt.date]:
        """Merge the new files at or below a path or glob, month by month; return their months.

        Files are tracked by path and are never reread once loaded. A new file for an already
        loaded month raises ``DeliveryError`` before anything is merged.
        """
        spark = zones.sparkSession
        loaded_sources = self._sums.sources()
        files = [
            file
            for file in find_trip_files(spark, pattern)
            if file not in loaded_sources
        ]
        if not files:
            return []
        pending = {
            delivery.path: delivery
            for delivery in validate_delivery_schemas(spark, files)
        }
        rows = read_deliveries(
            spark, [*pending.values()], ReadOptions(), F.col("_metadata.file_path")
        )
        file_months = rows.select(
            "file_path", F.col("source_month").cast("string")
        ).distinct()
        months_by_file = {file: set() for file in pending}
        for file, month in file_months.collect():
            if month is None:
                raise DeliveryError(f"{file} has trips without a source_month")
            if month in loaded_sources:
                raise DeliveryError(
                    f"{file} is new, but {month} was loaded from other files"
                )
            months_by_file[normalize_uri(file)].add(month)

        sum_by_day = partial(add_up, keys=DAILY_KEY)
        for months, batch_files in _group_files_into_loads(months_by_file):
            trips = read_deliveries(
                spark, [pending[file] for file in batch_files], ReadOptions()
            )
            sums = _compute_daily_sums(trips, zones)
            self._sums.merge(
                sums, sum_by_day, batch_files[0], aliases=[*batch_files, *months]
            )
        return sorted(map(dt.date.fromisoformat, set().union(*months_by_file.values())))

    def read(self, weather: DataFrame) -> DataFrame:
        """Return the table with the same columns as ``daily_aggregations``."""
        return with_weather(self._sums.read(), weather).select(
            *DAILY_KEY,
            "trip_count",
            (F.col("miles") / F.col("trip_count")).alias("avg_distance"),
            (F.col("fares") / F.col("trip_count")).alias("avg_fare"),
            "daily_revenue",
            (F.try_divide("seconds", "timed_trips") / 60).alias("avg_duration"),
            F.col("temp_max").alias("avg_temp_max"),
            F.col("precip").alias("avg_precip"),
        )


def incremental_monthly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new trip files into the stored daily table and return the table."""
    inputs = open_inputs(spark, data_dir)
    table = DailyTable(spark, resolve_output_folder(spark, output_dir))
    table.load(inputs.path("trips"), inputs.zones)
    return table.read(inputs.weather_days)
