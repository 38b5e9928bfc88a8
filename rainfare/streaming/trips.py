"""Streaming jobs that ingest trip files incrementally. Late-arriving rows are never dropped.

The ``stream_*`` queries process pending trip files from the data directory, or from a custom
``inbox``, in batches of up to ``max_batch_bytes``. A rerun with the same ``output_dir`` reads only
new files.
"""

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.clock import day_start, month_start
from rainfare.functions.severity import STANDARD_BANDS
from rainfare.operators.aggregates import (
    DAILY_KEY,
    trip_total_rollup_exprs,
    aggregate_trip_totals,
)
from rainfare.operators.cleaning import fill_missing, is_valid_trip
from rainfare.operators.enrichment import (
    enrich_trips,
    with_pickup_borough,
    with_weather,
)
from rainfare.operators.frames import add_up
from rainfare.operators.intervals import merge_intervals
from rainfare.schemas import BIGINT, DOUBLE, PICKUP, STRING, TIMESTAMP_NTZ, struct_of
from rainfare.sources.inputs import Inputs, open_inputs
from rainfare.sources.trip_files import (
    ReadOptions,
    validate_delivery_schemas,
    read_deliveries,
)
from rainfare.storage.files import HadoopFileSystem, read_parquet
from rainfare.storage.merge_table import MergeTable
from rainfare.storage.scratch import resolve_output_folder
from rainfare.streaming.job import MAX_BATCH_BYTES, StreamJob, merge_batch


class TripStream(StreamJob):
    """Base job for valid, deduplicated trips. Lookup tables are reloaded for every batch."""

    schema = schemas.TRIPS

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, lookups: Inputs
    ) -> None:
        super().__init__(spark, inbox, folder)
        self.lookups = lookups

    def read(self, files: list[str]) -> DataFrame:
        """Read files, handling schema drift as the batch job does.

        An invalid file stops the stream at the batch that contains it.
        """
        return read_deliveries(
            self.spark, validate_delivery_schemas(self.spark, files), ReadOptions()
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.filter(is_valid_trip())

    def dates(self) -> tuple[Column, Column]:
        return F.coalesce("source_month", month_start(PICKUP)), F.to_date(PICKUP)


class ProcessedTripStream(TripStream):
    """Appends cleaned and enriched trips to a Parquet dataset partitioned by batch."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = enrich_trips(
            fill_missing(batch_df), self.lookups.zones, self.lookups.weather_days
        )
        trips.write.parquet(
            f"{self.folder}/processed_trips/batch={batch_id}", mode="overwrite"
        )

    def result(self) -> DataFrame:
        output_path = f"{self.folder}/processed_trips"
        paths = (
            [output_path] if HadoopFileSystem(self.spark).exists(output_path) else []
        )
        return read_parquet(self.spark, schemas.PROCESSED_TRIPS, *paths)


class WeatherMartStream(TripStream):
    """Maintains daily trip counts, revenue and precipitation severity per borough.

    Late-arriving trips update the totals for their pickup date.
    """

    _SUMS = struct_of(
        pickup_date=TIMESTAMP_NTZ,
        pickup_borough=STRING,
        trip_count=BIGINT,
        total_revenue=DOUBLE,
    )

    @cached_property
    def _table(self) -> MergeTable:
        schema = schemas.extend_schema(
            self._SUMS, avg_precip=DOUBLE, precipitation_severity=STRING
        )
        return MergeTable(
            self.spark, f"{self.folder}/mart", schema, month_of="pickup_date"
        )

    def _combine(self, existing_df: DataFrame, batch_totals: DataFrame) -> DataFrame:
        totals = add_up(existing_df.select(*self._SUMS.names), batch_totals, DAILY_KEY)
        return with_weather(totals, self.lookups.weather_days).withColumns(
            {
                "avg_precip": F.col("precip"),
                "precipitation_severity": STANDARD_BANDS.grade_or_low("precip"),
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = with_pickup_borough(fill_missing(batch_df), self.lookups.zones)
        batch_totals = aggregate_trip_totals(
            trips, day_start(PICKUP), "pickup_borough"
        ).toDF(*self._SUMS.names)
        merge_batch(self._table, batch_totals, self._combine, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class DemandWindowStream(TripStream):
    """Maintains trip counts and revenue per borough in 1-hour windows sliding every 15 minutes."""

    length, step = "60 minutes", "15 minutes"

    _WINDOWS = struct_of(
        window_start=TIMESTAMP_NTZ,
        pickup_borough=STRING,
        window_end=TIMESTAMP_NTZ,
        trip_count=BIGINT,
        revenue=DOUBLE,
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/windows", self._WINDOWS, "window_start"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = with_pickup_borough(fill_missing(batch_df), self.lookups.zones)
        # Pre-aggregate per slide interval to avoid expanding every trip into four windows.
        slide_totals = aggregate_trip_totals(
            trips, F.window(PICKUP, self.step).start.alias("at"), "pickup_borough"
        )
        window_totals = (
            slide_totals.groupBy(
                F.window("at", self.length, self.step), "pickup_borough"
            )
            .agg(*trip_total_rollup_exprs())
            .select(
                "window.start", "pickup_borough", "window.end", "trip_count", "revenue"
            )
            .toDF(*self._WINDOWS.names)
        )
        combine = partial(add_up, keys=["window_start", "pickup_borough", "window_end"])
        merge_batch(self._table, window_totals, combine, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class BusyPeriodStream(TripStream):
    """Sessionizes each zone's pickups into busy periods; a late trip may merge two periods.

    Pickups in the same tumbling window of length ``max_gap`` always share a period, so they are
    pre-aggregated to one interval per window: at most 48 per zone per day, regardless of volume.
    Stored periods are split at month boundaries so that a batch rewrites only the affected
    months, and are merged on read.
    """

    max_gap = dt.timedelta(minutes=30)
    min_trips = 2

    _PERIODS = struct_of(
        pulocationid=BIGINT,
        first_pickup=TIMESTAMP_NTZ,
        last_pickup=TIMESTAMP_NTZ,
        trip_count=BIGINT,
        revenue=DOUBLE,
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/periods", self._PERIODS, "first_pickup"
        )

    def _joined(self, intervals: DataFrame, *keys: str) -> DataFrame:
        return merge_intervals(
            intervals, keys, "first_pickup", "last_pickup", self.max_gap
        )

    def _combine(self, existing_df: DataFrame, intervals: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(intervals).withColumn(
            "month", month_start("first_pickup")
        )
        return self._joined(combined_df, "pulocationid", "month")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        tumbling_window = F.window(PICKUP, f"{self.max_gap.seconds} seconds")
        intervals = (
            fill_missing(batch_df.dropna(subset="pulocationid"))
            .groupBy("pulocationid", tumbling_window)
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                F.count("*").alias("trip_count"),
                F.sum("total_amount").alias("revenue"),
            )
        )
        merge_batch(self._table, intervals.drop("window"), self._combine, batch_id)

    def result(self) -> DataFrame:
        periods = self._joined(self._table.read(), "pulocationid")
        return periods.filter(F.col("trip_count") >= self.min_trips)


def _backfill_trips(
    job_class: type[TripStream],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    inbox: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    inputs = open_inputs(spark, data_dir)
    job = job_class(
        spark,
        inbox or inputs.path("trips"),
        resolve_output_folder(spark, output_dir),
        inputs,
    )
    return job.catch_up(max_batch_bytes)


def stream_processed_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **feed
) -> DataFrame:
    """Stream each trip into the processed dataset exactly once and return the main columns."""
    return _backfill_trips(
        ProcessedTripStream, spark, data_dir, output_dir, **feed
    ).select(
        "vendorid",
        PICKUP,
        "pulocationid",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "trip_duration_minutes",
        "avg_speed_mph",
        "fare_per_mile",
        "pickup_borough",
        "precip",
    )


def stream_daily_weather_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **feed
) -> DataFrame:
    """Stream trips, including late arrivals, into the daily revenue and severity mart."""
    return _backfill_trips(WeatherMartStream, spark, data_dir, output_dir, **feed)


def stream_borough_demand_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **feed
) -> DataFrame:
    """Stream trips and aggregate demand per borough in 1-hour windows sliding every 15 minutes."""
    return _backfill_trips(DemandWindowStream, spark, data_dir, output_dir, **feed)


def stream_zone_busy_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **feed
) -> DataFrame:
    """Stream trips and sessionize each zone's pickups into busy periods."""
    return _backfill_trips(BusyPeriodStream, spark, data_dir, output_dir, **feed)
