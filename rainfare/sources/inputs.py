"""Input tables that reports and jobs read from a data directory."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainfare import schemas
from rainfare.operators.aggregates import city_days
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.enrichment import enrich_trips
from rainfare.operators.weather import prepare_weather
from rainfare.session import limit_trip_task_size
from rainfare.sources.trip_files import ReadOptions, read_trip_files
from rainfare.storage.files import HadoopFileSystem, read_parquet
from rainfare.storage.journal import Journal
from rainfare.storage.layout import OutputLayout


class Inputs:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per input table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def trip_bytes(self) -> int:
        """Return the total size of the raw trip files in bytes."""
        return HadoopFileSystem(self.spark).size(self.path("trips"))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, schema, self.path(table))

    @cached_property
    def trips(self) -> DataFrame:
        """Raw trips, including duplicates and invalid rows. Raises if a file fails validation."""
        return read_trip_files(self.spark, self.path("trips"))

    @property
    def trips_with_undeclared(self) -> DataFrame:
        """Raw ``trips`` plus any source columns that are not in the declared schema."""
        return read_trip_files(
            self.spark, self.path("trips"), ReadOptions(keep_undeclared=True)
        )

    @property
    def trip_reissues(self) -> DataFrame:
        """Corrected monthly trip deliveries from vendors."""
        return self._read("trip_reissues", schemas.TRIP_REISSUES)

    @property
    def trip_uploads(self) -> DataFrame:
        """Trips uploaded as untyped text."""
        return self._read("trip_uploads", schemas.TRIP_UPLOADS)

    @property
    def zones(self) -> DataFrame:
        """Zone lookup table, one row per ID."""
        return self._read("zones", schemas.ZONES)

    @property
    def zone_csv_lines(self) -> DataFrame:
        """Later versions of the zone lookup table, as raw CSV lines."""
        return self._read("zone_csv_lines", schemas.ZONE_CSV_LINES)

    @property
    def weather_days(self) -> DataFrame:
        """Citywide weather, one row per date."""
        return self._read("weather_days", schemas.WEATHER_DAYS)

    @property
    def weather_updates(self) -> DataFrame:
        """Revisions to the citywide weather, as untyped text."""
        return self._read("weather_updates", schemas.WEATHER_UPDATES)

    @property
    def weather_docs(self) -> DataFrame:
        """Raw JSON responses from a weather archive for multiple sites."""
        return self._read("weather_docs", schemas.WEATHER_DOCS)

    @property
    def price_quotes(self) -> DataFrame:
        """Pricing experiment log with the multiplier shown to each rider and the outcome."""
        return self._read("price_quotes", schemas.PRICE_QUOTES)

    @property
    def zone_distances(self) -> DataFrame:
        """Road miles between zones."""
        return self._read("zone_distances", schemas.ZONE_DISTANCES)

    @property
    def clean_trips(self) -> DataFrame:
        """Deduplicated valid trips, with missing numeric values filled with 0."""
        return clean_trips(self.trips)

    @property
    def processed_trips(self) -> DataFrame:
        """Clean trips enriched with metrics, borough and weather."""
        return enrich_trips(self.clean_trips, self.zones, self.weather_days)

    def processed_among(
        self, trip_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return processed trips, applying the time or zone ``trip_filter`` before cleaning."""
        return enrich_trips(
            clean_trips(trip_filter(self.trips)), self.zones, self.weather_days
        )

    @property
    def city_days(self) -> DataFrame:
        """Citywide trips and revenue per pickup date, with the weather and its severity."""
        return city_days(self.clean_trips, self.weather_days)


class BatchOutputs(Inputs):
    """Reader for the source snapshots and processed trips in a batch job's output directory.

    The processed trips are already clean, so reports skip the deduplication shuffle and read only
    the columns they use.
    """

    def path(self, table: str) -> str:
        return OutputLayout(self.folder).raw(table)

    @property
    def trips(self) -> DataFrame:
        limit_trip_task_size(self.spark, self.trip_bytes())
        return self._read("trips", schemas.TRIPS)

    @property
    def trips_with_undeclared(self) -> DataFrame:
        limit_trip_task_size(self.spark, self.trip_bytes())
        return self.spark.read.parquet(self.path("trips"))

    @property
    def zones(self) -> DataFrame:
        return super().zones.dropna(subset="locationid")

    @property
    def weather_days(self) -> DataFrame:
        weather_df = prepare_weather(self._read("weather", schemas.RAW_WEATHER))
        return weather_df.dropna(subset="weather_date")

    @property
    def clean_trips(self) -> DataFrame:
        return self.processed_trips.select(*schemas.TRIPS.names)

    @property
    def processed_trips(self) -> DataFrame:
        processed_path = OutputLayout(self.folder).processed("trips")
        return read_parquet(self.spark, schemas.PROCESSED_TRIPS, processed_path)

    def processed_among(
        self, trip_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return trip_filter(self.processed_trips)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open a directory of input tables, or the output directory of a finished batch job."""
    progress_path = OutputLayout(data_dir).progress
    if not HadoopFileSystem(spark).exists(progress_path):
        return Inputs(spark, data_dir)
    last_run = Journal(spark, progress_path).latest()
    if not (last_run and last_run["finished"]):
        raise ValueError(f"the batch job that writes {data_dir} has not finished")
    return BatchOutputs(spark, data_dir)
