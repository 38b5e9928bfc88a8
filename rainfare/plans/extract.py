"""Extract step: read the three sources and write a raw snapshot of each."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.frames import union_all
from rainfare.operators.weather import flatten_documents
from rainfare.parallel import run_in_parallel
from rainfare.schemas import WEATHER_MEASURES
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import (
    ReadOptions,
    build_schema_drift_report,
    find_deliveries,
    read_deliveries,
)
from rainfare.sources.weather import read_weather_files, require_readable
from rainfare.sources.zone_csv import get_latest_edition, read_zone_files
from rainfare.storage.files import fingerprint, overwrite_parquet
from rainfare.storage.layout import OutputLayout
from rainfare.storage.reports import store_report
from rainfare.storage.scratch import resolve_output_folder

SOURCE_NAMES = ("trips", "zones", "weather")


@dataclass(frozen=True)
class SourceFiles:
    """Paths or globs for the trip (Parquet), zone (CSV) and weather (JSON) files."""

    trips: str
    zones: str
    weather: str
    trip_options: ReadOptions = ReadOptions()

    def read(self, spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
        """Read the three sources, uncleaned, in their declared schemas. Reject unusable files."""
        weather_files = read_weather_files(spark, self.weather)
        require_readable(weather_files)
        return {
            "trips": extract_trips(spark, self.trips, output_dir, self.trip_options),
            "zones": read_zone_files(spark, self.zones),
            "weather": _flatten_raw_weather(weather_files),
        }

    def fingerprint(self, spark: SparkSession) -> int | None:
        """Return a fingerprint that changes when a source file is added, removed or rewritten."""
        return fingerprint(spark, self.trips, self.zones, self.weather)


def extract_trips(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Validate and read the trip files, writing their schema drift to the ``deliveries`` report."""
    deliveries = find_deliveries(spark, pattern)
    store_report(spark, output_dir, "deliveries", build_schema_drift_report(deliveries))
    return read_deliveries(spark, deliveries, options)


def _flatten_raw_weather(docs: DataFrame) -> DataFrame:
    return flatten_documents(docs).select(
        F.col("date_text").alias("date"), *WEATHER_MEASURES
    )


def snapshot_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the raw Parquet snapshot of each source, and return the snapshots."""
    layout = OutputLayout(output_dir)
    return run_in_parallel(
        spark, sources, lambda name: overwrite_parquet(sources[name], layout.raw(name))
    )


def profile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each source."""
    return union_all(
        df.agg(
            F.lit(name).alias("source_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in sources.items()
    )


def extract_raw_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the trips, latest zone edition and weather documents, and report their sizes."""
    inputs = open_inputs(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    sources = {
        "trips": extract_trips(spark, inputs.path("trips"), output_dir),
        "zones": get_latest_edition(inputs.zone_csv_lines),
        "weather": _flatten_raw_weather(inputs.weather_docs),
    }
    return profile_sources(snapshot_sources(spark, sources, output_dir))
