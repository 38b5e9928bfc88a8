"""Transform raw trips into processed trips and three aggregates, written as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators.aggregates import build_aggregate
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.enrichment import enrich_trips, with_trip_metrics
from rainfare.sources.inputs import Inputs, open_inputs
from rainfare.storage.files import overwrite_parquet
from rainfare.storage.layout import OutputLayout
from rainfare.storage.scratch import resolve_output_folder


def store_processed_trips(
    inputs: Inputs,
    output_dir: str,
    partition_by_date: bool = False,
    keep_undeclared: bool = False,
) -> DataFrame:
    """Reprocess the raw trips, overwrite the stored output and return it.

    With ``partition_by_date``, the output is partitioned by ``pickup_date`` to enable partition
    pruning. This adds a shuffle, which splits skewed dates and prevents every task from writing a
    small file per date. With ``keep_undeclared``, columns outside the schema are retained and
    included in deduplication.
    """
    raw = inputs.trips_with_undeclared if keep_undeclared else inputs.trips
    processed = enrich_trips(clean_trips(raw), inputs.zones, inputs.weather_days)
    folder = OutputLayout(output_dir).processed("trips")
    if not partition_by_date:
        return overwrite_parquet(processed, folder)
    return overwrite_parquet(
        processed.hint("rebalance", "pickup_date"), folder, ["pickup_date"]
    )


def store_aggregate(name: str, trips: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite one of the ``AGGREGATES`` and return the stored rows."""
    return overwrite_parquet(
        build_aggregate(name, trips), OutputLayout(output_dir).processed(name)
    )


def transform_processed_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the trips, enrich them with metrics, borough and weather, and store them."""
    return store_processed_trips(
        open_inputs(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


def daily_aggregations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store trip counts, revenue, averages and weather per pickup date and borough."""
    processed = open_inputs(spark, data_dir).processed_trips
    return store_aggregate(
        "daily_aggregations", processed, resolve_output_folder(spark, output_dir)
    )


def hourly_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store demand and fares per pickup hour and weekday."""
    trips = with_trip_metrics(open_inputs(spark, data_dir).clean_trips)
    return store_aggregate(
        "hourly_patterns", trips, resolve_output_folder(spark, output_dir)
    )


def vendor_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store trip count, average distance, average fare and revenue per vendor."""
    trips = open_inputs(spark, data_dir).clean_trips
    return store_aggregate(
        "vendor_performance", trips, resolve_output_folder(spark, output_dir)
    )
