"""Dashboard data marts: daily revenue by borough, classified by precipitation severity."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import date_literal
from rainfare.functions.severity import PRICING_BANDS, STANDARD_BANDS, SeverityBands
from rainfare.operators.aggregates import DAILY_KEY, aggregate_by_day_and_borough
from rainfare.plans.load import load_daily_table
from rainfare.schemas import PICKUP
from rainfare.sources.inputs import open_inputs
from rainfare.storage.warehouse import Warehouse

WEATHER_MART = "daily_weather_impact"
DASHBOARD_MART = "dashboard_ready_mart"

# The share of revenue that weather-adjusted pricing is expected to add.
PRICING_RATE = 0.15


def build_mart_rows(
    daily: DataFrame, bands: SeverityBands = STANDARD_BANDS
) -> DataFrame:
    """Select the mart columns from the daily table and add precipitation severity."""
    return daily.select(
        *DAILY_KEY,
        F.col("daily_revenue").alias("total_revenue"),
        "avg_precip",
        bands.grade_or_low("avg_precip").alias("precipitation_severity"),
    )


def build_weather_mart(
    warehouse: Warehouse, bands: SeverityBands = STANDARD_BANDS
) -> DataFrame:
    """Rebuild the weather mart from the stored daily table."""
    mart = build_mart_rows(warehouse.table("daily_aggregations"), bands)
    return warehouse.replace_table(WEATHER_MART, mart)


def build_dashboard_mart(
    warehouse: Warehouse,
    bands: SeverityBands = PRICING_BANDS,
    rate: float = PRICING_RATE,
) -> DataFrame:
    """Rebuild the dashboard mart from the stored daily table."""
    mart = build_mart_rows(warehouse.table("daily_aggregations"), bands)
    with_uplift = mart.withColumn(
        "estimated_pricing_opportunity", F.col("total_revenue") * rate
    )
    return warehouse.replace_table(DASHBOARD_MART, with_uplift)


def export_mart(
    warehouse: Warehouse, table: str = WEATHER_MART, target: str | None = None
) -> DataFrame:
    """Overwrite a stored mart's Parquet export and summarize the exported rows by severity."""
    exported = warehouse.export(table, target)
    return exported.groupBy("precipitation_severity").agg(
        F.count("*").alias("row_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.to_date(F.min("pickup_date")).alias("first_date"),
        F.to_date(F.max("pickup_date")).alias("last_date"),
    )


def filter_mart(
    mart: DataFrame,
    boroughs: Sequence[str] | None = None,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
    min_precip: float | None = None,
) -> DataFrame:
    """Return the mart rows that match all given filters. Both date bounds are inclusive."""
    if boroughs is not None:
        mart = mart.filter(F.col("pickup_borough").isin(list(boroughs)))
    if first_date is not None:
        mart = mart.filter(F.to_date("pickup_date") >= date_literal(first_date))
    if last_date is not None:
        mart = mart.filter(F.to_date("pickup_date") <= date_literal(last_date))
    if min_precip is not None:
        mart = mart.filter(F.col("avg_precip") >= min_precip)
    return mart


def daily_weather_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mart of daily revenue by borough with its precipitation severity."""
    return build_weather_mart(load_daily_table(spark, data_dir, output_dir))


def dashboard_ready_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bands: SeverityBands = PRICING_BANDS,
    rate: float = PRICING_RATE,
) -> DataFrame:
    """Build the dashboard mart, with wider severity bands and the estimated pricing uplift."""
    return build_dashboard_mart(
        load_daily_table(spark, data_dir, output_dir), bands, rate
    )


def export_weather_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weather mart, export it as Parquet and summarize the export."""
    warehouse = load_daily_table(spark, data_dir, output_dir)
    build_weather_mart(warehouse)
    return export_mart(warehouse)


def filter_weather_mart(
    spark: SparkSession,
    data_dir: str,
    boroughs: Sequence[str] | None = ("Velmoor", "Orrowick"),
    first_date: dt.date | None = dt.date(2023, 2, 1),
    last_date: dt.date | None = dt.date(2023, 4, 30),
    min_precip: float | None = 0.5,
) -> DataFrame:
    """Return the weather mart with the dashboard filters applied; None disables a filter.

    The date range is pushed down to the trip scan, and the borough and precipitation filters run
    as semi joins before cleaning, so excluded trips are never shuffled.
    """
    inputs = open_inputs(spark, data_dir)

    def filter_trips(trips: DataFrame) -> DataFrame:
        if boroughs is not None:
            zones = inputs.zones.filter(F.col("borough").isin(list(boroughs)))
            trips = trips.join(
                zones, F.col("pulocationid") == F.col("locationid"), "left_semi"
            )
        if min_precip is not None:
            days = inputs.weather_days.filter(F.col("precip") >= min_precip)
            trips = trips.join(
                days, F.to_date(PICKUP) == F.col("weather_date"), "left_semi"
            )
        return trips

    mart = build_mart_rows(
        aggregate_by_day_and_borough(inputs.processed_among(filter_trips))
    )
    return filter_mart(mart, boroughs, first_date, last_date, min_precip)
