"""Standard trip aggregations."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare import schemas
from rainfare.functions.clock import pickup_date
from rainfare.operators.enrichment import with_severity
from rainfare.storage.scratch import materialize

DAILY_KEY = ("pickup_date", "pickup_borough")

# Schemas of the tables built by the batch job. Columns not in _MEASURES are grouping keys.
AGGREGATES = {
    "daily_aggregations": schemas.DAILY_AGGREGATIONS,
    "hourly_patterns": schemas.HOURLY_PATTERNS,
    "vendor_performance": schemas.VENDOR_PERFORMANCE,
}

_MEASURES = {
    "trip_count": "count(*)",
    "total_trips": "count(*)",
    "avg_distance": "avg(trip_distance)",
    "avg_fare": "avg(fare_amount)",
    "fare_stddev": "stddev_samp(fare_amount)",
    "daily_revenue": "sum(total_amount)",
    "total_revenue": "sum(total_amount)",
    "avg_duration": "avg(trip_duration_minutes)",
    # Weather is constant within a day, so max equals the mean. With avg, floating-point error
    # could push a reading of exactly 0.1 across a severity threshold.
    "avg_temp_max": "max(temp_max)",
    "avg_precip": "max(precip)",
}


def _get_group_keys(table: str) -> list[str]:
    return [name for name in AGGREGATES[table].names if name not in _MEASURES]


def _get_measure_exprs(names: Iterable[str]) -> list[Column]:
    return [F.expr(_MEASURES[name]).alias(name) for name in names if name in _MEASURES]


def build_aggregate(table: str, trips: DataFrame) -> DataFrame:
    """Build one of the ``AGGREGATES`` from clean trips that have the required columns."""
    schema = AGGREGATES[table]
    return (
        trips.groupBy(*_get_group_keys(table))
        .agg(*_get_measure_exprs(schema.names))
        .to(schema)
    )


def build_aggregates(processed_trips: DataFrame) -> dict[str, DataFrame]:
    """Build all ``AGGREGATES`` in a single pass, for processed trips that are not materialized."""
    keys_by_table = {table: _get_group_keys(table) for table in AGGREGATES}
    all_keys = [key for keys in keys_by_table.values() for key in keys]
    target_table = F.coalesce(
        *[
            F.when(F.grouping(keys[0]) == 0, table)
            for table, keys in keys_by_table.items()
        ]
    )
    grouped = processed_trips.groupingSets(list(keys_by_table.values()), *all_keys)
    aggregated = materialize(
        grouped.agg(target_table.alias("owner"), *_get_measure_exprs(_MEASURES))
    )
    return {
        table: aggregated.filter(F.col("owner") == table).to(AGGREGATES[table])
        for table in keys_by_table
    }


def aggregate_by_day_and_borough(processed_trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue, averages and weather per pickup date and borough."""
    return build_aggregate("daily_aggregations", processed_trips)


def aggregate_by_hour_and_weekday(processed_trips: DataFrame) -> DataFrame:
    """Compute trip count and fare mean and sample standard deviation per pickup hour and weekday."""
    return build_aggregate("hourly_patterns", processed_trips)


def aggregate_by_vendor(trips: DataFrame) -> DataFrame:
    """Compute trip count, averages and revenue per vendor."""
    return build_aggregate("vendor_performance", trips)


def aggregate_trip_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``trip_count`` and ``revenue`` grouped by ``keys``."""
    return trips.groupBy(*keys).agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("revenue")
    )


def trip_total_rollup_exprs() -> list[Column]:
    """Return expressions that roll up ``aggregate_trip_totals`` output to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("trip_count", "revenue")]


def city_days(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return citywide trip count, revenue, weather and severity per pickup date.

    The output size is bounded by the number of dates, regardless of trip volume.
    """
    dated_trips = trips.filter(F.col(schemas.PICKUP).isNotNull())
    return with_severity(aggregate_trip_totals(dated_trips, pickup_date()), weather)
