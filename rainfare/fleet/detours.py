"""Detect trips far longer than the road distance between their zones, and the excess fares paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet.rebalancing import road_miles
from rainfare.functions.clock import pickup_date
from rainfare.functions.numbers import percent, total
from rainfare.operators.enrichment import filter_days_with_severity
from rainfare.schemas import ROUTE
from rainfare.sources.inputs import open_inputs


def count_detours(
    clean_trips: DataFrame,
    weather: DataFrame,
    distances: DataFrame,
    detour_factor: float = 1.25,
    tolerance_miles: float = 0.5,
) -> DataFrame:
    """Count all trips, trips with a known road distance, and detours per vendor and severity.

    A detour exceeds ``detour_factor`` times the road distance plus ``tolerance_miles``, a margin
    for zone size. ``detour_fares`` sums the share of detour fares attributable to excess miles.
    """
    road_distances = road_miles(distances).toDF(*ROUTE, "miles")
    trips = filter_days_with_severity(clean_trips.select("*", pickup_date()), weather)
    is_detour = (
        F.col("trip_distance") > detour_factor * F.col("miles") + tolerance_miles
    )
    excess_fare = F.col("fare_amount") * (1 - F.col("miles") / F.col("trip_distance"))
    return (
        trips.join(road_distances, list(ROUTE), "left")
        .groupBy("vendorid", "severity")
        .agg(
            F.count("*").alias("trip_count"),
            F.count("miles").alias("checked_trips"),
            F.count_if(is_detour).alias("detours"),
            percent(F.count_if(is_detour), F.count("miles")).alias("detour_pct"),
            total(excess_fare, is_detour).alias("detour_fares"),
        )
    )


def vendor_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's detour rate and excess fares by weather severity."""
    inputs = open_inputs(spark, data_dir)
    return count_detours(inputs.clean_trips, inputs.weather_days, inputs.zone_distances)
