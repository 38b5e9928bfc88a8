"""Zone and borough route analysis: top routes, weather slowdowns and shortest travel times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_seconds, pickup_date
from rainfare.functions.numbers import total
from rainfare.functions.severity import HIGH, LOW
from rainfare.operators.aggregates import aggregate_trip_totals
from rainfare.operators.enrichment import (
    with_pickup_borough,
    with_severity,
    with_zone_columns,
)
from rainfare.operators.graphs import shortest_paths
from rainfare.operators.ranks import (
    compute_medians,
    materialize_values,
    materialize_value_counts,
)
from rainfare.schemas import ROUTE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import materialize


def busiest_routes(
    clean_trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` routes by trip count per pickup borough; lower zone ids break ties."""
    routes = with_pickup_borough(
        aggregate_trip_totals(clean_trips.dropna(subset=list(ROUTE)), *ROUTE), zones
    )
    rank_window = Window.partitionBy("pickup_borough").orderBy(
        F.desc("trip_count"), *ROUTE
    )
    ranked = routes.withColumn("route_rank", F.row_number().over(rank_window))
    top_routes = ranked.filter(F.col("route_rank") <= top_n)
    top_routes = with_zone_columns(
        top_routes, zones, "pulocationid", pickup_zone="zone_name"
    )
    top_routes = with_zone_columns(
        top_routes, zones, "dolocationid", dropoff_zone="zone_name"
    )
    zone_columns = ("pickup_zone", "dropoff_zone")
    return top_routes.select(
        "pickup_borough", "route_rank", *ROUTE, *zone_columns, "trip_count", "revenue"
    )


def compare_speeds(
    clean_trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compare exact median speeds on LOW and HIGH severity days for each borough pair."""
    borough_keys = ["pickup_borough", "dropoff_borough"]
    trips_with_duration = clean_trips.select(
        "*", pickup_date(), (duration_seconds() / 3600).alias("hours")
    )
    trips = with_severity(trips_with_duration, weather).filter(
        F.col("severity").isin(LOW, HIGH)
    )
    trips = with_pickup_borough(trips, zones)
    trips = with_zone_columns(trips, zones, "dolocationid", dropoff_borough="borough")
    speed = F.col("trip_distance") / F.when(F.col("hours") > 0, F.col("hours"))
    speeds = compute_medians(
        materialize_values(trips, [*borough_keys, "severity"], speed),
        [*borough_keys, "severity"],
    )

    def median_speed(severity: str) -> Column:
        return F.max(F.when(F.col("severity") == severity, F.col("median")))

    return speeds.groupBy(*borough_keys).agg(
        total("value_count", F.col("severity") == LOW).alias("low_trips"),
        total("value_count", F.col("severity") == HIGH).alias("high_trips"),
        median_speed(LOW).alias("low_speed_mph"),
        median_speed(HIGH).alias("high_speed_mph"),
        F.try_divide(median_speed(HIGH), median_speed(LOW)).alias("speed_ratio"),
    )


def zone_links(clean_trips: DataFrame, cost: Column, min_trips: int) -> DataFrame:
    """Build edges between distinct zones, weighted by the lower median of positive trip costs."""
    trips = clean_trips.filter(
        F.col("pulocationid") != F.col("dolocationid")
    ).withColumn("cost", cost)
    cost_counts = materialize_value_counts(
        trips.filter(F.col("cost") > 0), ROUTE, F.col("cost")
    )
    edges = compute_medians(cost_counts, ROUTE).filter(
        F.col("value_count") >= min_trips
    )
    return materialize(
        edges.select(*ROUTE, "lower_middle").toDF("origin", "target", "cost")
    )


def quickest_times(clean_trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path travel times between connected zones from median trip durations."""
    edges = zone_links(clean_trips, duration_seconds(), min_trips)
    paths = shortest_paths(edges).toDF(
        "from_zone", "to_zone", "travel_seconds", "leg_count"
    )
    direct_times = edges.toDF("from_zone", "to_zone", "direct_seconds")
    return paths.join(direct_times, ["from_zone", "to_zone"], "left")


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest zone-to-zone routes from each borough, with zone names and revenue."""
    inputs = open_inputs(spark, data_dir)
    return busiest_routes(inputs.clean_trips, inputs.zones)


def route_weather_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much heavy precipitation slows travel between boroughs."""
    inputs = open_inputs(spark, data_dir)
    return compare_speeds(inputs.clean_trips, inputs.zones, inputs.weather_days)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zone-to-zone travel time matrix, including pairs with few or no direct trips."""
    return quickest_times(open_inputs(spark, data_dir).clean_trips)
