"""Net flows between zones, concurrent trips, and fleet allocation across zones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_date, pickup_hour
from rainfare.operators.apportion import apportion
from rainfare.operators.enrichment import filter_days_with_severity, with_weather
from rainfare.operators.graphs import page_rank
from rainfare.operators.intervals import daily_peak_overlap
from rainfare.schemas import DROPOFF, PICKUP, ROUTE
from rainfare.sources.inputs import open_inputs

FLEET_SIZE = 13_000


def net_flows(clean_trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per zone and hour, with cumulative net flow since midnight."""
    trip_events = F.stack(
        F.lit(2),
        *("pulocationid", F.hour(PICKUP), F.lit(False)),
        *("dolocationid", F.hour(DROPOFF), F.lit(True)),
    )
    is_arrival = F.col("arrives")
    cumulative_window = Window.partitionBy("locationid").orderBy("hour_of_day")
    return (
        clean_trips.dropna(subset=[PICKUP, DROPOFF, *ROUTE])
        .select(trip_events.alias("locationid", "hour_of_day", "arrives"))
        .groupBy("locationid", "hour_of_day")
        .agg(
            F.count_if(~is_arrival).alias("departures"),
            F.count_if(is_arrival).alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )


def daily_peaks(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it is first reached."""
    valid_trips = clean_trips.filter(F.col(DROPOFF) > F.col(PICKUP))
    columns = ("pickup_date", "trip_count", "peak_trips", "peak_at")
    peaks = daily_peak_overlap(valid_trips, PICKUP, DROPOFF).toDF(*columns)
    return with_weather(peaks, weather).select(*columns, "precip")


def allocate_fleet(
    clean_trips: DataFrame, weather: DataFrame, fleet_size: int = FLEET_SIZE
) -> DataFrame:
    """Allocate integer cab counts to zones in proportion to pickups, per severity and hour."""
    slot_keys = ["severity", "pickup_hour"]
    trips = clean_trips.dropna(subset="pulocationid").select(
        "pulocationid", pickup_date(), pickup_hour()
    )
    demand = (
        filter_days_with_severity(trips, weather)
        .groupBy(*slot_keys, "pulocationid")
        .agg(F.count("*").alias("trip_count"))
    )
    return apportion(
        demand, slot_keys, "pulocationid", "trip_count", fleet_size, "cab_count"
    )


def rank_zones(clean_trips: DataFrame) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank in the trip graph."""
    routes = clean_trips.dropna(subset=list(ROUTE)).groupBy(*ROUTE).count()
    ranks = page_rank(routes.toDF("origin", "target", "weight"))
    return ranks.toDF("locationid", "departures", "arrivals", "flow_rank")


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow per zone, showing cab surpluses and deficits through the day."""
    return net_flows(open_inputs(spark, data_dir).clean_trips)


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily peak concurrent trips, for sizing the fleet in dry and wet weather."""
    inputs = open_inputs(spark, data_dir)
    return daily_peaks(inputs.clean_trips, inputs.weather_days)


def fleet_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 13,000 cabs across pickup zones for each hour and precipitation level."""
    inputs = open_inputs(spark, data_dir)
    return allocate_fleet(inputs.clean_trips, inputs.weather_days)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, the long-run distribution of cabs following passenger flows."""
    return rank_zones(open_inputs(spark, data_dir).clean_trips)
