"""Clustering of pickup zones by hourly demand profile."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_hour
from rainfare.operators.clustering import k_means
from rainfare.schemas import PICKUP
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import checkpoint

_HOURS_PER_DAY = 24


def build_demand_profiles(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Build a ``vector`` of hourly trip shares for each zone ``id`` with at least ``min_trips``."""
    pickups = trips.dropna(subset=[PICKUP, "pulocationid"]).select(
        "pulocationid", pickup_hour()
    )
    shares = [
        F.count_if(F.col("pickup_hour") == hour) / F.count("*")
        for hour in range(_HOURS_PER_DAY)
    ]
    return (
        pickups.groupBy(F.col("pulocationid").alias("id"))
        .agg(F.count("*").alias("trip_count"), F.array(*shares).alias("vector"))
        .filter(F.col("trip_count") >= min_trips)
    )


def cluster_zones(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Return each zone's cluster and squared distance to its centroid.

    Clusters are numbered in order of their lowest zone ID.
    """
    assignments = checkpoint(k_means(checkpoint(profiles), k, _HOURS_PER_DAY))
    min_zone_ids = assignments.groupBy("cluster").agg(F.min("id").alias("first"))
    cluster_ids = min_zone_ids.withColumn(
        "cluster_id", F.row_number().over(Window.orderBy("first"))
    )
    return assignments.join(cluster_ids, "cluster").select(
        F.col("id").alias("pulocationid"),
        "trip_count",
        "cluster_id",
        "squared_distance",
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters with similar hourly demand for fleet planning."""
    return cluster_zones(
        build_demand_profiles(open_inputs(spark, data_dir).clean_trips)
    )
