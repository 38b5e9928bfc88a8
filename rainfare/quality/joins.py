"""Quality checks for the join keys between trips and lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_date
from rainfare.operators.frames import union_all
from rainfare.schemas import ROUTE
from rainfare.sources.inputs import open_inputs


class DuplicateKeyError(ValueError):
    """Raised when a duplicate lookup key would fan out a join and inflate trips and revenue."""


def find_duplicate_keys(lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null keys in a lookup table, with their ``count``."""
    return lookup_df.dropna(subset=key).groupBy(key).count().filter(F.col("count") > 1)


def require_unique(lookup_df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if the lookup table contains a duplicate key."""
    if duplicate := find_duplicate_keys(lookup_df, key).first():
        raise DuplicateKeyError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times in its lookup"
        )


def find_unmatched_keys(
    clean_df: DataFrame, zones_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Return the unmatched trip keys for each lookup join, with trip counts and revenue."""
    joins = {
        "pickup_zone": ("pulocationid", zones_df.select("locationid")),
        "dropoff_zone": ("dolocationid", zones_df.select("locationid")),
        "weather": ("pickup_date", weather_df.select("weather_date")),
    }
    join_keys = [key for key, _ in joins.values()]
    join_name = F.coalesce(
        *[F.when(F.grouping(k) == 0, name) for name, (k, _) in joins.items()]
    )
    trip_keys_df = (
        clean_df.select(*ROUTE, pickup_date(), "total_amount")
        .groupingSets([[key] for key in join_keys], *join_keys)
        .agg(
            join_name.alias("link_name"),
            F.coalesce(*[F.col(key).cast("string") for key in join_keys]).alias(
                "key_text"
            ),
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("revenue"),
        )
        .drop(*join_keys)
    )
    lookup_keys_df = union_all(
        lookup_df.select(
            F.lit(name).alias("link_name"),
            lookup_df[0].cast("string").alias("key_text"),
        )
        for name, (_, lookup_df) in joins.items()
    )
    return trip_keys_df.join(lookup_keys_df, ["link_name", "key_text"], "left_anti")


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone IDs and dates with no lookup match, with the affected trips and revenue."""
    inputs = open_inputs(spark, data_dir)
    return find_unmatched_keys(inputs.clean_trips, inputs.zones, inputs.weather_days)
