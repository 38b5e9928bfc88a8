"""Trip enrichment: derived metrics and joins to the zone and weather lookups.

The joins use no hints. Spark broadcasts a lookup smaller than
``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a shuffle join with skew handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_minutes, pickup_date, pickup_hour
from rainfare.functions.severity import STANDARD_BANDS
from rainfare.schemas import PICKUP, WEATHER_MEASURES


def _safe_divide(numerator_col: str, denominator: Column) -> Column:
    return F.coalesce(
        F.col(numerator_col) / F.when(denominator > 0, denominator), F.lit(0.0)
    )


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add duration, date parts, speed and fare per mile; undefined rates default to 0."""
    with_duration = trips.withColumn("trip_duration_minutes", duration_minutes())
    return with_duration.withColumns(
        {
            "pickup_hour": pickup_hour(),
            "pickup_day_of_week": F.dayofweek(PICKUP),
            "pickup_month": F.month(PICKUP),
            "avg_speed_mph": _safe_divide(
                "trip_distance", F.col("trip_duration_minutes") / 60
            ),
            "fare_per_mile": _safe_divide("fare_amount", F.col("trip_distance")),
        }
    )


def with_zone_columns(
    df: DataFrame, zones: DataFrame, join_key: str, **columns: str
) -> DataFrame:
    """Left join zones on ``join_key``, adding columns given as ``new_name="lookup column"``."""
    lookup_cols = [F.col(source).alias(name) for name, source in columns.items()]
    lookup = zones.select(F.col("locationid").alias("_zone"), *lookup_cols)
    return df.join(lookup, F.col(join_key) == F.col("_zone"), "left").drop("_zone")


def with_pickup_borough(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` verbatim from the zone lookup, or null for an unknown zone."""
    return with_zone_columns(df, zones, "pulocationid", pickup_borough="borough")


def with_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join daily weather on ``pickup_date``; dates without a reading get nulls."""
    lookup = weather.select("weather_date", *WEATHER_MEASURES)
    join_condition = F.to_date("pickup_date") == F.col("weather_date")
    return df.join(lookup, join_condition, "left").drop("weather_date")


def with_severity(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather and ``severity`` for ``pickup_date``; dates without a reading get nulls."""
    return with_weather(df, weather).withColumn(
        "severity", STANDARD_BANDS.grade("precip")
    )


def filter_days_with_severity(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Keep rows whose ``pickup_date`` has a precipitation reading and add its ``severity``."""
    return with_severity(df, weather).filter(F.col("precip").isNotNull())


def enrich_trips(trips: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Add trip metrics, pickup borough, pickup date and daily weather to clean trips."""
    with_borough = with_pickup_borough(with_trip_metrics(trips), zones)
    return with_weather(with_borough.select("*", pickup_date()), weather)
