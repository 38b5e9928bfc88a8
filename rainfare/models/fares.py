"""Regression that tests whether weather affects fares or only trip volume."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.models.durations import MAX_MILES, filter_plausible_trips
from rainfare.operators.regression import fit_least_squares
from rainfare.sources.inputs import open_inputs

METERED_RATE_CODE = 1

_COEFFICIENT_FEATURES = {
    "per_mile": "trip_distance",
    "per_minute": "minutes",
    "per_mm": "precip",
    "per_degree": "temp_max",
}


def is_metered() -> Column:
    """Return whether a trip has the metered rate code and a distance of at most ``MAX_MILES``."""
    return (F.col("ratecodeid") == METERED_RATE_CODE) & (
        F.col("trip_distance") <= MAX_MILES
    )


def fit_fare_model(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit metered fares by least squares and return one row, with nulls if no unique fit exists."""
    metered_trips = filter_plausible_trips(trips.filter(is_metered()), weather)
    fit = fit_least_squares(
        metered_trips, "fare_amount", list(_COEFFICIENT_FEATURES.values())
    )
    fit_stats = {
        "intercept": fit.intercept,
        **dict(zip_longest(_COEFFICIENT_FEATURES, fit.slopes)),
        "r_squared": fit.r_squared,
        "rmse": fit.rmse,
    }
    return trips.sparkSession.range(1, numPartitions=1).select(
        F.lit(fit.row_count).cast("long").alias("trip_count"),
        *[F.lit(value).cast("double").alias(name) for name, value in fit_stats.items()],
    )


def fare_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress metered fares on distance, duration, precipitation and temperature over all trips."""
    inputs = open_inputs(spark, data_dir)
    return fit_fare_model(inputs.clean_trips, inputs.weather_days)
