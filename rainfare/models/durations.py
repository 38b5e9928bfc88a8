"""Trip duration prediction from features known at pickup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_minutes, is_weekend, pickup_date
from rainfare.functions.severity import scale_precipitation
from rainfare.models.backtest import (
    BacktestResult,
    TrainTestSplit,
    evaluate_predictions,
)
from rainfare.operators.enrichment import with_pickup_borough, with_weather
from rainfare.operators.frames import null_safe_join
from rainfare.operators.regression import fit_ridge
from rainfare.schemas import PICKUP, ROUTE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import checkpoint, materialize

# Durations outside these limits, in minutes, are treated as meter errors.
MIN_MINUTES, MAX_MINUTES = 1.0, 180.0
# Distances above this limit are also treated as meter errors.
MAX_MILES = 100.0

_LOG_MILE_KNOTS = (-3.0, -1.0, 0.5, 2.0)
# Shrinkage strength: a route with this many trips has its mean residual shrunk by half.
_PRIOR_TRIPS = 20


def filter_plausible_trips(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Keep trips whose duration in ``minutes`` is within the limits and join the daily weather."""
    with_duration = trips.select(
        "*", pickup_date(), duration_minutes().alias("minutes")
    )
    return with_weather(
        with_duration.filter(F.col("minutes").between(MIN_MINUTES, MAX_MINUTES)),
        weather,
    )


def _round_to_step(value: Column, step: float) -> Column:
    return F.rint(value / step) * step


def _fit_duration_regression(train_df: DataFrame) -> Column:
    """Regress log duration on distance, weekday or weekend hour, and precipitation.

    Trips are pre-aggregated to one weighted row per feature combination before fitting.
    """
    aggregated = train_df.groupBy("log_miles", "slot", "wetness").agg(
        F.avg(F.log("minutes")).alias("log_minutes"), F.count("*").alias("trips")
    )
    features = [
        *[
            F.greatest(F.col("log_miles") - knot, F.lit(0.0))
            for knot in _LOG_MILE_KNOTS
        ],
        F.col("log_miles").isNull(),
        F.col("wetness"),
        *[F.col("slot") == slot for slot in range(48)],
    ]
    return fit_ridge(
        checkpoint(aggregated), F.col("log_minutes"), features, weight=F.col("trips")
    )


def predict_durations(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    split: TrainTestSplit = TrainTestSplit(),
    max_miles: float = MAX_MILES,
) -> BacktestResult:
    """Predict each test trip's duration in minutes, using the training mean as the baseline.

    A regression models distance, time and precipitation. Its residuals are averaged per pickup
    borough and dropoff zone, with shrinkage, and added as a route delay. Distances over
    ``max_miles`` are treated as missing; those trips are still used for training and prediction.
    """
    output_cols = [PICKUP, *ROUTE, "trip_distance"]
    route_keys = ["pickup_borough", "dolocationid"]
    miles = F.when(F.col("trip_distance") <= max_miles, F.col("trip_distance"))
    trip_features = materialize(
        with_pickup_borough(
            filter_plausible_trips(trips, weather).filter(split.covers()), zones
        ).select(
            *output_cols,
            "pickup_date",
            "pickup_borough",
            "minutes",
            _round_to_step(F.log(miles), 0.1).alias("log_miles"),
            (F.hour(PICKUP) + is_weekend(F.dayofweek(PICKUP)).cast("int") * 24).alias(
                "slot"
            ),
            _round_to_step(scale_precipitation("precip", scale_mm=3.0), 0.125).alias(
                "wetness"
            ),
        )
    )
    train_df = trip_features.filter(split.is_learning())
    log_prediction = _fit_duration_regression(train_df)
    delay = F.sum(F.log("minutes") - log_prediction) / (F.count("*") + _PRIOR_TRIPS)
    route_delays = materialize(train_df.groupBy(*route_keys).agg(delay.alias("delay")))

    minutes = F.exp(log_prediction + F.coalesce("delay", F.lit(0.0)))
    clipped_minutes = F.least(
        F.greatest(minutes, F.lit(MIN_MINUTES)), F.lit(MAX_MINUTES)
    )
    predictions = null_safe_join(
        trip_features.filter(split.is_held_out()), route_delays, route_keys, "left"
    ).select(
        *output_cols,
        F.col("minutes").alias("actual_minutes"),
        F.round(clipped_minutes, 3).alias("predicted_minutes"),
        train_df.agg(F.avg("minutes")).scalar().alias("baseline"),
    )
    return evaluate_predictions(predictions, "actual_minutes", "predicted_minutes")


def trip_duration_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on January to May, predict June trip durations and report the test error."""
    inputs = open_inputs(spark, data_dir)
    result = predict_durations(inputs.clean_trips, inputs.zones, inputs.weather_days)
    return result.reported("trip_duration_model", output_dir)
