"""Forecasts of daily revenue and hourly pickups per zone from calendar and weather features."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import is_weekend, pickup_date, pickup_hour
from rainfare.functions.severity import scale_precipitation
from rainfare.models.backtest import (
    BacktestResult,
    TrainTestSplit,
    evaluate_predictions,
    squared,
)
from rainfare.operators.enrichment import with_severity
from rainfare.operators.frames import null_safe_join
from rainfare.operators.regression import fit_ridge
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import checkpoint, materialize

# Days whose absolute log residual in the first fit exceeds this are downweighted in the second.
_TYPICAL_RESIDUAL = 0.1
# Smoothing strength: the trip count at which a zone's or borough's data weighs as much as the prior.
_PRIOR_TRIPS = 200


@dataclass(frozen=True)
class DailyOutlierThresholds:
    """Outlier thresholds for the daily totals model."""

    outage_total: float = 0.0
    """Days with a total at or below this, or at or below 0, are excluded from training as outages."""
    max_growth: float = 2.0
    """Caps forecasts at this multiple of the highest training total to limit trend extrapolation."""


def _predict_daily_totals(
    totals: DataFrame,
    weather: DataFrame,
    split: TrainTestSplit,
    thresholds: DailyOutlierThresholds,
) -> DataFrame:
    """Return every date in the split with its ``actual`` and ``expected`` totals.

    The log total is regressed on weekday, trend, temperature and saturating precipitation
    features. A second fit downweights outliers, such as holidays or days with an extreme fare.
    """
    calendar = split.calendar(totals.sparkSession).join(totals, "pickup_date", "left")
    daily = checkpoint(with_severity(calendar.fillna(0, "actual"), weather))
    weekday = F.dayofweek("pickup_date")
    features = [
        *[weekday == day for day in range(1, 8)],
        *[scale_precipitation("precip", scale_mm) for scale_mm in (0.5, 2.0, 10.0)],
        F.col("precip").isNull(),
        F.coalesce("temp_max", F.lit(0.0)),
        F.col("temp_max").isNull(),
        F.unix_date("pickup_date"),
    ]
    train_df = daily.filter(
        split.is_learning() & (F.col("actual") > max(thresholds.outage_total, 0))
    )
    log_total = F.log("actual")
    abs_residual = F.abs(log_total - fit_ridge(train_df, log_total, features))
    log_prediction = fit_ridge(
        train_df,
        log_total,
        features,
        weight=1 / F.greatest(abs_residual, F.lit(_TYPICAL_RESIDUAL)),
    )
    max_forecast = thresholds.max_growth * (
        train_df.agg(F.max("actual")).first()[0] or 0.0
    )
    return daily.withColumn(
        "expected", F.least(F.exp(log_prediction), F.lit(max_forecast))
    )


def forecast_revenue(
    trips: DataFrame,
    weather: DataFrame,
    split: TrainTestSplit = TrainTestSplit(),
    thresholds: DailyOutlierThresholds = DailyOutlierThresholds(),
) -> BacktestResult:
    """Forecast citywide revenue for each test date, using the training mean as the baseline."""
    totals = trips.groupBy(pickup_date()).agg(
        F.sum("total_amount").alias("actual"), F.count("*").alias("trips")
    )
    daily = _predict_daily_totals(
        totals.filter(split.covers()), weather, split, thresholds
    )
    baseline = daily.filter(split.is_learning() & (F.col("trips") > 0)).agg(
        F.avg("actual")
    )
    predictions = daily.filter(split.is_held_out()).select(
        "pickup_date",
        F.col("actual").alias("actual_revenue"),
        F.round("expected", 2).alias("predicted_revenue"),
        baseline.scalar().alias("baseline"),
    )
    return evaluate_predictions(predictions, "actual_revenue", "predicted_revenue")


def _trip_share(*subgroup_keys: str, within: tuple[str, ...]) -> Column:
    """Return each subgroup's share of the total ``trips`` in its ``within`` group."""
    return F.try_divide(
        _sum_trips_over(*within, *subgroup_keys), _sum_trips_over(*within)
    )


def _sum_trips_over(*keys: str) -> Column:
    return F.sum("trips").over(Window.partitionBy(*keys))


def _smoothed_hour_share(prior_col: str, *group_keys: str) -> Column:
    """Return each hour's share of a group's trips, shrinking small groups towards a prior."""
    hour_trips = _sum_trips_over("weekend", *group_keys, "pickup_hour")
    return (hour_trips + F.col(prior_col) * _PRIOR_TRIPS) / (
        _sum_trips_over("weekend", *group_keys) + _PRIOR_TRIPS
    )


def _compute_zone_hour_shares(train_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ``share`` of daily trips per zone and hour, for weekdays and for weekends."""
    segment_keys = ["locationid", "weekend", "pickup_hour"]
    trip_counts = train_df.groupBy(*segment_keys).agg(F.sum("trips").alias("trips"))
    return (
        zones.withColumn("weekend", F.explode(F.lit([False, True])))
        .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(trip_counts, segment_keys, "left")
        .fillna(0, "trips")
        .withColumn("in_city", _trip_share("pickup_hour", within=("weekend",)))
        .withColumn("in_borough", _smoothed_hour_share("in_city", "borough"))
        .withColumn("in_zone", _smoothed_hour_share("in_borough", "locationid"))
        .select(
            *segment_keys,
            "borough",
            (F.col("in_zone") * _trip_share("locationid", within=("weekend",))).alias(
                "share"
            ),
            _sum_trips_over("locationid").alias("zone_trips"),
        )
    )


def _compute_borough_weather_factors(
    train_df: DataFrame, daily: DataFrame
) -> DataFrame:
    """Compute the smoothed ratio of each borough's trip share per severity to its overall share."""
    trip_counts = (
        train_df.join(daily.select("pickup_date", "severity"), "pickup_date")
        .groupBy("borough", "severity")
        .agg(F.sum("trips").alias("trips"))
    )
    expected_trips = _sum_trips_over("severity") * _trip_share("borough", within=())
    weather_factor = (F.col("trips") + _PRIOR_TRIPS) / (expected_trips + _PRIOR_TRIPS)
    return trip_counts.select("borough", "severity", weather_factor.alias("leaning"))


def forecast_zone_hours(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    split: TrainTestSplit = TrainTestSplit(),
    thresholds: DailyOutlierThresholds = DailyOutlierThresholds(),
) -> BacktestResult:
    """Forecast pickups per zone and test hour; the baseline is each zone's hourly training mean.

    The citywide daily forecast is allocated across zones and hours, then adjusted by each
    borough's factor for that day's weather severity.
    """
    keys = ["locationid", "pickup_date", "pickup_hour"]
    zones = zones.select("locationid", "borough")
    weekend = is_weekend(F.dayofweek("pickup_date")).alias("weekend")
    pickups = trips.select(
        F.col("pulocationid").alias("locationid"), pickup_date(), pickup_hour()
    )
    counts = (
        pickups.filter(split.covers()).groupBy(*keys).agg(F.count("*").alias("trips"))
    )
    hourly = materialize(counts.join(zones, "locationid"))
    train_df = hourly.filter(split.is_learning()).select("*", weekend)

    totals = train_df.groupBy("pickup_date").agg(F.sum("trips").alias("actual"))
    daily = _predict_daily_totals(totals, weather, split, thresholds)
    predicted = F.col("expected") * F.col("share") * F.col("leaning")
    zone_hours = (
        daily.filter(split.is_held_out())
        .select("pickup_date", weekend, "severity", "expected")
        .join(_compute_zone_hour_shares(train_df, zones), "weekend")
    )
    predictions = (
        null_safe_join(
            zone_hours,
            _compute_borough_weather_factors(train_df, daily),
            ["borough", "severity"],
            "left",
        )
        .join(hourly.drop("borough"), keys, "left")
        .fillna({"trips": 0, "share": 0.0, "leaning": 1.0})
        .select(
            *keys,
            F.col("trips").alias("actual_trips"),
            F.round(predicted, 6).alias("predicted_trips"),
            (F.col("zone_trips") / (24 * split.learning_days)).alias("baseline"),
        )
    )
    return evaluate_predictions(predictions, "actual_trips", "predicted_trips", squared)


def daily_revenue_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on January to May, forecast June's daily revenue and report the test error."""
    inputs = open_inputs(spark, data_dir)
    result = forecast_revenue(inputs.clean_trips, inputs.weather_days)
    return result.reported("daily_revenue_forecast", output_dir)


def zone_hour_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on January to May, forecast June's hourly pickups per zone and report the test error."""
    inputs = open_inputs(spark, data_dir)
    result = forecast_zone_hours(inputs.clean_trips, inputs.zones, inputs.weather_days)
    return result.reported("zone_hour_demand_forecast", output_dir)
