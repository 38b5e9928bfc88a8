"""Revenue sensitivity to precipitation by borough, hour and zone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_date, pickup_hour
from rainfare.functions.numbers import percent, total, zero_if_missing
from rainfare.functions.severity import HIGH, LOW, SEVERITIES
from rainfare.operators.enrichment import (
    filter_days_with_severity,
    with_pickup_borough,
    with_severity,
)
from rainfare.plans.marts import PRICING_RATE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import checkpoint


def _sum_by_day(trips: DataFrame, amount_col: str, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys, pickup_date()).agg(F.sum(amount_col).alias("amount"))


def _pivot_by_severity(
    daily: DataFrame, weather: DataFrame, key: str, measure: str
) -> DataFrame:
    """Pivot each key's mean daily amount by severity and add the LOW-to-HIGH percentage drop."""
    means = {
        s: F.avg(F.when(F.col("severity") == s, F.col("amount"))) for s in SEVERITIES
    }
    return (
        filter_days_with_severity(daily, weather)
        .groupBy(key)
        .agg(
            *[
                mean.alias(f"{severity.lower()}_{measure}")
                for severity, mean in means.items()
            ],
            percent(means[LOW] - means[HIGH], means[LOW]).alias("drop_pct"),
        )
    )


def revenue_by_borough_and_severity(
    clean_trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute each borough's mean daily revenue by severity, over the days it has trips."""
    daily = _sum_by_day(
        with_pickup_borough(clean_trips, zones), "total_amount", "pickup_borough"
    )
    return _pivot_by_severity(daily, weather, "pickup_borough", "revenue")


def fares_by_hour_and_severity(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each hour's mean fare revenue by severity, over the days it has trips."""
    daily = _sum_by_day(clean_trips, "fare_amount", pickup_hour())
    return _pivot_by_severity(daily, weather, "pickup_hour", "fares")


def split_revenue_change(
    clean_trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Decompose the daily revenue change from the LOW baseline, per borough and wet severity.

    ``from_trips`` is the volume effect: the change in trip count times baseline revenue per trip.
    The other three effects are the per-trip changes in fare, tip and other charges, times the
    wet-day trip count. The four sum to ``revenue_change``.
    """
    fare = F.col("fare_amount")
    tip = zero_if_missing("tip_amount")
    components = {
        "fares": fare,
        "tips": tip,
        "other_charges": F.col("total_amount") - fare - tip,
    }
    daily = (
        with_pickup_borough(clean_trips, zones)
        .groupBy("pickup_borough", pickup_date())
        .agg(
            F.count("*").alias("trips"),
            *[F.sum(v).alias(name) for name, v in components.items()],
        )
    )
    per_trip_exprs = [(F.sum(name) / F.sum("trips")).alias(name) for name in components]
    severity_stats = (
        filter_days_with_severity(daily, weather)
        .groupBy("pickup_borough", "severity")
        .agg(F.struct(F.avg("trips").alias("trips"), *per_trip_exprs).alias("own"))
    )
    actual = F.col("own")
    baseline = F.col("low")
    is_low = F.col("severity") == LOW
    baseline_expr = F.max(F.when(is_low, actual)).over(
        Window.partitionBy("pickup_borough")
    )
    effects = {
        "from_trips": (actual.trips - baseline.trips)
        * sum(baseline[name] for name in components),
        **{
            f"from_{name}": actual.trips * (actual[name] - baseline[name])
            for name in components
        },
    }
    return (
        severity_stats.withColumn("low", baseline_expr)
        .filter(~is_low & baseline.isNotNull())
        .withColumns({"revenue_change": sum(effects.values()), **effects})
        .drop("own", "low")
    )


def zone_revenue_kept(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each zone's HIGH-day revenue with a weekday-matched LOW-day baseline.

    Each LOW day's revenue is weighted by the ratio of HIGH days to LOW days for its weekday.
    Days on which a zone has no trips therefore count as 0 without needing a row.
    """
    daily = checkpoint(
        with_severity(
            _sum_by_day(clean_trips, "total_amount", "pulocationid"), weather
        ).select("pulocationid", "pickup_date", "severity", "amount")
    ).withColumn("weekday", F.dayofweek("pickup_date"))
    is_low = F.col("severity") == LOW
    is_high = F.col("severity") == HIGH
    weekday_weights = (
        daily.select("weekday", "pickup_date", "severity")
        .distinct()
        .groupBy("weekday")
        .agg(
            F.try_divide(F.count_if(is_high), F.count_if(is_low)).alias("highs_per_low")
        )
    )
    expected = total(F.col("amount") * F.col("highs_per_low"), is_low)
    actual = total("amount", is_high & F.col("highs_per_low").isNotNull())
    return (
        daily.dropna(subset="pulocationid")
        .join(weekday_weights, "weekday", "left")
        .groupBy("pulocationid")
        .agg(
            expected.alias("expected_revenue"),
            actual.alias("actual_revenue"),
            F.try_divide(actual, expected).alias("kept_ratio"),
        )
    )


def restoring_multipliers(
    clean_trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    max_increase: float = PRICING_RATE,
) -> DataFrame:
    """Compute capped multipliers to restore dry-day fares, per borough, hour and wet severity."""
    group_cols = ["pickup_borough", "pickup_hour"]
    trips_with_borough = with_pickup_borough(clean_trips, zones)
    fares = _sum_by_day(
        trips_with_borough, "fare_amount", "pickup_borough", pickup_hour()
    )
    daily = checkpoint(
        filter_days_with_severity(fares, weather).select(*fares.columns, "severity")
    )
    day_counts = daily.groupBy("severity").agg(
        F.count_distinct("pickup_date").alias("days")
    )
    wet_fares = F.col("wet_fares")
    dry_fares = F.col("dry_fares")
    baseline_expr = F.max(F.when(F.col("severity") == LOW, wet_fares)).over(
        Window.partitionBy(*group_cols)
    )
    multiplier = F.least(
        F.greatest(dry_fares / wet_fares, F.lit(1.0)), F.lit(1 + max_increase)
    )
    return (
        daily.groupBy(*group_cols, "severity")
        .agg(F.sum("amount").alias("amount"))
        .join(day_counts, "severity")
        .select(
            *group_cols,
            "severity",
            (F.col("amount") / F.col("days")).alias("wet_fares"),
        )
        .withColumn("dry_fares", F.coalesce(baseline_expr, F.lit(0.0)))
        .filter(F.col("severity") != LOW)
        .withColumns({"multiplier": multiplier, "priced_fares": wet_fares * multiplier})
    )


def borough_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's mean daily revenue, pivoted by precipitation severity."""
    inputs = open_inputs(spark, data_dir)
    return revenue_by_borough_and_severity(
        inputs.clean_trips, inputs.zones, inputs.weather_days
    )


def weather_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each borough's wet-day loss to trip volume, fares, tips and other charges."""
    inputs = open_inputs(spark, data_dir)
    return split_revenue_change(inputs.clean_trips, inputs.zones, inputs.weather_days)


def hourly_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in fare revenue under heavy precipitation for each hour of the day."""
    inputs = open_inputs(spark, data_dir)
    return fares_by_hour_and_severity(inputs.clean_trips, inputs.weather_days)


def zone_weather_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of revenue each pickup zone retains in heavy precipitation."""
    inputs = open_inputs(spark, data_dir)
    return zone_revenue_kept(inputs.clean_trips, inputs.weather_days)


def weather_price_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wet-weather multipliers (max 1.15) to restore dry-day fares at constant demand."""
    inputs = open_inputs(spark, data_dir)
    return restoring_multipliers(inputs.clean_trips, inputs.zones, inputs.weather_days)
