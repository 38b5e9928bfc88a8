"""Demand and revenue over time, by borough and by vendor.

All window functions here run over pre-aggregated rows: hours per weekday, days per borough or
vendors per month.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import (
    duration_minutes,
    is_weekend,
    month_start,
    pickup_date,
)
from rainfare.functions.numbers import percent, total
from rainfare.operators.aggregates import (
    aggregate_by_hour_and_weekday,
    aggregate_trip_totals,
)
from rainfare.operators.enrichment import (
    with_pickup_borough,
    with_trip_metrics,
    with_weather,
)
from rainfare.schemas import PICKUP
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import checkpoint


def _filter_non_null_pickups(clean_trips: DataFrame) -> DataFrame:
    return clean_trips.filter(F.col(PICKUP).isNotNull())


def rank_hours(clean_trips: DataFrame) -> DataFrame:
    """The hours of each weekday ranked by trips; ties go to the earlier hour."""
    weekday = F.col("pickup_day_of_week")
    rank_window = Window.partitionBy(weekday).orderBy(
        F.desc("trip_count"), "pickup_hour"
    )
    return aggregate_by_hour_and_weekday(
        with_trip_metrics(_filter_non_null_pickups(clean_trips))
    ).select(
        weekday,
        "pickup_hour",
        "trip_count",
        "avg_fare",
        is_weekend(weekday).alias("is_weekend"),
        F.row_number().over(rank_window).alias("hour_rank"),
    )


def trace_borough_revenue(
    clean_trips: DataFrame, zones: DataFrame, window_size: int = 7
) -> DataFrame:
    """Compute daily revenue per borough with its moving average and day-over-day change.

    Both skip days without trips, so the average covers the last ``window_size`` active days.
    """
    daily = aggregate_trip_totals(
        with_pickup_borough(_filter_non_null_pickups(clean_trips), zones),
        "pickup_borough",
        pickup_date(),
    )
    borough_window = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    return daily.drop("trip_count").withColumns(
        {
            "moving_avg": F.avg("revenue").over(
                borough_window.rowsBetween(1 - window_size, 0)
            ),
            "revenue_change": F.round(
                F.col("revenue") - F.lag("revenue").over(borough_window), 2
            ),
        }
    )


def summarize_boroughs(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and mean fare, distance and duration by pickup borough."""
    return (
        with_pickup_borough(clean_trips, zones)
        .groupBy("pickup_borough")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("revenue"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg(duration_minutes()).alias("avg_duration"),
        )
    )


def compare_vendors(clean_trips: DataFrame) -> DataFrame:
    """Compute each vendor's monthly revenue share, trip rank and month-over-month trip growth."""
    monthly = aggregate_trip_totals(
        _filter_non_null_pickups(clean_trips),
        month_start(PICKUP).alias("month_start"),
        "vendorid",
    )
    month_window = Window.partitionBy("month_start")
    vendor_window = Window.partitionBy("vendorid").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(vendor_window) == F.add_months(
        "month_start", -1
    )
    prev_trip_count = F.when(is_consecutive, F.lag("trip_count").over(vendor_window))
    return monthly.withColumns(
        {
            "revenue_share": F.try_divide(
                "revenue", F.sum("revenue").over(month_window)
            ),
            "trip_rank": F.rank().over(month_window.orderBy(F.desc("trip_count"))),
            "trip_growth_pct": percent(
                F.col("trip_count") - prev_trip_count, prev_trip_count
            ),
        }
    )


def find_demand_anomalies(
    clean_trips: DataFrame,
    weather: DataFrame,
    history_days: int = 28,
    min_active_days: int = 14,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days when a zone's pickup count has an absolute z-score above ``z_threshold``.

    A zone is evaluated on every date with trips in any zone, provided it had trips on at least
    ``min_active_days`` of the preceding ``history_days``. Each daily count is exploded to the
    dates whose lookback window includes it, so days without trips need no rows. The threshold
    check uses integer arithmetic, so values on the boundary compare exactly.
    """
    daily = checkpoint(
        _filter_non_null_pickups(clean_trips)
        .groupBy("pulocationid", pickup_date())
        .count()
    )
    in_history = F.col("age") > 0
    count = F.col("count").cast("decimal(14,0)")
    rolling_stats = (
        daily.dropna(subset="pulocationid")
        .select("*", (count * count).alias("square"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(history_days))))
        .groupBy("pulocationid", F.date_add("pickup_date", "age").alias("pickup_date"))
        .agg(
            total("count", ~in_history).alias("trip_count"),
            total("count", in_history).cast("decimal(15,0)").alias("past"),
            total("square", in_history).alias("squares"),
            F.count_if(in_history).alias("active_days"),
        )
        .filter(F.col("active_days") >= min_active_days)
        .join(daily.select("pickup_date").distinct(), "pickup_date")
    )
    history_sum = F.col("past")
    scaled_variance = F.col("squares") * history_days - history_sum * history_sum
    scaled_deviation = (F.col("trip_count") * history_days - history_sum).cast(
        "decimal(16,0)"
    )
    is_anomaly = scaled_deviation * scaled_deviation * (
        history_days - 1
    ) > scaled_variance * (z_threshold**2 * history_days)
    variance = scaled_variance.cast("double") / (history_days * (history_days - 1))
    return with_weather(rolling_stats.filter(is_anomaly), weather).select(
        "pulocationid",
        "pickup_date",
        "trip_count",
        (history_sum.cast("double") / history_days).alias("history_mean"),
        F.sqrt(variance).alias("history_stddev"),
        "precip",
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours of each weekday ranked by demand, with fares and a weekend mark."""
    return rank_hours(open_inputs(spark, data_dir).clean_trips)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily borough revenue, its moving average and the change since the last active day."""
    inputs = open_inputs(spark, data_dir)
    return trace_borough_revenue(inputs.clean_trips, inputs.zones)


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, revenue, fare, distance and duration by pickup borough."""
    inputs = open_inputs(spark, data_dir)
    return summarize_boroughs(inputs.clean_trips, inputs.zones)


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's monthly revenue share, rank and growth."""
    return compare_vendors(open_inputs(spark, data_dir).clean_trips)


def zone_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a zone's demand is a three-sigma outlier against its last four weeks."""
    inputs = open_inputs(spark, data_dir)
    return find_demand_anomalies(inputs.clean_trips, inputs.weather_days)
