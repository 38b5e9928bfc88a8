"""The dashboard's summary KPIs, drill-down rollup, cross-filter cube and trip sample.

Trips are pre-aggregated by borough, date and hour, so that grouping sets expand the aggregated
rows rather than individual trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_date, pickup_hour
from rainfare.functions.numbers import percent, total
from rainfare.functions.severity import HIGH, LOW
from rainfare.operators.aggregates import trip_total_rollup_exprs
from rainfare.operators.enrichment import with_pickup_borough, with_severity
from rainfare.operators.ranks import sample_bottom_k
from rainfare.schemas import PICKUP
from rainfare.sources.inputs import open_inputs

DRILL_PATH = ("pickup_borough", "pickup_date", "pickup_hour")
CUBE_DIMENSIONS = ("pickup_borough", "severity", "pickup_day_of_week", "pickup_hour")


def hourly_cells(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and fares by borough, date and hour."""
    return (
        with_pickup_borough(clean_trips, zones)
        .groupBy("pickup_borough", pickup_date(), pickup_hour())
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("total_amount").alias("revenue"),
            F.sum("fare_amount").alias("fares"),
        )
    )


def drill_down(hourly_totals: DataFrame) -> DataFrame:
    """Roll up totals to ``drill_level`` 0 (city), 1 (borough), 2 (day) and 3 (hour)."""
    level = len(DRILL_PATH) - F.bit_count(F.grouping_id())
    rollup = hourly_totals.rollup(*DRILL_PATH).agg(
        level.alias("drill_level"), *trip_total_rollup_exprs()
    )
    return rollup.select("drill_level", *DRILL_PATH, "trip_count", "revenue")


def cross_filter(hourly_totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Build a cube of totals and active days; ``unused_mask`` identifies each grouping set."""
    cube = (
        with_severity(hourly_totals, weather)
        .withColumn("pickup_day_of_week", F.dayofweek("pickup_date"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("unused_mask"),
            *trip_total_rollup_exprs(),
            F.count_distinct("pickup_date").alias("day_count"),
        )
    )
    return cube.select(
        "unused_mask", *CUBE_DIMENSIONS, "trip_count", "revenue", "day_count"
    )


def headline_figures(
    raw_trips: DataFrame, hourly_totals: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row of KPIs: volume, cleaning pass rate, revenue, HIGH-day loss and peaks."""
    subtotals = (
        with_severity(hourly_totals, weather)
        .groupingSets(
            [["pickup_date", "severity"], ["pickup_borough"], ["pickup_hour"]],
            *DRILL_PATH,
            "severity",
        )
        .agg(
            (F.grouping("pickup_hour") == 0).alias("is_hour"),
            *trip_total_rollup_exprs(),
            F.sum("fares").alias("fares"),
        )
    )

    def grand_total(col_name: str) -> Column:
        return total(col_name, F.col("is_hour"))

    def avg_daily_revenue(severity: str) -> Column:
        return F.avg(F.when(F.col("severity") == severity, F.col("revenue")))

    def top_by_trip_count(col_name: str) -> Column:
        return F.min(
            F.when(
                F.col(col_name).isNotNull(), F.struct(-F.col("trip_count"), col_name)
            )
        )[col_name]

    metrics = subtotals.agg(
        grand_total("trip_count").alias("trip_count"),
        grand_total("revenue").alias("revenue"),
        F.try_divide(grand_total("fares"), grand_total("trip_count")).alias("avg_fare"),
        F.count_if(F.col("severity") == HIGH).alias("high_days"),
        (100 - percent(avg_daily_revenue(HIGH), avg_daily_revenue(LOW))).alias(
            "high_loss_pct"
        ),
        top_by_trip_count("pickup_borough").alias("busiest_borough"),
        top_by_trip_count("pickup_hour").alias("busiest_hour"),
    )
    return metrics.withColumn("raw_rows", raw_trips.agg(F.count("*")).scalar()).select(
        "raw_rows",
        "trip_count",
        percent(F.col("trip_count"), F.col("raw_rows")).alias("kept_pct"),
        *metrics.drop("trip_count").columns,
    )


def sample_trips(
    clean_trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    downsample_factor: int = 100,
    min_samples: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic sample of trips, stratified by borough and severity.

    Each stratum is sampled uniformly at a rate of 1 / ``downsample_factor``, with a minimum of
    ``min_samples`` trips if it has that many. A stratum's weights sum to its original size.
    """
    strata_cols = ["pickup_borough", "severity"]
    output_cols = [*strata_cols, PICKUP, "pulocationid", "trip_distance", "fare_amount"]
    row_hash = F.xxhash64(F.lit(seed), *clean_trips.columns).alias("ticket")
    trips = with_severity(
        with_pickup_borough(clean_trips, zones).select("*", pickup_date()), weather
    )

    def sample_size(stratum_size: Column) -> Column:
        return F.greatest(F.ceil(stratum_size / downsample_factor), F.lit(min_samples))

    sampled = sample_bottom_k(
        trips.select(*output_cols, row_hash), strata_cols, sample_size
    )
    return sampled.select(
        *output_cols, (F.col("group_size") / F.col("quota")).alias("weight")
    )


def drilldown_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue at each drill-down level: city, borough, day and hour."""
    inputs = open_inputs(spark, data_dir)
    return drill_down(hourly_cells(inputs.clean_trips, inputs.zones))


def cross_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and active days for every combination of dashboard cross-filters."""
    inputs = open_inputs(spark, data_dir)
    return cross_filter(
        hourly_cells(inputs.clean_trips, inputs.zones), inputs.weather_days
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary KPIs as a single row."""
    inputs = open_inputs(spark, data_dir)
    hourly_totals = hourly_cells(inputs.clean_trips, inputs.zones)
    return headline_figures(inputs.trips, hourly_totals, inputs.weather_days)


def dashboard_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% trip sample that oversamples rare boroughs and weather severities."""
    inputs = open_inputs(spark, data_dir)
    return sample_trips(inputs.clean_trips, inputs.zones, inputs.weather_days)
