"""Validation of the severity bands: threshold selection and temperature as a confounder.

Both analyses start from ``city_days``, so their windows process at most one row per date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.numbers import exceeds_with_tolerance, percent
from rainfare.insights.weather_impact import compare_severities
from rainfare.sources.inputs import open_inputs


def sweep_thresholds(city_days: DataFrame) -> DataFrame:
    """Compute wet-day revenue loss using each observed precipitation as the dry/wet threshold.

    Days above the threshold are wet. ``variance_explained`` is the between-group share of the
    variance in daily revenue; the threshold with the highest share best separates the two groups.
    """
    cumulative_window = Window.orderBy("precip")
    global_window = Window.partitionBy()
    revenue = F.col("revenue")
    revenue_varies = exceeds_with_tolerance(
        F.max(revenue).over(global_window), F.min(revenue).over(global_window)
    )
    splits = city_days.dropna(subset="precip").select(
        F.col("precip").alias("threshold"),
        F.count("*").over(cumulative_window).alias("dry_days"),
        F.avg(revenue).over(cumulative_window).alias("dry_revenue"),
        F.count("*").over(global_window).alias("all_days"),
        F.avg(revenue).over(global_window).alias("mean"),
        F.when(revenue_varies, F.var_pop(revenue).over(global_window)).alias(
            "variance"
        ),
    )
    dry_days = F.col("dry_days")
    wet_days = F.col("all_days") - F.col("dry_days")
    dry_deviation = F.col("dry_revenue") - F.col("mean")
    wet_revenue = F.col("mean") - dry_deviation * dry_days / wet_days
    return (
        splits.filter(wet_days > 0)
        .distinct()
        .select(
            "threshold",
            "dry_days",
            wet_days.alias("wet_days"),
            "dry_revenue",
            wet_revenue.alias("wet_revenue"),
            (100 - percent(wet_revenue, F.col("dry_revenue"))).alias("loss_pct"),
            (dry_deviation**2 * dry_days / wet_days / F.col("variance")).alias(
                "variance_explained"
            ),
        )
    )


def compare_within_temperatures(city_days: DataFrame, band_width: int = 5) -> DataFrame:
    """Compare revenue across severities within each band of daily maximum temperature."""
    band_start = F.floor(F.col("temp_max") / band_width) * band_width
    banded = city_days.dropna(subset="temp_max").withColumn("temp_from", band_start)
    return compare_severities(banded, within=["temp_from"])


def severity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue loss at each candidate precipitation threshold, for tuning the bands."""
    return sweep_thresholds(open_inputs(spark, data_dir).city_days)


def temperature_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue lost to precipitation, controlling for temperature."""
    return compare_within_temperatures(open_inputs(spark, data_dir).city_days)
