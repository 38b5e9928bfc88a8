"""Data profiling for the raw sources. Each profile is a single scan with no row-level shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_seconds
from rainfare.functions.numbers import has_value, is_positive, percent
from rainfare.operators.cleaning import is_valid_trip
from rainfare.operators.frames import unpivot_by_label, union_all
from rainfare.sources.inputs import open_inputs

# Null rate at which a column or a day's uploads fail validation.
NULL_RATE_THRESHOLD = 0.01
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def measure_null_rates(
    tables: Mapping[str, DataFrame], threshold: float = NULL_RATE_THRESHOLD
) -> DataFrame:
    """Compute the null/NaN rate per table and column, and whether it is below ``threshold``."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        counts = {f.name: {"null_count": F.count_if(~has_value(f))} for f in df.schema}
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            unpivot_by_label("column_name", counts),
        )

    null_rate = F.coalesce(F.try_divide("null_count", "row_count"), F.lit(0.0))
    return union_all(count_nulls(name, df) for name, df in tables.items()).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        null_rate.alias("null_rate"),
        (null_rate < threshold).alias("passed"),
    )


def measure_rule_compliance(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute each rule's failure count and pass percentage; a null result counts as a failure."""

    def build_metrics(rule: Column) -> dict[str, Column]:
        return {
            "checked_rows": F.count("*"),
            "failing_rows": F.count("*") - F.count_if(rule),
            "valid_pct": percent(F.count_if(rule), F.count("*")),
        }

    return df.agg(
        unpivot_by_label(
            "rule_name", {name: build_metrics(rule) for name, rule in rules.items()}
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count."""
    hashes = [F.when(has_value(f), F.xxhash64(f.name)).alias(f.name) for f in df.schema]

    def build_metrics(name: str) -> dict[str, Column]:
        non_null_count = F.count(name)
        distinct_estimate = F.hll_sketch_estimate(F.hll_sketch_agg(name, SKETCH_BITS))
        return {
            "filled_count": non_null_count,
            "distinct_estimate": F.least(distinct_estimate, non_null_count),
        }

    metrics_by_column = {name: build_metrics(name) for name in df.columns}
    return df.select(*hashes).agg(unpivot_by_label("column_name", metrics_by_column))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every trip, zone and weather column against the 1% null rate threshold."""
    inputs = open_inputs(spark, data_dir)
    return measure_null_rates(
        {
            "trips": inputs.trips,
            "zones": inputs.zones,
            "weather_days": inputs.weather_days,
        }
    )


def valid_record_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count and percentage of valid raw trips for each business rule."""
    trips_df = open_inputs(spark, data_dir).trips.withColumn(
        "took_time", duration_seconds() > 0
    )
    rules = {
        "distance_positive": is_positive("trip_distance"),
        "fare_positive": is_positive("fare_amount"),
        "duration_positive": F.col("took_time"),
        "cleaning_rules": is_valid_trip(),
        "all_rules": is_valid_trip() & F.col("took_time"),
    }
    return measure_rule_compliance(trips_df, rules)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-missing and approximate distinct counts for every raw trip column."""
    return profile_columns(open_inputs(spark, data_dir).trips)
