"""Declarative data quality tests and the test suite for the weather mart.

Each test is a function that takes a DataFrame and returns its failing rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.severity import SEVERITIES
from rainfare.operators.aggregates import DAILY_KEY
from rainfare.operators.cleaning import fill_missing, is_valid_trip
from rainfare.operators.frames import null_safe_join, unpivot_by_label, union_all
from rainfare.plans.marts import daily_weather_impact
from rainfare.sources.inputs import open_inputs

DataTest = Callable[[DataFrame], DataFrame]


def expression_is_true(condition: Column) -> DataTest:
    """Test that every row satisfies the condition; a null result counts as a failure."""
    return lambda df: df.filter(~F.coalesce(condition, F.lit(False)))


def not_null(column: str) -> DataTest:
    """Test that the column contains no nulls."""
    return expression_is_true(F.col(column).isNotNull())


def accepted_values(column: str, values: Sequence) -> DataTest:
    """Test that the column contains only the given values."""
    return expression_is_true(F.col(column).isin(*values))


def relationship(
    foreign_key: Column, parent_df: DataFrame, parent_key: Column
) -> DataTest:
    """Test referential integrity: every non-null ``foreign_key`` must exist in ``parent_df``."""
    parent_keys_df = parent_df.select(parent_key.alias("_known")).distinct()
    return lambda df: df.filter(foreign_key.isNotNull()).join(
        parent_keys_df, foreign_key == F.col("_known"), "left_anti"
    )


def unique(*key_columns: str) -> DataTest:
    """Test that the key is unique, treating nulls as equal."""

    def find_duplicate_rows(df: DataFrame) -> DataFrame:
        duplicate_keys_df = df.groupBy(*key_columns).count().filter(F.col("count") > 1)
        return null_safe_join(df, duplicate_keys_df, key_columns, "left_semi")

    return find_duplicate_rows


def run_tests(df: DataFrame, tests: Mapping[str, DataTest]) -> DataFrame:
    """Return one result row per test. All tests run in a single job, even if some fail."""
    failure_dfs = [
        test(df).select(F.lit(name).alias("failed")) for name, test in tests.items()
    ]
    labeled_df = union_all(
        [df.select(F.lit(None).cast("string").alias("failed")), *failure_dfs]
    )
    metrics = {
        name: {
            "checked_rows": F.count_if(F.col("failed").isNull()),
            "failing_rows": F.count_if(F.col("failed") == name),
        }
        for name in tests
    }
    results_df = labeled_df.agg(unpivot_by_label("test_name", metrics))
    return results_df.withColumn("passed", F.col("failing_rows") == 0)


def build_weather_mart_tests(
    trips_df: DataFrame, weather_df: DataFrame
) -> dict[str, DataTest]:
    """Build the weather mart's tests from its raw trip and weather inputs."""
    # Duplicates do not affect whether an amount exists, so full trip cleaning is unnecessary.
    amounts_df = (
        fill_missing(trips_df.filter(is_valid_trip())).select("total_amount").distinct()
    )
    return {
        "revenue_not_null": not_null("total_revenue"),
        "revenue_positive": expression_is_true(F.col("total_revenue") > 0),
        "revenue_in_trips": relationship(
            F.round("total_revenue", 2), amounts_df, F.round("total_amount", 2)
        ),
        "severity_accepted": accepted_values("precipitation_severity", SEVERITIES),
        "date_not_null": not_null("pickup_date"),
        "borough_not_null": not_null("pickup_borough"),
        "date_in_weather": relationship(
            F.to_date("pickup_date"), weather_df, F.col("weather_date")
        ),
        "grain_unique": unique(*DAILY_KEY),
    }


def mart_quality_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the weather mart and run its data tests against the stored table."""
    inputs = open_inputs(spark, data_dir)
    mart_df = daily_weather_impact(spark, data_dir, output_dir)
    return run_tests(
        mart_df, build_weather_mart_tests(inputs.trips, inputs.weather_days)
    )
