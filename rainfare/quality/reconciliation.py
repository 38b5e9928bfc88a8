"""Reconciliation of trip counts and revenue across stages, from raw rows to aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.numbers import total, zero_if_missing
from rainfare.operators.aggregates import (
    aggregate_by_day_and_borough,
    aggregate_by_vendor,
)
from rainfare.operators.cleaning import fill_missing, is_valid_trip
from rainfare.operators.enrichment import enrich_trips
from rainfare.operators.frames import union_all
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import REQUIRED_COLUMNS
from rainfare.storage.scratch import checkpoint, materialize

_LOSSLESS_STAGES = ("integrated", "daily", "vendor")


class ReconciliationError(RuntimeError):
    """Raised when a join or aggregation changes the trip count."""


def reconcile_stages(
    trips_df: DataFrame, zones_df: DataFrame, weather_df: DataFrame
) -> DataFrame:
    """Compute the row count, trip count and revenue from each stage's own output.

    Raises ``ReconciliationError`` if a stage after cleaning changes the trip count.
    """
    deduplicated_df = materialize(trips_df.distinct().select(*REQUIRED_COLUMNS))
    clean_df = fill_missing(deduplicated_df.filter(is_valid_trip()))
    enriched_df = enrich_trips(clean_df, zones_df, weather_df)
    one_per_row = F.lit(1)
    stages = [
        ("raw", trips_df, one_per_row, "total_amount"),
        ("deduplicated", deduplicated_df, one_per_row, "total_amount"),
        ("cleaned", clean_df, one_per_row, "total_amount"),
        ("integrated", enriched_df, one_per_row, "total_amount"),
        (
            "daily",
            aggregate_by_day_and_borough(enriched_df),
            "trip_count",
            "daily_revenue",
        ),
        ("vendor", aggregate_by_vendor(enriched_df), "total_trips", "total_revenue"),
    ]
    metrics_df = union_all(
        stage_df.agg(
            F.lit(name).alias("stage_name"),
            F.lit(stage_no).alias("stage_no"),
            F.count("*").alias("row_count"),
            total(trips_per_row).alias("trip_count"),
            total(zero_if_missing(revenue_col)).alias("revenue"),
        )
        for stage_no, (name, stage_df, trips_per_row, revenue_col) in enumerate(
            stages, start=1
        )
    )
    trips_lost = F.lag("trip_count").over(Window.orderBy("stage_no")) - F.col(
        "trip_count"
    )
    report_df = checkpoint(
        metrics_df.withColumn("trips_lost", F.coalesce(trips_lost, F.lit(0)))
    )
    for stage in report_df.collect():
        if stage.stage_name in _LOSSLESS_STAGES and stage.trips_lost:
            raise ReconciliationError(
                f"stage {stage.stage_name} changed the number of trips by {-stage.trips_lost:+d}"
            )
    return report_df


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue per stage; fail if a join or aggregation changes the trip count."""
    inputs = open_inputs(spark, data_dir)
    return reconcile_stages(inputs.trips, inputs.zones, inputs.weather_days)
