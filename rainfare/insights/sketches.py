"""Estimates from mergeable sketches, whose size does not grow with the number of trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_minutes, month_start, pickup_date
from rainfare.operators.enrichment import with_pickup_borough
from rainfare.operators.frames import unpivot_by_label
from rainfare.quality.profiles import SKETCH_BITS
from rainfare.schemas import PICKUP, ROUTE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.files import overwrite_parquet
from rainfare.storage.layout import OutputLayout
from rainfare.storage.scratch import resolve_output_folder

_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")


def estimate_percentiles(
    clean_trips: DataFrame,
    zones: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate fare, distance and duration percentiles per borough, with rank error 1/accuracy."""
    probabilities = [pct / 100 for pct in percentiles]
    agg_exprs = {
        col_name: {
            "value_count": F.count(col_name),
            "estimates": F.percentile_approx(col_name, probabilities, accuracy),
        }
        for col_name in _MEASURES
    }
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        with_pickup_borough(clean_trips, zones)
        .withColumn("trip_duration_minutes", duration_minutes())
        .groupBy("pickup_borough")
        .agg(unpivot_by_label("measure_name", agg_exprs))
        .select("*", F.explode(percentile_map).alias("pct", "estimate"))
        .select("pickup_borough", "measure_name", "pct", "value_count", "estimate")
    )


def sketch_daily_routes(clean_trips: DataFrame) -> DataFrame:
    """Compute the trip count and a HyperLogLog sketch of routes (about 8 kB) per pickup date."""
    return (
        clean_trips.dropna(subset=[PICKUP, *ROUTE])
        .groupBy(pickup_date())
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE), SKETCH_BITS).alias("routes"),
        )
    )


def estimate_routes(sketches: DataFrame) -> DataFrame:
    """Sum trips and estimate distinct routes per day, per month and overall from daily sketches."""
    periods = {
        "day": {"period_start": F.col("pickup_date")},
        "month": {"period_start": month_start("pickup_date")},
        "all": {"period_start": F.lit(None).cast("date")},
    }
    return (
        sketches.select(
            unpivot_by_label("period_kind", periods), "trip_count", "routes"
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_estimate"),
        )
    )


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 of fare, distance and duration per borough."""
    inputs = open_inputs(spark, data_dir)
    return estimate_percentiles(inputs.clean_trips, inputs.zones)


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily route sketches and merge them to estimate distinct routes per period."""
    sketch_dir = OutputLayout(resolve_output_folder(spark, output_dir)).processed(
        "daily_route_sketches"
    )
    sketches = sketch_daily_routes(open_inputs(spark, data_dir).clean_trips)
    return estimate_routes(overwrite_parquet(sketches, sketch_dir))
