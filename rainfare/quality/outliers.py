"""Citywide and per-route outlier detection for trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import duration_minutes
from rainfare.operators.frames import unpivot_by_label
from rainfare.operators.ranks import compute_medians, materialize_value_counts
from rainfare.schemas import PICKUP, ROUTE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.reports import store_report
from rainfare.storage.scratch import materialize, resolve_output_folder

SIGMAS = 3.0
# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_TRIP_MEASURES = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_duration_minutes",
)
_TRIP_ID_COLUMNS = ("vendorid", PICKUP, "pulocationid")


def flag_outliers(clean_df: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return one row per trip and measure whose absolute z-score exceeds ``sigmas``."""
    with_duration_df = clean_df.withColumn("trip_duration_minutes", duration_minutes())
    trips_df = materialize(with_duration_df.select(*_TRIP_ID_COLUMNS, *_TRIP_MEASURES))

    def build_stats_column(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_samp(name))
        return F.struct(F.avg(name), stddev).alias(name)

    stats_by_measure = (
        trips_df.agg(*map(build_stats_column, _TRIP_MEASURES)).first().asDict()
    )
    z_scores = {
        name: F.try_divide(F.col(name) - mean, F.lit(stddev).cast("double"))
        for name, (mean, stddev) in stats_by_measure.items()
    }
    metrics = {
        name: {"measure_value": F.col(name), "z_score": z}
        for name, z in z_scores.items()
    }
    return (
        trips_df.filter(F.greatest(*map(F.abs, z_scores.values())) > sigmas)
        .select(*_TRIP_ID_COLUMNS, unpivot_by_label("measure_name", metrics))
        .filter(F.abs("z_score") > sigmas)
        .select("measure_name", *_TRIP_ID_COLUMNS, "measure_value", "z_score")
    )


def count_flags(outliers_df: DataFrame) -> dict[str, int]:
    """Count the flagged trips per measure."""
    counts = [
        F.count_if(F.col("measure_name") == name).alias(name) for name in _TRIP_MEASURES
    ]
    return outliers_df.agg(*counts).first().asDict()


def flag_route_fares(
    clean_df: DataFrame,
    sigmas: float = SIGMAS,
    min_trips: int = 10,
    min_stddev: float = 1.0,
) -> DataFrame:
    """Return trips whose fare is an outlier for their route, using a MAD-based robust z-score."""
    route_keys = list(ROUTE)
    trips_df = materialize(
        clean_df.dropna(subset=route_keys).select(*route_keys, PICKUP, "fare_amount")
    )
    fare_counts_df = materialize_value_counts(
        trips_df, route_keys, F.col("fare_amount")
    )
    eligible_routes_df = compute_medians(fare_counts_df, route_keys).filter(
        F.col("value_count") >= min_trips
    )
    medians_df = materialize(
        eligible_routes_df.select(*route_keys, F.col("median").alias("median_fare"))
    )
    deviations_df = fare_counts_df.join(medians_df, route_keys).select(
        *route_keys,
        F.col("value").alias("fare_amount"),
        "median_fare",
        F.abs(F.col("value") - F.col("median_fare")).alias("value"),
        "copies",
    )
    robust_stddev = F.greatest(F.col("median") * MAD_TO_SIGMA, F.lit(min_stddev))
    score = (F.col("fare_amount") - F.col("median_fare")) / robust_stddev
    outlier_fares_df = (
        deviations_df.join(compute_medians(deviations_df, route_keys), route_keys)
        .filter(F.round("value", 6) > F.round(robust_stddev * sigmas, 6))
        .select(*route_keys, "fare_amount", "median_fare", score.alias("robust_score"))
    )
    outliers_df = trips_df.join(
        materialize(outlier_fares_df), [*route_keys, "fare_amount"]
    )
    return outliers_df.select(*trips_df.columns, "median_fare", "robust_score")


def outliers_3sigma(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return three-sigma outliers in distance, fare, total or duration, and store their counts."""
    outliers_df = materialize(flag_outliers(open_inputs(spark, data_dir).clean_trips))
    store_report(
        spark,
        resolve_output_folder(spark, output_dir),
        "outliers_3sigma",
        count_flags(outliers_df),
    )
    return outliers_df


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-route fare outliers, which a citywide threshold can miss."""
    return flag_route_fares(open_inputs(spark, data_dir).clean_trips)
