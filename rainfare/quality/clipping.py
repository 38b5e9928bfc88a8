"""Iterative sigma clipping: repeat the three-sigma rule so extreme values cannot mask outliers."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.frames import unpivot_by_label
from rainfare.operators.ranks import materialize_value_counts
from rainfare.quality.outliers import SIGMAS
from rainfare.sources.inputs import open_inputs

# The sum of squares loses precision if the pivot is this many standard deviations from the mean.
_MAX_PIVOT_OFFSET = 100


@dataclass
class _ClipBounds:
    """Current clipping bounds and iteration state for one measure."""

    low: float = -math.inf
    high: float = math.inf
    pivot: float = 0.0
    pivot_is_mean: bool = False
    cuts: int = 0

    def advance(self, stats: Row, sigmas: float, max_rounds: int) -> bool:
        """Tighten the bounds or recenter the pivot; return False once ``stats`` are final."""
        mean, stddev = stats.kept_mean, stats.kept_stddev
        if stats.kept_min == stats.kept_max:
            return False
        if (
            not self.pivot_is_mean
            and abs(mean - self.pivot) > _MAX_PIVOT_OFFSET * stddev
        ):
            self.pivot, self.pivot_is_mean = mean, True
            return True
        low = mean - sigmas * stddev
        high = mean + sigmas * stddev
        if self.cuts == max_rounds or (
            low <= stats.kept_min and stats.kept_max <= high
        ):
            return False
        self.low, self.high = max(self.low, low), min(self.high, high)
        self.pivot, self.pivot_is_mean = mean, False
        self.cuts += 1
        return True


def _compute_stats_within_bounds(
    counts_df: DataFrame, bounds_by_measure: Mapping[str, _ClipBounds]
) -> DataFrame:
    """Compute statistics for each measure over the values within its clipping bounds."""
    bounds_col = F.lit(None)
    for name, bounds in bounds_by_measure.items():
        bounds_array = F.lit(
            [bounds.low, bounds.high, bounds.pivot, float(bounds.cuts)]
        )
        bounds_col = F.when(F.col("measure_name") == name, bounds_array).otherwise(
            bounds_col
        )
    low, high, pivot, round_count = (F.col("bounds")[index] for index in range(4))
    value = F.when(F.col("value").between(low, high), F.col("value"))
    frequency = F.col("copies")
    kept_count = F.sum(F.when(value.isNotNull(), frequency))
    mean_offset = F.sum((value - pivot) * frequency) / kept_count
    sum_squares = (
        F.sum((value - pivot) * (value - pivot) * frequency)
        - mean_offset * mean_offset * kept_count
    )
    has_variance = F.min(value) < F.max(value)
    variance = F.try_divide(
        F.when(has_variance & (sum_squares > 0), sum_squares).otherwise(0.0),
        kept_count - 1,
    )
    return (
        counts_df.withColumn("bounds", bounds_col)
        .groupBy("measure_name")
        .agg(
            F.max(round_count).cast("int").alias("round_count"),
            kept_count.alias("kept_count"),
            (F.sum(frequency) - kept_count).alias("removed_count"),
            F.when(has_variance, F.max(pivot) + mean_offset)
            .otherwise(F.min(value))
            .alias("kept_mean"),
            F.sqrt(variance).alias("kept_stddev"),
            F.min(value).alias("kept_min"),
            F.max(value).alias("kept_max"),
        )
    )


def clip_measures(
    df: DataFrame,
    measures: Mapping[str, Column],
    sigmas: float = SIGMAS,
    max_rounds: int = 20,
) -> DataFrame:
    """Clip each measure until convergence or ``max_rounds`` and summarize the remaining values.

    The remaining values always form an interval, so the loop only tracks its bounds. Each
    iteration scans the distinct value counts instead of the input rows.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    columns_by_measure = {name: {"value": value} for name, value in measures.items()}
    values_df = df.select(unpivot_by_label("measure_name", columns_by_measure))
    counts_df = materialize_value_counts(values_df, ["measure_name"], F.col("value"))
    bounds_by_measure = {name: _ClipBounds() for name in measures}
    while True:
        stats_df = _compute_stats_within_bounds(counts_df, bounds_by_measure)
        updated = [
            bounds_by_measure[row.measure_name].advance(row, sigmas, max_rounds)
            for row in stats_df.collect()
        ]
        if not any(updated):
            return stats_df


def iterative_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance, fare and fare per mile after iterative three-sigma clipping."""
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    measures = {
        "trip_distance": distance,
        "fare_amount": fare,
        "fare_per_mile": fare / distance,
    }
    return clip_measures(open_inputs(spark, data_dir).clean_trips, measures)
