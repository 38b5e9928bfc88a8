"""Operations on time intervals."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.storage.scratch import materialize


def _aggregate_interval_events(events: DataFrame, *keys: str) -> DataFrame:
    """Count interval ``starts`` and the ``net`` change in active intervals per key."""
    return events.groupBy(*keys).agg(
        F.count_if(F.col("step") > 0).alias("starts"), F.sum("step").alias("net")
    )


def _find_peak_candidates(events: DataFrame) -> DataFrame:
    """Return the minutes that may contain each day's peak, keeping at least one minute per day.

    Each row has its day's totals and its ``opening`` concurrency, relative to the start of the
    day. In a minute with starts, peak concurrency is at least ``opening`` plus the net change and
    at most ``opening`` plus the starts.
    """
    day_window = Window.partitionBy("day")
    opening = F.col("opening")
    has_starts = F.col("starts") > 0
    minute_counts = (
        _aggregate_interval_events(events, "minute")
        .withColumn("day", F.to_date("minute"))
        .withColumn(
            "opening", F.sum("net").over(day_window.orderBy("minute")) - F.col("net")
        )
    )
    peak_lower_bound = F.max(F.when(has_starts, opening + F.col("net"))).over(
        day_window
    )
    is_candidate = has_starts & (opening + F.col("starts") >= peak_lower_bound)
    is_first_minute = F.col("minute") == F.min("minute").over(day_window)
    return minute_counts.select(
        "day",
        "minute",
        "opening",
        F.sum("starts").over(day_window).alias("day_starts"),
        F.sum("net").over(day_window).alias("day_net"),
        (is_candidate | is_first_minute).alias("kept"),
    ).filter("kept")


def daily_peak_overlap(df: DataFrame, start: str, end: str) -> DataFrame:
    """Compute ``peak`` concurrency and its time, ``peak_at``, for each ``day`` with ``starts``.

    Intervals are half-open, [start, end), and overlap is measured at the starts. A global running
    count would run in a single task. Instead, per-minute counts prune most of each day, and only
    the events in the remaining minutes are shuffled and scanned, partitioned by minute.
    """
    endpoints = F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)).alias("at", "step")
    events = (
        materialize(df.select(start, end))
        .select(endpoints)
        .select("at", "step", F.window("at", "1 minute").start.alias("minute"))
    )
    candidate_minutes = materialize(_find_peak_candidates(events))
    running_net = F.sum("net").over(Window.partitionBy("minute").orderBy("at"))
    peaks = (
        _aggregate_interval_events(
            events.join(candidate_minutes, "minute"), "day", "minute", "opening", "at"
        )
        .withColumn("depth", -(F.col("opening") + running_net))
        .filter(F.col("starts") > 0)
        .groupBy("day")
        .agg(F.min(F.struct("depth", "at")).alias("top"))
    )
    carried_over = F.sum("day_net").over(Window.orderBy("day")) - F.col("day_net")
    daily_totals = candidate_minutes.select("day", "day_starts", "day_net").distinct()
    return (
        daily_totals.withColumn("carried_over", carried_over)
        .join(peaks, "day")
        .select(
            "day",
            F.col("day_starts").alias("starts"),
            (F.col("carried_over") - F.col("top.depth")).alias("peak"),
            F.col("top.at").alias("peak_at"),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: dt.timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or lie within ``max_gap``, summing other columns."""
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_group = F.col(start) - previous_max_end > F.lit(max_gap)
    sums = [
        F.sum(name).alias(name) for name in intervals.drop(*keys, start, end).columns
    ]
    return (
        intervals.withColumn("_opens", starts_new_group)
        .withColumn("_run", F.count_if("_opens").over(key_window))
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *sums)
        .select(*intervals.columns)
    )
