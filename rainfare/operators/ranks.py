"""Exact order statistics that never sort a large group in a single task.

``percentile`` and ``row_number`` both shuffle a whole group to one partition. Here, an oversized
group is first counted in ordered buckets, and every bucket without a target rank is collapsed to a
single weighted row. This preserves the values at the target ranks, and is repeated with finer
buckets until the group is small enough to sort.

The functions operate on materialized rows of keys, a non-null ``value`` and its count, ``copies``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.frames import null_safe_join
from rainfare.storage.scratch import materialize

# Maximum number of rows per group to sort in a single task.
SORT_LIMIT = 250_000


def materialize_value_counts(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Materialize each group's distinct values and their counts. Suits low-cardinality values."""
    return materialize(
        _sum_value_counts(_select_non_null_values(df, keys, value), keys)
    )


def materialize_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Materialize values with a count of 1, without a shuffle. Suits high-cardinality values."""
    return materialize(_select_non_null_values(df, keys, value))


def compute_medians(
    values: DataFrame, keys: Sequence[str], sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Compute ``value_count``, the ``lower_middle`` value and the exact ``median`` per group.

    For an even count, the median is the mean of the two middle values.
    """
    log_scale = F.signum("value") * F.log1p(F.abs("value"))
    bucket_exprs = [F.floor(log_scale * 2.0**bits) for bits in (7, 22, 37, 52)]
    covers_median = _overlaps_rank_range(
        F.expr("(group_size + 1) DIV 2"), F.expr("group_size DIV 2 + 1")
    )
    return (
        _select_rows_by_rank(values, keys, covers_median, bucket_exprs, sort_limit)
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("value_count"),
            F.min("value").alias("lower_middle"),
            (F.min("value") / 2 + F.max("value") / 2).alias("median"),
        )
    )


def sample_bottom_k(
    df: DataFrame,
    keys: Sequence[str],
    quota: Callable[[Column], Column],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Sample the ``quota(group_size)`` rows with the lowest ``ticket`` from each group.

    ``ticket`` is a uniformly distributed 64-bit sampling key, such as a hash. Adds the
    ``group_size`` and ``quota`` columns.
    """
    materialized_df = materialize(df)
    bucket_exprs = [F.shiftright("value", 64 - bits) for bits in (10, 26, 42, 58)]
    sample_size = F.least(quota(F.col("group_size")), F.col("group_size"))
    sampling_keys = _select_non_null_values(materialized_df, keys, F.col("ticket"))
    cutoffs = _select_rows_by_rank(
        sampling_keys,
        keys,
        _overlaps_rank_range(sample_size, sample_size),
        bucket_exprs,
        sort_limit,
    )
    tiebreak_window = Window.partitionBy(*keys, "ticket").orderBy(*df.columns)
    is_within_quota = (
        F.col("before") + F.row_number().over(tiebreak_window) <= sample_size
    )
    return (
        null_safe_join(materialized_df, materialize(cutoffs), keys)
        .filter(F.col("ticket") <= F.col("value"))
        .withColumn("drawn", (F.col("ticket") < F.col("value")) | is_within_quota)
        .filter("drawn")
        .select(*df.columns, "group_size", sample_size.alias("quota"))
    )


def _select_non_null_values(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    values = df.select(
        *keys, value.alias("value"), F.lit(1).cast("long").alias("copies")
    )
    return values.filter(F.col("value").isNotNull())


def _sum_value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "value").agg(F.sum("copies").alias("copies"))


def _with_cumulative_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``group_size`` and ``before`` (count of smaller values) to a group's distinct values."""
    value_window = Window.partitionBy(*keys).orderBy("value")
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values.withColumns(
        {
            "before": F.sum("copies").over(value_window) - F.col("copies"),
            "group_size": F.sum("copies").over(group_window),
        }
    )


def _overlaps_rank_range(min_rank: Column, max_rank: Column) -> Column:
    """Check whether a ``_with_cumulative_counts`` row covers any rank in the inclusive range."""
    return (F.col("before") + F.col("copies") >= min_rank) & (
        F.col("before") < max_rank
    )


def _select_rows_by_rank(
    values: DataFrame,
    keys: Sequence[str],
    rank_filter: Column,
    bucket_exprs: Sequence[Column],
    sort_limit: int,
) -> DataFrame:
    """Return the ``_with_cumulative_counts`` rows that match ``rank_filter``.

    Each bucket expression must preserve order and be finer than the previous one.
    """
    for bucket in bucket_exprs:
        if values.groupBy(*keys).count().filter(F.col("count") > sort_limit).isEmpty():
            break
        values = materialize(
            _collapse_unselected_buckets(
                values.withColumn("bucket", bucket), keys, rank_filter
            )
        )
    return _with_cumulative_counts(
        _sum_value_counts(values.repartition(*keys), keys), keys
    ).filter(rank_filter)


def _collapse_unselected_buckets(
    bucketed_df: DataFrame, keys: Sequence[str], rank_filter: Column
) -> DataFrame:
    """Keep the distinct values of matching buckets and collapse each other bucket to one row."""
    bucket_totals = bucketed_df.groupBy(*keys, "bucket").agg(
        F.min("value").alias("value"), F.sum("copies").alias("copies")
    )
    buckets = materialize(_with_cumulative_counts(bucket_totals, keys))
    selected_df = null_safe_join(
        bucketed_df, buckets.filter(rank_filter), [*keys, "bucket"], "left_semi"
    )
    collapsed_df = buckets.filter(~rank_filter).select(*keys, "value", "copies")
    return _sum_value_counts(selected_df, keys).unionByName(collapsed_df)
