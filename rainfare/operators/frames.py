"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_by_label(
    label_column: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that unpivots a wide row into one row per label."""
    structs = [
        F.struct(
            F.lit(label).alias(label_column),
            *[value.alias(name) for name, value in columns.items()],
        )
        for label, columns in columns_by_label.items()
    ]
    return F.inline(F.array(*structs))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Uses an aggregate rather than a window: partial aggregation keeps one candidate per key in
    each task before the shuffle, so heavily skewed keys stay cheap.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_columns)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def keep_latest(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` with ``stored``, keeping the latest row for each key."""
    return get_latest_rows(
        stored.unionByName(changes, allowMissingColumns=True), keys, order
    )


def add_up(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two tables of partial aggregates by summing every non-key column."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(changes).groupBy(*keys).agg(*sums)


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing rows with matching keys and adding the rest."""
    return null_safe_join(stored, changes.select(*keys), keys, "left_anti").unionByName(
        changes
    )
