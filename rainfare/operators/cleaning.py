"""Raw trip cleaning: filter invalid records, deduplicate and fill missing values with 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.numbers import is_positive

# Columns whose missing values (null or NaN) are filled with 0.
ZERO_FILL_COLUMNS = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
)


def is_valid_trip() -> Column:
    """Return whether a record has a positive distance and fare."""
    return is_positive("trip_distance") & is_positive("fare_amount")


def fill_missing(trips: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in any ``ZERO_FILL_COLUMNS`` that are present."""
    return trips.fillna(
        0, [name for name in trips.columns if name.lower() in ZERO_FILL_COLUMNS]
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def clean_trips(trips: DataFrame, dedup_keys: Sequence[str] | None = None) -> DataFrame:
    """Return valid, deduplicated trips with missing values filled with 0.

    Deduplicates on ``dedup_keys`` if the feed has a key, otherwise on all columns. The validity
    filter runs first so it is pushed down to the scan and invalid rows are never shuffled; each
    task also deduplicates locally before the shuffle. Filling runs last because records that
    differ only by null versus 0 are distinct trips.
    """
    valid_trips = trips.filter(is_valid_trip())
    return fill_missing(
        valid_trips.dropDuplicates(list(dedup_keys))
        if dedup_keys
        else valid_trips.distinct()
    )
