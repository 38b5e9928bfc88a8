"""Upsert weather revisions into the site weather table and the stored weather mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import to_whole_seconds
from rainfare.functions.severity import STANDARD_BANDS
from rainfare.functions.text import UNSIGNED_DECIMAL, parse_date, parse_decimal
from rainfare.operators.aggregates import DAILY_KEY, aggregate_by_day_and_borough
from rainfare.operators.frames import keep_latest, upsert
from rainfare.operators.weather import FETCH_ORDER, flatten_documents
from rainfare.plans.marts import build_mart_rows
from rainfare.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    extend_schema,
    struct_of,
)
from rainfare.sources.inputs import open_inputs
from rainfare.storage.merge_table import MergeTable
from rainfare.storage.scratch import resolve_output_folder

SITE_WEATHER_SCHEMA = struct_of(
    site_id=BIGINT,
    weather_date=DATE,
    temp_max=DOUBLE,
    temp_min=DOUBLE,
    precip=DOUBLE,
    doc_id=BIGINT,
    fetched_at=TIMESTAMP_NTZ,
)

_MART_SCHEMA = struct_of(
    pickup_date=TIMESTAMP_NTZ,
    pickup_borough=STRING,
    total_revenue=DOUBLE,
    avg_precip=DOUBLE,
    precipitation_severity=STRING,
)

_REVISIONS_SCHEMA = struct_of(
    pickup_date=TIMESTAMP_NTZ,
    issued_at=TIMESTAMP_NTZ,
    update_id=BIGINT,
    new_precip=DOUBLE,
)


class SiteWeatherTable:
    """The latest weather reading for each site and date.

    Readings are ranked by fetch time, with ties broken by highest document id, then last array
    position. All three values are stored, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = extend_schema(SITE_WEATHER_SCHEMA, entry_no=INT)
        self._table = MergeTable(
            spark, f"{folder}/site_weather", schema, month_of="weather_date"
        )

    def merge(self, docs: DataFrame) -> None:
        """Upsert a batch of weather documents, rewriting only the months it covers."""
        readings = (
            flatten_documents(docs).drop("date_text").dropna(subset="weather_date")
        )
        merge_fn = partial(
            keep_latest, keys=["site_id", "weather_date"], order=FETCH_ORDER
        )
        self._table.merge(readings, merge_fn)

    def read(self) -> DataFrame:
        """Return the latest reading for each site and date."""
        return self._table.read().select(*SITE_WEATHER_SCHEMA.names)


class RevisableMart:
    """A stored weather mart that supports precipitation revisions without reprocessing trips.

    The latest update for each date (by issue time, then highest id) is also stored, so an older
    update that arrives out of order has no effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergeTable(spark, f"{folder}/weather_mart", _MART_SCHEMA)
        self._revisions = MergeTable(
            spark, f"{folder}/weather_revisions", _REVISIONS_SCHEMA
        )

    def rebuild(self, daily: DataFrame) -> None:
        """Rebuild the mart from the daily table."""
        self._table.merge(build_mart_rows(daily), lambda existing, incoming: incoming)

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._table.read()

    def revise(self, updates: DataFrame) -> DataFrame:
        """Apply the valid ``updates`` and return the changed rows with their old values."""
        valid_updates = updates.select(
            parse_date("date_text").cast(TIMESTAMP_NTZ).alias("pickup_date"),
            "issued_at",
            "update_id",
            parse_decimal("precip", UNSIGNED_DECIMAL).alias("new_precip"),
        ).dropna()
        merge_fn = partial(
            keep_latest, keys=["pickup_date"], order=["issued_at", "update_id"]
        )
        self._revisions.merge(valid_updates, merge_fn)
        changed = (
            self.read()
            .join(self._revisions.read(), "pickup_date")
            .filter(~F.col("avg_precip").eqNullSafe(F.col("new_precip")))
            .select(
                *DAILY_KEY,
                "total_revenue",
                F.col("avg_precip").alias("old_precip"),
                F.col("new_precip").alias("avg_precip"),
                F.col("precipitation_severity").alias("old_severity"),
                STANDARD_BANDS.grade_or_low("new_precip").alias(
                    "precipitation_severity"
                ),
            )
        )
        self._table.merge(
            changed.select(*_MART_SCHEMA.names), partial(upsert, keys=DAILY_KEY)
        )
        return changed


def upsert_site_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping weather fetches into one current row per site and date.

    The newer half of the fetches is merged first so the table is usable sooner. The older half
    then backfills the missing dates.
    """
    docs = open_inputs(spark, data_dir).weather_docs
    table = SiteWeatherTable(spark, resolve_output_folder(spark, output_dir))
    fetch_time = to_whole_seconds("fetched_at")
    median_fetch_time = (
        docs.agg(F.percentile_approx(fetch_time, 0.5, 100)).first()[0] or 0
    )
    table.merge(docs.filter(fetch_time >= median_fetch_time))
    table.merge(docs.filter(fetch_time < median_fetch_time))
    return table.read()


def refresh_mart_for_weather_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the weather mart, apply the precipitation revisions and return the changed rows."""
    inputs = open_inputs(spark, data_dir)
    mart = RevisableMart(spark, resolve_output_folder(spark, output_dir))
    mart.rebuild(aggregate_by_day_and_borough(inputs.processed_trips))
    return mart.revise(inputs.weather_updates)
