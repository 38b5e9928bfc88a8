"""Publish only the monthly trip deliveries that pass the data quality gates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.numbers import has_value, percent
from rainfare.operators.aggregates import aggregate_trip_totals
from rainfare.operators.cleaning import clean_trips, is_valid_trip
from rainfare.operators.enrichment import enrich_trips
from rainfare.operators.frames import null_safe_join
from rainfare.quality.profiles import NULL_RATE_THRESHOLD
from rainfare.schemas import PROCESSED_TRIPS, STRING, TRIPS, extend_schema
from rainfare.sources.inputs import open_inputs
from rainfare.sources.trip_files import REQUIRED_COLUMNS
from rainfare.storage.files import read_parquet
from rainfare.storage.layout import OutputLayout
from rainfare.storage.scratch import materialize, resolve_output_folder

PUBLISHED = "published"
HELD_INVALID = "held_invalid"
HELD_NULLS = "held_nulls"
_DELIVERY_KEYS = ["source_month"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a delivery must meet, across all its raw rows, to be published."""

    min_valid_pct: float = 95.0
    null_limit: float = NULL_RATE_THRESHOLD
    """Exclusive upper bound on the fraction of null or NaN values in each checked column."""
    checked_columns: Sequence[str] = REQUIRED_COLUMNS


def validate_deliveries(
    trips: DataFrame, gates: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Compute row count, worst null rate, valid percentage and ``status`` per ``source_month``."""
    row_count = F.count("*")
    null_counts = [
        F.count_if(~has_value(trips.schema[name])) for name in gates.checked_columns
    ]
    status = (
        F.when(F.col("valid_pct") < gates.min_valid_pct, HELD_INVALID)
        .when(F.col("worst_null_rate") >= gates.null_limit, HELD_NULLS)
        .otherwise(PUBLISHED)
    )
    metrics = trips.groupBy(*_DELIVERY_KEYS).agg(
        row_count.alias("row_count"),
        (F.array_max(F.array(F.lit(0), *null_counts)) / row_count).alias(
            "worst_null_rate"
        ),
        percent(F.count_if(is_valid_trip()), row_count).alias("valid_pct"),
    )
    return metrics.withColumn("status", status)


class PublishedTrips:
    """Storage for published processed trips and quarantined raw rows, partitioned by month.

    A resubmitted delivery overwrites its own partition. If the resubmission is quarantined, the
    data previously published for that month is left in place.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._published = f"{folder}/published/trips"
        self._held = OutputLayout(folder).quarantine("held_deliveries")

    def offer(
        self,
        trips: DataFrame,
        zones: DataFrame,
        weather: DataFrame,
        gates: QualityThresholds = QualityThresholds(),
    ) -> DataFrame:
        """Publish or quarantine each delivery in raw ``trips``; return the validation results."""
        validation_results = materialize(validate_deliveries(trips, gates))
        passed = F.col("status") == PUBLISHED
        statuses = validation_results.select(*_DELIVERY_KEYS, "status")
        accepted_trips = null_safe_join(
            trips, statuses.filter(passed), _DELIVERY_KEYS, "left_semi"
        )
        self._replace_months(
            null_safe_join(trips, statuses.filter(~passed), _DELIVERY_KEYS), self._held
        )
        self._replace_months(
            enrich_trips(clean_trips(accepted_trips), zones, weather), self._published
        )
        return validation_results

    def read(self) -> DataFrame:
        """Read the published trips."""
        return read_parquet(self._spark, PROCESSED_TRIPS, self._published)

    def held(self) -> DataFrame:
        """Read the raw rows of quarantined deliveries, with the failure reason in ``status``."""
        return read_parquet(
            self._spark, extend_schema(TRIPS, status=STRING), self._held
        )

    @staticmethod
    def _replace_months(df: DataFrame, folder: str) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(folder, mode="overwrite", partitionBy=_DELIVERY_KEYS)


def quality_gated_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gates: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Publish the monthly deliveries that pass the quality gates and quarantine the rest."""
    inputs = open_inputs(spark, data_dir)
    store = PublishedTrips(spark, resolve_output_folder(spark, output_dir))
    validation_results = store.offer(
        inputs.trips, inputs.zones, inputs.weather_days, gates
    )
    metric_columns = ["published_trips", "published_revenue"]
    published_totals = aggregate_trip_totals(store.read(), *_DELIVERY_KEYS).toDF(
        *_DELIVERY_KEYS, *metric_columns
    )
    return null_safe_join(
        validation_results, published_totals, _DELIVERY_KEYS, "left"
    ).fillna(0, metric_columns)
