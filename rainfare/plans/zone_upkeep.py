"""Upsert new CSV editions into the zone lookup and build its change history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_date
from rainfare.functions.numbers import total
from rainfare.operators.aggregates import aggregate_trip_totals
from rainfare.operators.frames import keep_latest, get_latest_rows
from rainfare.schemas import BIGINT, DATE, ZONES, extend_schema
from rainfare.sources.inputs import open_inputs
from rainfare.sources.zone_csv import parse_zone_lines
from rainfare.storage.merge_table import MergeTable
from rainfare.storage.scratch import resolve_output_folder

_upsert_zones = partial(
    keep_latest, keys=["locationid"], order=["edition_date", "line_id"]
)


class ZoneLookup:
    """One row per zone id, from the last well-formed line of the latest edition containing it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = extend_schema(ZONES, edition_date=DATE, line_id=BIGINT)
        self._table = MergeTable(spark, f"{folder}/zone_lookup", schema)

    def start_with(self, zones: DataFrame) -> None:
        """Initialize the lookup. Initial rows have no edition date, so any edition replaces them."""
        self._table.merge(zones, _upsert_zones, source="first lookup")

    def merge(self, lines: DataFrame) -> None:
        """Upsert the well-formed CSV lines of one or more editions, in any order."""
        valid_rows = parse_zone_lines(lines).filter("well_formed").drop("well_formed")
        self._table.merge(valid_rows, _upsert_zones)

    def read(self) -> DataFrame:
        """Return the current zone lookup."""
        return self._table.read().select(*ZONES.names)


def detect_zone_changes(
    before: DataFrame, after: DataFrame, cleaned_trips: DataFrame
) -> DataFrame:
    """Classify each zone in ``after`` as added, moved or kept, and count its pickups."""
    previous_zones = before.select("locationid", F.struct("borough").alias("was"))
    pickup_counts = cleaned_trips.groupBy(
        F.col("pulocationid").alias("locationid")
    ).count()
    change_kind = (
        F.when(F.col("was").isNull(), "added")
        .when(F.col("borough").eqNullSafe(F.col("was.borough")), "kept")
        .otherwise("moved")
    )
    return (
        after.join(previous_zones, "locationid", "left")
        .join(pickup_counts, "locationid", "left")
        .select(
            *ZONES.names,
            change_kind.alias("change_kind"),
            F.coalesce("count", F.lit(0)).alias("trip_count"),
        )
    )


def build_borough_history(zones: DataFrame, lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each zone's borough.

    A null ``valid_from`` or ``valid_through`` marks an open-ended period. An edition takes effect
    on its date and leaves the zones it omits unchanged.
    """
    valid_rows = parse_zone_lines(lines).filter("well_formed")
    updates = get_latest_rows(valid_rows, ["locationid", "edition_date"], ["line_id"])
    zone_window = Window.partitionBy("locationid").orderBy("edition_date")
    # Wrap the borough in a struct to distinguish a null borough from no previous version.
    is_unchanged = F.struct("borough").eqNullSafe(
        F.lag(F.struct("borough")).over(zone_window)
    )
    versions = zones.unionByName(updates, allowMissingColumns=True)
    return (
        versions.withColumn("is_change", ~is_unchanged)
        .filter("is_change")
        .select(
            "locationid",
            F.col("edition_date").alias("valid_from"),
            F.date_sub(F.lead("edition_date").over(zone_window), 1).alias(
                "valid_through"
            ),
            "borough",
        )
    )


def with_period_trip_totals(periods: DataFrame, cleaned_trips: DataFrame) -> DataFrame:
    """Add the trip count and revenue for each pickup zone and validity period."""
    daily = aggregate_trip_totals(cleaned_trips, "pulocationid", pickup_date())
    day = F.col("pickup_date")
    in_period = day.between(
        F.coalesce("valid_from", day), F.coalesce("valid_through", day)
    )
    return (
        periods.join(
            daily, (F.col("pulocationid") == F.col("locationid")) & in_period, "left"
        )
        .groupBy(*periods.columns)
        .agg(total("trip_count").alias("trip_count"), total("revenue").alias("revenue"))
    )


def zone_borough_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's borough history, with trip count and revenue per validity period."""
    inputs = open_inputs(spark, data_dir)
    periods = build_borough_history(inputs.zones, inputs.zone_csv_lines)
    return with_period_trip_totals(periods, inputs.clean_trips)


def upsert_zone_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the CSV editions into the zone lookup and count the trips each change affects."""
    inputs = open_inputs(spark, data_dir)
    lookup = ZoneLookup(spark, resolve_output_folder(spark, output_dir))
    lookup.start_with(inputs.zones)
    lookup.merge(inputs.zone_csv_lines)
    return detect_zone_changes(inputs.zones, lookup.read(), inputs.clean_trips)
