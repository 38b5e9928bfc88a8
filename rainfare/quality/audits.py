"""Audits that reconcile record counts and monetary amounts in the raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import month_start, pickup_date
from rainfare.functions.numbers import is_positive, total, zero_if_missing
from rainfare.operators.cleaning import deduplicate_with_counts, is_valid_trip
from rainfare.schemas import DROPOFF, PICKUP, ROUTE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.files import overwrite_parquet
from rainfare.storage.scratch import materialize, resolve_output_folder

# The charges that make up a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "transit_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
HALF_CENT = 0.005


def quarantine_rejected_trips(
    trips: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Store the valid, deduplicated trips and quarantine the invalid and duplicate rows.

    A single shuffle and write produce the ``outcome=kept`` and ``outcome=quarantine`` partitions
    in ``folder``. Returns both as stored; the quarantine has one row per distinct record, with its
    rejection ``reason`` and ``removed_rows`` count.
    """
    reason = (
        F.when(~is_positive("trip_distance"), "bad_distance")
        .when(~is_positive("fare_amount"), "bad_fare")
        .otherwise("duplicate")
    )
    removed_count = F.col("copies") - is_valid_trip().cast("long")
    outcomes = F.array(
        F.when(is_valid_trip(), "kept"), F.when(removed_count > 0, "quarantine")
    )
    is_quarantined = F.col("outcome") == "quarantine"
    classified = (
        deduplicate_with_counts(trips)
        .withColumn("outcome", F.explode(outcomes))
        .filter(F.col("outcome").isNotNull())
        .select(
            *trips.columns,
            F.when(is_quarantined, reason).alias("reason"),
            F.when(is_quarantined, removed_count).alias("removed_rows"),
            "outcome",
        )
    )
    stored = overwrite_parquet(classified, folder, ["outcome"])
    valid_trips = stored.filter(~is_quarantined).select(*trips.columns)
    return valid_trips, stored.filter(is_quarantined).drop("outcome")


def audit_files(trips: DataFrame) -> DataFrame:
    """Count duplicates, out-of-month rows, undated rows and missing days per monthly file."""
    daily_stats = (
        deduplicate_with_counts(trips)
        .groupBy("source_month", pickup_date())
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("records"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    day = F.col("pickup_date")
    first_day = month_start("source_month")
    last_day = F.last_day("source_month")
    return daily_stats.groupBy("source_month").agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - F.sum("records")).alias("repeat_rows"),
        total("records", day < first_day).alias("late_rows"),
        total("records", day > last_day).alias("future_rows"),
        total("records", day.isNull()).alias("undated_rows"),
        (F.day(last_day) - F.count_if(day.between(first_day, last_day))).alias(
            "missing_days"
        ),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def compare_totals(trips: DataFrame, tolerance: float = HALF_CENT) -> DataFrame:
    """Reconcile cleaned trips' totals against their summed charges, per vendor and payment type."""
    diffs = trips.withColumn(
        "gap", F.col("total_amount") - sum(map(zero_if_missing, CHARGE_COLUMNS))
    )
    is_over = F.col("gap") > tolerance
    is_under = F.col("gap") < -tolerance
    return diffs.groupBy("vendorid", "payment_type").agg(
        F.count("*").alias("trip_count"),
        F.count_if(is_over).alias("over_count"),
        F.count_if(is_under).alias("under_count"),
        total("gap", is_over).alias("over_amount"),
        total(-F.col("gap"), is_under).alias("under_amount"),
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Count reversals and how many of them match a charge, per vendor and pickup date.

    For a given trip and amount, the match count is the smaller of the charge and reversal counts,
    so no pairwise self-join is needed. Most trips have no reversal; a semi join on a hash of the
    trip key filters them out before deduplication.
    """
    fare = F.col("fare_amount")
    vendor = F.coalesce("vendorid", F.lit(0)).alias("vendorid")
    keys = [vendor, PICKUP, DROPOFF, *ROUTE, F.abs(fare).alias("amount")]
    records = trips.filter(is_positive("trip_distance") & (fare != 0) & ~F.isnan(fare))
    reversal_hashes = (
        records.filter(fare < 0).select(F.xxhash64(*keys).alias("ride")).distinct()
    )
    counts_by_key = (
        records.join(
            materialize(reversal_hashes),
            F.xxhash64(*keys) == F.col("ride"),
            "left_semi",
        )
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count_if(fare > 0).alias("charges"),
            F.count_if(fare < 0).alias("reversals"),
        )
        .filter(F.col("reversals") > 0)
    )
    matched_count = F.least("charges", "reversals")
    return counts_by_key.groupBy("vendorid", pickup_date()).agg(
        F.sum("reversals").alias("reversal_count"),
        F.sum(matched_count).alias("matched_count"),
        F.sum(F.col("reversals") - matched_count).alias("unmatched_count"),
        F.sum(matched_count * F.col("amount")).alias("cancelled_fare"),
    )


def rejected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid and rejected trips separately, and return the rejected records with reasons."""
    folder = f"{resolve_output_folder(spark, output_dir)}/screened_trips"
    _, quarantined = quarantine_rejected_trips(
        open_inputs(spark, data_dir).trips, folder
    )
    return quarantined


def monthly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each monthly trip file for duplicates, late rows, bad timestamps and missing days."""
    return audit_files(open_inputs(spark, data_dir).trips)


def charge_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vendors and payment types whose totals differ from the sum of the charges."""
    return compare_totals(open_inputs(spark, data_dir).clean_trips)


def reversed_fare_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the fares that pass cleaning despite being cancelled by a reversal."""
    return match_reversals(open_inputs(spark, data_dir).trips)
