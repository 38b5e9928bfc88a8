"""Replace a vendor's monthly delivery with its latest reissue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.numbers import total
from rainfare.operators.aggregates import aggregate_trip_totals
from rainfare.operators.cleaning import clean_trips, fill_missing, is_valid_trip
from rainfare.schemas import TRIP_REISSUES
from rainfare.sources.inputs import open_inputs
from rainfare.storage.files import overwrite_parquet, read_parquet
from rainfare.storage.journal import Journal
from rainfare.storage.scratch import materialize, resolve_output_folder

DELIVERY_KEYS = ["source_month", "vendorid"]


def _get_latest_revisions(reissues: DataFrame) -> DataFrame:
    return reissues.groupBy(*DELIVERY_KEYS).agg(F.max("revision").alias("revision"))


class TripStore:
    """Raw trips partitioned by source month and vendor; ``revision`` is null for originals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._data = f"{folder}/trip_store/data"
        self._journal = Journal(spark, f"{folder}/trip_store/journal")

    def start_with(self, trips: DataFrame) -> None:
        """Initialize the store with the original deliveries; a no-op if already initialized."""
        if self._journal.latest() is None:
            originals = trips.withColumn("revision", F.lit(None).cast("int"))
            overwrite_parquet(originals, self._data, DELIVERY_KEYS)
            self._journal.append({"applied": {}})

    def read(self) -> DataFrame:
        """Return the currently stored trips."""
        return read_parquet(self._spark, TRIP_REISSUES, self._data)

    def apply(self, reissues: DataFrame) -> None:
        """Overwrite only the partitions for which ``reissues`` has a higher revision.

        A revision is marked as applied in the journal only after the write completes, so an
        interrupted write is retried when the revision is resubmitted.
        """
        applied = (self._journal.latest() or {}).get("applied", {})
        key_col = F.concat_ws("/", *DELIVERY_KEYS)
        latest = materialize(_get_latest_revisions(reissues))
        pending = {
            key: revision
            for key, revision in latest.select(key_col, "revision").collect()
            if key not in applied or revision > applied[key]
        }
        if pending:
            rows = reissues.join(
                latest.filter(key_col.isin(*pending)), latest.columns, "left_semi"
            )
            writer = rows.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self._data, mode="overwrite", partitionBy=DELIVERY_KEYS)
            self._journal.append({"applied": applied | pending})


def measure_reissue_impact(originals: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each delivery's cleaned trip count and revenue before and after reissues.

    Only the originals that were replaced are cleaned a second time.
    """
    records = fill_missing(
        stored.distinct().withColumn("delivered_by", F.col("vendorid"))
    )
    after = materialize(
        records.groupBy("source_month", F.col("delivered_by").alias("vendorid")).agg(
            F.max("revision").alias("revision"),
            F.count_if(is_valid_trip()).alias("trips_after"),
            total("total_amount", is_valid_trip()).alias("revenue_after"),
        )
    )
    was_replaced = F.col("revision").isNotNull()
    replaced = originals.join(after.filter(was_replaced), DELIVERY_KEYS, "left_semi")
    before = aggregate_trip_totals(clean_trips(replaced), *DELIVERY_KEYS)

    def get_baseline(original: str, current: str) -> Column:
        return F.when(was_replaced, F.coalesce(original, F.lit(0))).otherwise(
            F.col(current)
        )

    return after.join(before, DELIVERY_KEYS, "left").select(
        *DELIVERY_KEYS,
        "revision",
        get_baseline("trip_count", "trips_after").alias("trips_before"),
        get_baseline("revenue", "revenue_after").alias("revenue_before"),
        "trips_after",
        "revenue_after",
    )


def diff_reissued_rows(originals: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count unchanged, withdrawn and added raw rows in each reissued delivery's latest revision.

    Trips have no primary key, so a corrected row counts as one withdrawn and one added.
    Duplicates are included in the counts.
    """
    latest = materialize(_get_latest_revisions(reissues))
    old = originals.join(latest, DELIVERY_KEYS).withColumn("is_new", F.lit(False))
    new = reissues.join(latest, latest.columns, "left_semi").withColumn(
        "is_new", F.lit(True)
    )
    row_counts = (
        old.unionByName(new)
        .groupBy(*reissues.columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    unchanged_count = F.least("old", "new")
    return row_counts.groupBy(*latest.columns).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(F.col("old") - unchanged_count).alias("withdrawn_rows"),
        F.sum(F.col("new") - unchanged_count).alias("added_rows"),
    )


def reissue_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each latest reissue would keep, withdraw and add, without applying it."""
    inputs = open_inputs(spark, data_dir)
    return diff_reissued_rows(inputs.trips, inputs.trip_reissues)


def apply_trip_reissues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the trips, apply each vendor's latest reissues and report the revenue impact."""
    inputs = open_inputs(spark, data_dir)
    store = TripStore(spark, resolve_output_folder(spark, output_dir))
    store.start_with(inputs.trips)
    store.apply(inputs.trip_reissues)
    return measure_reissue_impact(inputs.trips, store.read())
