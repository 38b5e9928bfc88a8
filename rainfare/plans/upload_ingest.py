"""Ingest untyped uploads into a typed table, quarantining records that fail schema validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import month_start, pickup_date
from rainfare.functions.numbers import percent, total
from rainfare.operators.aggregates import aggregate_trip_totals
from rainfare.operators.cleaning import fill_missing, is_valid_trip
from rainfare.schemas import DATE, STRING, TRIP_UPLOADS, TRIPS, struct_of
from rainfare.sources.inputs import open_inputs
from rainfare.sources.uploads import ENVELOPE_COLUMNS, UPLOAD_PARSERS, parse_uploads
from rainfare.storage.files import HadoopFileSystem, read_parquet
from rainfare.storage.scratch import resolve_output_folder

_TYPED_COLUMNS = (*ENVELOPE_COLUMNS, *UPLOAD_PARSERS)
_STORED_SCHEMA = struct_of(
    **{name: TRIP_UPLOADS[name].dataType for name in ENVELOPE_COLUMNS},
    **{name: TRIPS[name].dataType for name in UPLOAD_PARSERS},
    bad_columns=STRING,
    original=struct_of(**dict.fromkeys(UPLOAD_PARSERS, STRING)),
    outcome=STRING,
    received_month=DATE,
)


class UploadStore:
    """Deduplicated upload records, partitioned as ``outcome=accepted`` or ``outcome=quarantine``.

    Ingestion is idempotent: only new records are appended, so an interrupted or completed load
    is safe to rerun. Each outcome is subpartitioned by ``received_month``. Duplicates share that
    month, so a load checks for existing records only in the months it covers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/uploads"

    def ingest(self, uploads: DataFrame) -> None:
        """Append the new records in ``uploads``; each is parsed and written once."""
        records = parse_uploads(self._new_records(uploads))
        is_valid = F.col("bad_columns").isNull()
        records.withColumns(
            {
                "original": F.when(~is_valid, F.col("original")),
                "outcome": F.when(is_valid, "accepted").otherwise("quarantine"),
                "received_month": month_start("received_at"),
            }
        ).write.parquet(
            self._folder, mode="append", partitionBy=["outcome", "received_month"]
        )

    def accepted(self) -> DataFrame:
        """Return the accepted records with typed columns."""
        return (
            self._read().filter(F.col("outcome") == "accepted").select(*_TYPED_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their raw string values and ``bad_columns``."""
        rejected = self._read().filter(F.col("outcome") == "quarantine")
        return rejected.select(*ENVELOPE_COLUMNS, "original.*", "bad_columns")

    def all_records(self) -> DataFrame:
        """Return all records with their successfully parsed values and an ``accepted`` flag."""
        is_accepted = (F.col("outcome") == "accepted").alias("accepted")
        return self._read().select(*_TYPED_COLUMNS, "bad_columns", is_accepted)

    def _exists(self) -> bool:
        return HadoopFileSystem(self._spark).exists(self._folder)

    def _read(self) -> DataFrame:
        return read_parquet(
            self._spark, _STORED_SCHEMA, *([self._folder] if self._exists() else [])
        )

    def _new_records(self, uploads: DataFrame) -> DataFrame:
        if not self._exists():
            return uploads.distinct()
        months = uploads.select(month_start("received_at")).distinct().collect()
        existing = self._read().filter(
            F.col("received_month").isin([row[0] for row in months])
        )
        return uploads.distinct().join(existing, "record_id", "left_anti")


def compare_channels(
    cleaned_trips: DataFrame, accepted_uploads: DataFrame
) -> DataFrame:
    """Compare valid trip counts and revenue from monthly files and uploads, per pickup date."""
    metrics = ("filed_trips", "filed_revenue", "uploaded_trips", "uploaded_revenue")
    file_totals = aggregate_trip_totals(cleaned_trips, pickup_date()).toDF(
        "pickup_date", *metrics[:2]
    )
    valid = fill_missing(accepted_uploads.filter(is_valid_trip()))
    upload_totals = aggregate_trip_totals(valid, pickup_date()).toDF(
        "pickup_date", *metrics[2:]
    )
    revenue = F.col("filed_revenue") + F.col("uploaded_revenue")
    return (
        file_totals.unionByName(upload_totals, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(*[total(name).alias(name) for name in metrics])
        .withColumn("uploaded_pct", percent(F.col("uploaded_revenue"), revenue))
    )


def ingest_trip_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploads into a typed table, quarantine the invalid ones and return all records."""
    store = UploadStore(spark, resolve_output_folder(spark, output_dir))
    store.ingest(open_inputs(spark, data_dir).trip_uploads)
    return store.all_records().drop("received_at")


def upload_revenue_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploads and compute the daily revenue they add on top of the monthly files."""
    inputs = open_inputs(spark, data_dir)
    store = UploadStore(spark, resolve_output_folder(spark, output_dir))
    store.ingest(inputs.trip_uploads)
    return compare_channels(inputs.clean_trips, store.accepted())
