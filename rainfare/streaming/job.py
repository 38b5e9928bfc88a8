"""Shared streaming logic: file discovery and deduplication across micro-batches.

Trips arrive weeks late and some timestamps are off by years, so no watermark is safe, and without
one the ``dropDuplicates`` state on the executors would grow without bound. Deduplication state is
stored in Parquet instead, and each batch scans only the row hashes for the days it contains.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rainfare.schemas import BIGINT, INT, extend_schema
from rainfare.storage.files import HadoopFileSystem, overwrite_parquet, read_parquet
from rainfare.storage.footers import exact_path, normalize_uri
from rainfare.storage.merge_table import MergeFunction, MergeTable
from rainfare.storage.scratch import temporary_folder

MAX_BATCH_BYTES = 16 * 2**30

# By default Spark skips a file that is over a week older than the newest one it has seen.
_INBOX_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_UNKNOWN_DAY = -(2**31)


class DedupStateStore:
    """Parquet-backed store of the distinct rows from all processed batches, with their hashes.

    Data is partitioned by month and batch and sorted by day, so a day filter can skip files, row
    groups and pages. Partitioning by day would create a small file for every outlier date.
    """

    def __init__(self, folder: str, month: Column, day: Column) -> None:
        """``month`` and ``day`` are date expressions evaluated on each row."""
        self._folder = folder
        self._month = F.coalesce(month.cast("string"), F.lit("unknown"))
        self._day = F.coalesce(F.unix_date(day), F.lit(_UNKNOWN_DAY))

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct rows of ``batch_df`` not seen in any earlier batch.

        Idempotent: a batch replayed after a failure overwrites its partitions with the same rows.
        """
        spark = batch_df.sparkSession
        days_by_month = dict(
            batch_df.groupBy(self._month).agg(F.collect_set(self._day)).collect()
        )
        with temporary_folder(spark) as temp_dir:
            hash_matches = overwrite_parquet(
                self.probe(batch_df, batch_id, days_by_month), f"{temp_dir}/hits"
            )
            # Unlike an anti join, this aggregation deduplicates map-side, before the shuffle.
            deduplicated_df = (
                batch_df.withColumn("is_new", F.lit(True))
                .unionByName(
                    self._rows_hit(batch_df, hash_matches).withColumn(
                        "is_new", F.lit(False)
                    )
                )
                .groupBy(*batch_df.columns)
                .agg(F.min("is_new").alias("is_new"))
            )
            sort_keys = {
                "month": self._month,
                "batch": F.lit(batch_id),
                "day": self._day,
            }
            new_rows = deduplicated_df.filter("is_new").select(
                *batch_df.columns, _row_hash(batch_df)
            )
            writer = (
                new_rows.withColumns(sort_keys).sortWithinPartitions(*sort_keys).write
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self._folder, mode="overwrite", partitionBy=["month", "batch"]
            )
        batch_partitions = [
            f"month={month}/batch={batch_id}" for month in days_by_month
        ]
        return self._read(spark, batch_df.schema, batch_partitions)

    def probe(
        self, batch_df: DataFrame, batch_id: int, days_by_month: dict[str, list[int]]
    ) -> DataFrame:
        """Locate rows from earlier batches on the given days whose hash occurs in ``batch_df``."""
        schema = extend_schema(batch_df.schema, row_hash=BIGINT, day=INT, batch=BIGINT)
        state_df = self._read(
            batch_df.sparkSession, schema, [f"month={month}" for month in days_by_month]
        )
        day_filter = F.col("day").isin(sorted(set().union(*days_by_month.values())))
        previous_df = state_df.filter((F.col("batch") < batch_id) & day_filter)
        row_locations = previous_df.select(
            "row_hash", "day", F.input_file_name().alias("file")
        )
        return row_locations.join(
            batch_df.select(_row_hash(batch_df)).distinct(), "row_hash", "left_semi"
        )

    def _rows_hit(self, batch_df: DataFrame, hash_matches: DataFrame) -> DataFrame:
        """Load the full rows for ``hash_matches`` so that hash collisions cannot drop new rows."""
        files, days = hash_matches.agg(
            F.collect_set("file"), F.collect_set("day")
        ).first()
        schema = extend_schema(batch_df.schema, row_hash=BIGINT, day=INT)
        state_df = read_parquet(batch_df.sparkSession, schema, *map(exact_path, files))
        matched_df = state_df.filter(F.col("day").isin(days)).join(
            hash_matches, "row_hash", "left_semi"
        )
        return matched_df.select(*batch_df.columns)

    def _read(
        self, spark: SparkSession, schema: StructType, partitions: list[str]
    ) -> DataFrame:
        existing_paths = filter(
            HadoopFileSystem(spark).exists,
            [f"{self._folder}/{name}" for name in partitions],
        )
        return read_parquet(spark, schema, *existing_paths, basePath=self._folder)


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*df.columns).alias("row_hash")


def merge_batch(
    table: MergeTable, changes: DataFrame, merge_fn: MergeFunction, batch_id: int
) -> None:
    """Merge a batch idempotently, retaining the last two table versions written by this run."""
    table.discard_own_superseded()
    table.merge(changes, merge_fn, "inbox", batch_id)


class StreamJob(ABC):
    """Base class for streaming Parquet files from ``inbox``, with output and state in ``folder``.

    The stream only tracks file arrivals; each micro-batch loads its files with ``read``.

    A job can be stopped at any time. When restarted with the same folder, it replays the
    interrupted batch, and every sink skips or overwrites that batch's earlier writes.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, inbox: str, folder: str) -> None:
        self.spark = spark
        self.inbox = inbox
        self.folder = folder

    def read(self, files: list[str]) -> DataFrame:
        """Read the files at the given URIs with the declared schema."""
        return read_parquet(self.spark, self.schema, *map(exact_path, files))

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Return the rows to process; rows equal in all columns are treated as duplicates."""

    @abstractmethod
    def dates(self) -> tuple[Column, Column]:
        """Return the month and day expressions that partition and sort the deduplication state."""

    @abstractmethod
    def store(self, new_rows: DataFrame, batch_id: int) -> None:
        """Write a batch's new rows to the sink; must be idempotent per ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the cumulative result of all processed batches."""

    def start(
        self, every: str | None = None, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, such as '1 minute'.

        If ``every`` is omitted, process the available files and stop.
        """
        dedup_store = DedupStateStore(f"{self.folder}/seen", *self.dates())

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            if files := sorted(
                normalize_uri(row.file_path) for row in files_df.collect()
            ):
                self.store(
                    dedup_store.admit(self.prepare(self.read(files)), batch_id),
                    batch_id,
                )

        options = {**_INBOX_OPTIONS, "maxBytesPerTrigger": max_batch_bytes}
        listing = self.spark.readStream.load(
            self.inbox, "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
        writer = listing.select("_metadata.file_path").writeStream.foreachBatch(
            process_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Process all available files in size-limited batches and return the result."""
        self.start(max_batch_bytes=max_batch_bytes).awaitTermination()
        return self.result()
