"""Streaming data quality monitor for raw, untyped trip uploads."""

import datetime as dt
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import month_start
from rainfare.functions.text import is_blank, parse_time
from rainfare.operators.frames import add_up
from rainfare.quality.profiles import NULL_RATE_THRESHOLD
from rainfare.schemas import BIGINT, DATE, PICKUP, TRIP_UPLOADS, struct_of
from rainfare.sources.inputs import open_inputs
from rainfare.storage.merge_table import MergeTable
from rainfare.storage.scratch import resolve_output_folder
from rainfare.streaming.job import MAX_BATCH_BYTES, StreamJob, merge_batch


class UploadMonitor(StreamJob):
    """Maintains daily counts of total, undated, late and incomplete upload records."""

    schema = TRIP_UPLOADS
    late_after = dt.timedelta(hours=48)

    _COUNTS = struct_of(
        received_date=DATE,
        record_count=BIGINT,
        undated_count=BIGINT,
        late_count=BIGINT,
        incomplete_count=BIGINT,
    )

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(self.spark, f"{self.folder}/counts", self._COUNTS)

    def prepare(self, df: DataFrame) -> DataFrame:
        is_incomplete = (
            is_blank("trip_distance")
            | is_blank("fare_amount")
            | is_blank("total_amount")
        )
        return df.select(
            "record_id",
            F.to_date("received_at").alias("received_date"),
            (F.col("received_at") - parse_time(PICKUP) > F.lit(self.late_after)).alias(
                "late"
            ),
            is_incomplete.alias("incomplete"),
        )

    def dates(self) -> tuple[Column, Column]:
        return month_start("received_date"), F.col("received_date")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = batch_df.groupBy("received_date").agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("late").isNull()).alias("undated_count"),
            F.count_if("late").alias("late_count"),
            F.count_if("incomplete").alias("incomplete_count"),
        )
        merge_batch(
            self._table, daily_counts, partial(add_up, keys=["received_date"]), batch_id
        )

    def result(self) -> DataFrame:
        incomplete_rate = F.col("incomplete_count") / F.col("record_count")
        return self._table.read().withColumn(
            "alert", incomplete_rate >= NULL_RATE_THRESHOLD
        )


def stream_upload_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream uploads, count late records per day and flag days with 1% or more incomplete rows."""
    inbox = inbox or open_inputs(spark, data_dir).path("trip_uploads")
    return UploadMonitor(
        spark, inbox, resolve_output_folder(spark, output_dir)
    ).catch_up(max_batch_bytes)
