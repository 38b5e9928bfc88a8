"""Tests for shuffle partition tuning and parallel job execution."""

import pytest

from rainfare.parallel import run_in_parallel
from rainfare.session import tune_partitions

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_tune_partitions_scales_up_for_large_input_and_preserves_existing_setting(
    spark,
):
    session = spark.newSession()
    partition_counts = []
    for parquet_bytes in (2**20, 2**40, 2**45):
        tune_partitions(session, parquet_bytes)
        partition_counts.append(session.conf.get(INITIAL_PARTITIONS_KEY, None))
    assert partition_counts == [None, "16384", "16384"]
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(64 * 2**20)


def test_run_in_parallel_completes_remaining_jobs_when_one_fails(spark):
    row_counts = []

    def count_rows(num_rows_str):
        row_counts.append(spark.range(int(num_rows_str)).count())

    with pytest.raises(ValueError):
        run_in_parallel(spark, ["no number", "2", "3"], count_rows)
    assert sorted(row_counts) == [2, 3]
