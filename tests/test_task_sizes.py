"""Tests that task count, not task size, scales with trip volume without changing results."""

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rainfare.catalog import QUERIES
from rainfare.plans.extract import extract_trips
from rainfare.sources.inputs import Inputs
from rainfare.sql_specs import load_specs
from tests import odd_tables
from tests.compare import assert_matches_sql
from tests.rows import write_tables

BYTES_PER_TASK_KEY = "spark.rainfare.tripBytesPerTask"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
NUM_TASKS = 23

REPORTS = [
    "stage_reconciliation",
    "approx_distinct_routes",
    "approx_trip_percentiles",
    "outliers_3sigma",
    "charge_total_mismatches",
    "daily_revenue_forecast",
    "monthly_pricing_opportunity",
    "peak_hours",
    "revenue_fit_quadrants",
    "severity_threshold_sweep",
    "severity_waterfall",
    "temperature_revenue_matrix",
    "upsert_zone_lookup",
    "vendor_monthly_share",
    "vendor_performance",
    "vw_vendor_summary",
    "weather_correlation",
    "weather_impact_scores",
    "weather_loss_interval",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the edge-case tables, with trips in a single Parquet file of many row groups."""
    folder = write_tables(
        tmp_path_factory.mktemp("row_groups"), **odd_tables.build_input_tables()
    )
    trips = pq.read_table(f"{folder}/trips.parquet")
    pq.write_table(
        trips, f"{folder}/trips.parquet", row_group_size=len(trips) // (4 * NUM_TASKS)
    )
    return folder


@pytest.fixture
def session(spark, folder):
    """Return a session configured to split the trips file across ``NUM_TASKS`` tasks."""
    session = spark.newSession()
    session.conf.set(
        BYTES_PER_TASK_KEY,
        math.ceil(os.path.getsize(f"{folder}/trips.parquet") / NUM_TASKS),
    )
    return session


@pytest.fixture
def stage_widths(spark, request):
    """Yield a function that returns the task count of each stage the test has run."""
    context = spark.sparkContext
    job_group_id = request.node.nodeid

    def get_task_counts() -> list[int]:
        tracker = context.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        ]
        return [stage.numTasks for stage in stages if stage]

    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_task_counts
    context.setLocalProperty("spark.jobGroup.id", None)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_partition_sizes_are_bounded_before_and_after_shuffle(session, folder):
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    inputs = Inputs(session, folder)
    assert max_partition_fraction(inputs.trips) < 4 / NUM_TASKS
    assert max_partition_fraction(inputs.clean_trips) < 4 / NUM_TASKS


@pytest.mark.parametrize("chosen", ["1k", "1KB", "1024b", "1024"])
def test_smaller_split_size_and_higher_shuffle_partition_count_are_preserved(
    session, folder, chosen
):
    session.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    session.conf.set(INITIAL_PARTITIONS_KEY, 500)
    assert Inputs(session, folder).trips.columns
    assert (
        session.conf.get(MAX_PARTITION_BYTES_KEY),
        session.conf.get(INITIAL_PARTITIONS_KEY),
    ) == (chosen, "500")


def test_session_config_is_unchanged_when_trips_fit_in_one_task(session, folder):
    session.conf.unset(BYTES_PER_TASK_KEY)
    assert Inputs(session, folder).trips.columns
    assert (
        session.conf.get(MAX_PARTITION_BYTES_KEY, None),
        session.conf.get(INITIAL_PARTITIONS_KEY, None),
    ) == (None, None)


def test_extracted_trips_have_bounded_partition_sizes(session, folder, tmp_path):
    trips = extract_trips(session, f"{folder}/trips.parquet", str(tmp_path))
    assert trips.count() == pq.read_metadata(f"{folder}/trips.parquet").num_rows
    assert max_partition_fraction(trips) < 4 / NUM_TASKS


@pytest.mark.parametrize("name", REPORTS)
def test_report_splits_trip_scan_into_small_tasks(
    spark, session, folder, stage_widths, name
):
    report = QUERIES[name](session, folder)
    sql = load_specs().get(name)
    if sql:
        assert_matches_sql(report, sql, folder)
    else:
        assert len(report.collect()) == QUERIES[name](spark, folder).count()
    assert any(
        task_count and task_count % NUM_TASKS == 0 for task_count in stage_widths()
    )
