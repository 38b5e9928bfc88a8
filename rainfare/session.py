"""SparkSession setup for the CLI and partition size tuning for any session."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins use no hints: Spark broadcasts a side only if it is under the size threshold,
    # and otherwise splits skewed partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # There are no session-specific JARs, so all sessions can share one codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Trips take about ten times their Parquet size in memory during deduplication.
_PARQUET_BYTES_PER_PARTITION = 64 * 2**20
# Beyond this many partitions, tracking shuffle blocks costs more than spilling.
_MAX_PARTITIONS = 200_000

TASK_BYTES_SETTING = "spark.rainfare.tripBytesPerTask"
_DEFAULT_TASK_BYTES = "16m"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; by default, master and memory are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("rainfare").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Size the scan and shuffle partitions of a large input so each task fits in memory.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation.
    Existing session settings are not overridden.
    """
    num_partitions = min(parquet_bytes // _PARQUET_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return
    defaults = {
        _INITIAL_PARTITIONS_SETTING: num_partitions,
        _MAX_PARTITION_BYTES_SETTING: _PARQUET_BYTES_PER_PARTITION,
    }
    for setting, value in defaults.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def limit_trip_task_size(spark: SparkSession, parquet_bytes: int) -> None:
    """Limit the raw trip data per task by scaling the partition count with the input size.

    A task that deduplicates trips or sorts them for a partitioned write holds all its rows, on
    either side of a shuffle. Spark has no per-scan split size, so this changes the session config.
    It only ever lowers the split size and raises the shuffle partition count, targeting
    ``TASK_BYTES_SETTING`` of Parquet data per task.
    """
    bytes_per_task = _parse_byte_size(
        spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES)
    )
    if parquet_bytes <= bytes_per_task:
        return
    if _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_SETTING)) > bytes_per_task:
        spark.conf.set(_MAX_PARTITION_BYTES_SETTING, bytes_per_task)
    num_partitions = min(math.ceil(parquet_bytes / bytes_per_task), _MAX_PARTITIONS)
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if num_partitions > int(current_partitions):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``16m`` or ``1024b``, to bytes."""
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)i?b?", size.strip().lower())):
        raise ValueError(f"{size!r} is not a size in bytes")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")
