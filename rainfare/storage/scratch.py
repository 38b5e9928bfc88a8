"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainfare.storage.files import HadoopFileSystem, overwrite_parquet, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rainfare-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/{unique_name('rainfare-output')}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that is deleted when the application exits."""
    return HadoopFileSystem(spark).make_temporary_folder(
        get_shared_folder(spark), "rainfare-scratch"
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder and delete it when the block exits; intended for repeated steps."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        HadoopFileSystem(spark).discard(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate to compute it once and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back to avoid recomputation.

    Unlike a checkpoint, the copy is compressed, supports column pruning and has size statistics,
    which Spark uses to decide whether to broadcast it.
    """
    return overwrite_parquet(df, f"{create_scratch_folder(df.sparkSession)}/rows")
