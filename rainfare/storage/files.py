"""File system and Parquet I/O helpers for any Hadoop-compatible storage (HDFS, S3, local)."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_EXPORT_MARKER = "_EXPORT"


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession) -> None:
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._configuration = sc._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_complete(self, folder: str) -> bool:
        """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
        return self.exists(f"{folder}/_SUCCESS")

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def contains(self, folder: str, uri: str) -> bool:
        """Return whether a path or URI is under ``folder``."""
        prefix = f"{self.absolute(folder)}/"
        return any(
            self.absolute(path).startswith(prefix) for path in {uri, unquote(uri)}
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._open(pattern)
        paths = [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]
        return sorted(path for path in paths if not _is_hidden(base_name(path)))

    def children(self, folder: str, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist.

        Hidden entries are included only if ``hidden`` is true.
        """
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        return sorted(name for name in names if hidden or not _is_hidden(name))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all files at or under the paths matching a glob."""
        resolved_paths = map(self._open, self.matching(pattern))
        return sum(
            fs.getContentSummary(hadoop_path).getLength()
            for fs, hadoop_path in resolved_paths
        )

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a new folder under ``parent`` that is removed when the application ends."""
        folder = f"{parent}/{unique_name(prefix)}"
        fs, hadoop_path = self._open(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder

    def discard(self, folder: str) -> None:
        """Recursively delete a folder that the caller created in this run with ``unique_name``."""
        fs, hadoop_path = self._open(folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        fs, hadoop_path = self._open(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not fs.rename(hadoop_path, self._new_path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, folder: str, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{folder}/{unique_name('_draft')}"
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, f"{folder}/{name}")


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def unique_name(prefix: str) -> str:
    """Return a file name with a UUID suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Hash file metadata at or under ``paths`` to detect added, removed or rewritten files."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet with an explicit schema and column order; empty if no paths are given."""
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*quoted_names)
    )


def overwrite_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and read the written data back."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_parquet(df.sparkSession, df.schema, folder)


def export_parquet(df: DataFrame, target: str) -> DataFrame:
    """Write to a user-specified folder only if it is new, empty or marked as a previous export."""
    fs = HadoopFileSystem(df.sparkSession)
    existing_names = [
        name for name in fs.children(target, hidden=True) if name != "_temporary"
    ]
    if existing_names and _EXPORT_MARKER not in existing_names:
        raise FileExistsError(
            f"{target} holds {existing_names[-1]} and is not an earlier export"
        )
    for name in fs.children(target):
        if not name.startswith("part-"):
            raise FileExistsError(
                f"{target} holds {name}, which is not part of an earlier export"
            )
    exported_df = overwrite_parquet(df, target)
    fs.publish_text(target, _EXPORT_MARKER, "")
    return exported_df
