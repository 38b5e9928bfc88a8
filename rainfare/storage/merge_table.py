"""A Parquet table that supports atomic merges."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainfare.functions.clock import month_start
from rainfare.storage.files import (
    HadoopFileSystem,
    overwrite_parquet,
    read_parquet,
    unique_name,
)
from rainfare.storage.journal import Journal
from rainfare.storage.scratch import temporary_folder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PART = "part"


class MergeTable:
    """A table partitioned by month, with a journal tracking each partition's current folder.

    Overwriting Parquet in place loses data if the job fails mid-write. A merge instead writes the
    affected partitions to a new folder and commits them with a single journal entry. The entry
    also records the source batch, which makes replays idempotent. Other partitions are neither
    read nor written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        month_of: str | None = None,
    ) -> None:
        """``month_of`` is the date column to partition by; if None, a single partition is used."""
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._data = f"{folder}/data"
        self._journal = Journal(spark, f"{folder}/journal")
        self._schema = schema
        self._month_of = month_of
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._read(self._state()["parts"].values())

    def has_merged(self, source: str, sequence: int = 0) -> bool:
        """Return whether ``source`` has been merged at this sequence number or a later one."""
        return self._state()["merged"].get(source, -1) >= sequence

    def sources(self) -> set[str]:
        """Return the names of all merged sources."""
        return set(self._state()["merged"])

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        source: str | None = None,
        sequence: int = 0,
        aliases: Iterable[str] = (),
    ) -> bool:
        """Replace the partitions affected by ``changes`` with ``merge_fn(existing_df, changes)``.

        ``merge_fn`` must not move rows between partitions. Returns False, without reading
        ``changes``, if the batch identified by ``source`` and ``sequence`` was already merged.
        The batch is also recorded under its ``aliases``.
        """
        if source is not None and self.has_merged(source, sequence):
            return False
        state = self._state()
        partitions = state["parts"]
        affected_keys = list(partitions)
        with temporary_folder(self._spark) as temp_dir:
            if partitions and self._month_of:
                changes = overwrite_parquet(changes, f"{temp_dir}/changes")
                affected_keys = [
                    row[0] for row in changes.select(self._part()).distinct().collect()
                ]
            existing_df = self._read(
                [partitions.pop(key) for key in affected_keys if key in partitions]
            )
            partitions.update(self._write(merge_fn(existing_df, changes)))
        if source is not None:
            state["merged"].update(dict.fromkeys([source, *aliases], sequence))
        self._journal.append(state)
        return True

    def discard_own_superseded(self) -> None:
        """Delete partitions written by this instance that the table no longer references."""
        superseded = self._written - set(self._state()["parts"].values())
        self._written -= superseded
        active_versions = {folder.partition("/")[0] for folder in self._written}
        for folder in superseded:
            version = folder.partition("/")[0]
            self._files.discard(
                f"{self._data}/{folder if version in active_versions else version}"
            )

    def unused_folders(self) -> list[str]:
        """Return unreferenced version folders for a retention job to delete."""
        active_versions = {
            folder.partition("/")[0] for folder in self._state()["parts"].values()
        }
        names = self._files.children(self._data)
        return [f"{self._data}/{name}" for name in names if name not in active_versions]

    def _state(self) -> dict:
        return self._journal.latest() or {"parts": {}, "merged": {}}

    def _part(self) -> Column:
        if self._month_of is None:
            return F.lit("all")
        return F.coalesce(month_start(self._month_of).cast("string"), F.lit("undated"))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._data}/{folder}" for folder in folders]
        return read_parquet(self._spark, self._schema, *paths)

    def _write(self, df: DataFrame) -> dict[str, str]:
        version = unique_name("merge")
        target = f"{self._data}/{version}"
        output_df = df.select(*self._schema.names, self._part().alias(_PART))
        if self._month_of:
            # Rebalance to avoid writing one small file per task in every monthly partition.
            output_df = output_df.hint("rebalance", _PART)
        output_df.write.partitionBy(_PART).parquet(target)
        names = self._files.children(target)
        self._written.update(f"{version}/{name}" for name in names)
        return {name.partition("=")[2]: f"{version}/{name}" for name in names}
