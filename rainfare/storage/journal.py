"""An append-only journal that persists job state between runs."""

import json

from pyspark.sql import SparkSession

from rainfare.storage.files import HadoopFileSystem


class Journal:
    """A folder of sequentially numbered JSON entries; the latest holds the current state.

    Entries are immutable and written atomically, so an interrupted write leaves the previous
    entry as the current state. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = HadoopFileSystem(spark)
        self._folder = folder
        names = self._files.children(folder)
        self._number = int(names[-1].removesuffix(".json")) if names else 0

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        while self._files.exists(f"{self._folder}/{_entry_name(self._number + 1)}"):
            self._number += 1
        if self._number == 0:
            return None
        return json.loads(
            self._files.read_text(f"{self._folder}/{_entry_name(self._number)}")
        )

    def append(self, entry: dict) -> None:
        """Append an entry; raise ``FileExistsError`` if a concurrent writer appended first."""
        text = json.dumps(entry, indent=1)
        self._files.publish_text(self._folder, _entry_name(self._number + 1), text)
        self._number += 1


def _entry_name(sequence: int) -> str:
    return f"{sequence:012d}.json"
