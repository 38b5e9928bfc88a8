"""Named tables and views in the session's catalog, and their Parquet exports."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rainfare.storage.files import HadoopFileSystem, export_parquet, overwrite_parquet


class MissingTableError(LookupError):
    """A required table has not been built in this warehouse."""


class Warehouse:
    """Tables stored under ``<folder>/tables`` and registered in the given or current database.

    Catalog entries whose data is stored elsewhere are not part of this warehouse.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.location = self._files.absolute(folder)
        self._tables = f"{self.location}/tables"
        self._database = _quote_identifier(database or spark.catalog.currentDatabase())
        if database:
            escaped_path = self._tables.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION '{escaped_path}'"
            )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{self._database}.{_quote_identifier(name)}"

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with ``df`` and return the table."""
        df.write.saveAsTable(
            self.qualified(name),
            format="parquet",
            mode="overwrite",
            path=f"{self._tables}/{name}",
        )
        return self.spark.table(self.qualified(name))

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view defined by ``query`` and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Return the named table or view from this warehouse.

        Without a persistent metastore, catalog entries are lost between sessions, so a fully
        written table is re-registered. If the name is registered to another warehouse, the files
        are read directly.
        """
        is_registered = self.spark.catalog.tableExists(self.qualified(name))
        if is_registered and self._kind_if_own(name):
            return self.spark.table(self.qualified(name))
        location = f"{self._tables}/{name}"
        if not self._files.is_complete(location):
            reason = (
                "belongs to another folder"
                if is_registered
                else "is not in the catalog"
            )
            raise MissingTableError(f"table {name} {reason}, and is not at {location}")
        if is_registered:
            return self.spark.read.parquet(location)
        return self.spark.catalog.createTable(self.qualified(name), location, "parquet")

    def export(self, name: str, target: str | None = None) -> DataFrame:
        """Export a table or view as Parquet and return the exported data.

        Overwrites ``target``, which defaults to ``<folder>/exports/<name>``.
        """
        if target:
            return export_parquet(self.table(name), target)
        return overwrite_parquet(self.table(name), f"{self.location}/exports/{name}")

    def contents(self) -> dict[str, str]:
        """Map each name in the warehouse to 'table' or 'view', regardless of who created it."""
        entries = self.spark.sql(f"SHOW TABLES IN {self._database}").collect()
        kinds = {
            row.tableName: self._kind_if_own(row.tableName)
            for row in entries
            if not row[2]
        }
        for name in self._files.children(self._tables):
            if self._files.is_complete(f"{self._tables}/{name}"):
                kinds[name.lower()] = "table"
        return {name: kind for name, kind in sorted(kinds.items()) if kind}

    def _kind_if_own(self, name: str) -> str | None:
        """Return 'table' or 'view' if the catalog entry's data is in this warehouse, else None."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        if metadata["Type"] != "VIEW":
            return (
                "table"
                if self._files.contains(self._tables, metadata["Location"])
                else None
            )
        try:
            input_files = self.spark.table(self.qualified(name)).inputFiles()
        except AnalysisException:
            # A view whose underlying tables were dropped does not belong to any warehouse.
            return None
        return (
            "view"
            if all(self._files.contains(self._tables, uri) for uri in input_files)
            else None
        )


def _quote_identifier(name: str) -> str:
    if not (name.isascii() and name.replace("_", "").isalnum()):
        raise ValueError(f"{name!r} is not a valid table or database name")
    return f"`{name}`"
