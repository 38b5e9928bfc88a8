"""Weather sources: JSON documents of parallel daily arrays, and flat untyped revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.weather import (
    flatten_documents,
    inspect_documents,
    cast_flat_weather,
    with_readable_flag,
)
from rainfare.schemas import WEATHER_DAYS
from rainfare.sources.inputs import open_inputs
from rainfare.storage.files import overwrite_parquet
from rainfare.storage.layout import OutputLayout
from rainfare.storage.scratch import materialize, resolve_output_folder

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class WeatherFileError(ValueError):
    """A weather file is malformed, for example truncated JSON or an API error response."""


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one row of ``file_path`` and ``json_text``; supports multiline JSON."""
    json_text = F.ltrim("value", F.lit(_BYTE_ORDER_MARK)).alias("json_text")
    return spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", json_text
    )


def require_readable(files_df: DataFrame) -> None:
    """Raise ``WeatherFileError`` for an unreadable file, so its days are not mistaken for dry."""
    first_unreadable_path = F.min(F.when(~F.col("readable"), F.col("file_path")))
    if path := with_readable_flag(files_df).agg(first_unreadable_path).first()[0]:
        raise WeatherFileError(
            f"{path} gives no weather: it is no whole document of daily lists"
        )


def quarantine_unusable_documents(docs: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each document's status; quarantine those that yield no rows, with their raw JSON."""
    is_unusable = ~F.col("yields_rows")
    inspected_df = inspect_documents(docs).withColumn(
        "json_text", F.when(is_unusable, F.col("json_text"))
    )
    status_df = materialize(inspected_df)
    overwrite_parquet(
        status_df.filter(is_unusable).drop("yields_rows"), quarantine_path
    )
    return status_df.drop("json_text", "yields_rows")


def flatten_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw weather documents into typed daily rows, one per array position."""
    entries = flatten_documents(open_inputs(spark, data_dir).weather_docs)
    return entries.select(
        "doc_id", "entry_no", "site_id", "date_text", *WEATHER_DAYS.names
    )


def validate_weather_docs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of every weather document and quarantine those that yield no rows."""
    docs = open_inputs(spark, data_dir).weather_docs
    quarantine_path = OutputLayout(resolve_output_folder(spark, output_dir)).quarantine(
        "weather_docs"
    )
    return quarantine_unusable_documents(docs, quarantine_path).select(
        "doc_id", "site_id", "status", "entry_count"
    )


def prepare_flat_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the flat weather revisions to date and numeric types; invalid values become null."""
    typed_df = cast_flat_weather(
        open_inputs(spark, data_dir).weather_updates, "date_text"
    )
    return typed_df.select("update_id", *WEATHER_DAYS.names)
