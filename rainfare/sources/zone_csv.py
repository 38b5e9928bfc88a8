"""Read the zone lookup from CSV files or from raw CSV lines of multiple editions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.text import matches
from rainfare.schemas import ZONES
from rainfare.sources.inputs import open_inputs

_CSV_OPTIONS = {"quote": '"', "escape": '"'}
_ID_PATTERN = r"[0-9]{1,18}"
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
# Spark's CSV parser accepts stray quotes and signed or padded ids, so validate the format too.
_WELL_FORMED_LINE_PATTERN = (
    rf'(?:{_ID_PATTERN}|"{_ID_PATTERN}")(?:,(?:{_FIELD_PATTERN})){{3}}'
)


def read_zone_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header line. Only unquoted empty fields are read as null."""
    return spark.read.csv(
        path, ZONES, header=True, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") != 1) & (F.trim("line_text") != ""))


def _parse_csv_fields(text: Column) -> Column:
    return F.from_csv(text, ZONES.simpleString(), _CSV_OPTIONS).alias("fields")


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header, non-blank line into a typed row; malformed lines get null fields."""
    well_formed = matches(F.col("line_text"), _WELL_FORMED_LINE_PATTERN)
    parsed_df = _filter_data_lines(lines).select(
        "line_id",
        "edition_date",
        well_formed.alias("well_formed"),
        _parse_csv_fields(F.when(well_formed, F.col("line_text"))),
    )
    return parsed_df.select("line_id", "edition_date", "well_formed", "fields.*")


def get_latest_edition(lines: DataFrame) -> DataFrame:
    """Return the latest edition without cleaning: one permissively parsed row per data line."""
    latest_date_df = lines.agg(F.max("edition_date").alias("edition_date"))
    latest_lines = _filter_data_lines(lines).join(
        latest_date_df, "edition_date", "left_semi"
    )
    return latest_lines.select(_parse_csv_fields(F.col("line_text"))).select("fields.*")


def with_id_line_count(parsed_df: DataFrame) -> DataFrame:
    """Add the line count per edition and id; duplicate ids would fan out a join with trips."""
    join_keys = ["edition_date", "locationid"]
    counts = parsed_df.groupBy(*join_keys).agg(F.count("*").alias("id_line_count"))
    return parsed_df.join(counts, join_keys, "left").select(
        *parsed_df.columns, "id_line_count"
    )


def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup's CSV editions as typed rows, flagging malformed lines and duplicate ids."""
    return with_id_line_count(
        parse_zone_lines(open_inputs(spark, data_dir).zone_csv_lines)
    )
