"""Parse untyped trip uploads and validate them against the schema.

A value is missing if it is null, empty or 'NaN', and invalid if it is present but does not match
its column's format. Rows with the same ``record_id`` are duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.numbers import total
from rainfare.functions.text import is_blank, parse_decimal, parse_integer, parse_time
from rainfare.operators.frames import unpivot_by_label
from rainfare.schemas import DROPOFF, PICKUP
from rainfare.sources.inputs import open_inputs

ENVELOPE_COLUMNS = ("record_id", "batch_id", "received_at")
UPLOAD_PARSERS = {
    "vendorid": parse_integer,
    PICKUP: parse_time,
    DROPOFF: parse_time,
    "passenger_count": parse_decimal,
    "trip_distance": parse_decimal,
    "pulocationid": parse_integer,
    "fare_amount": parse_decimal,
    "total_amount": parse_decimal,
}


def _with_typed_values(uploads: DataFrame) -> DataFrame:
    """Add ``typed_<column>`` and ``invalid_<column>`` for each declared column."""
    typed_df = uploads.withColumns(
        {f"typed_{n}": parse(n) for n, parse in UPLOAD_PARSERS.items()}
    )
    return typed_df.withColumns(
        {
            f"invalid_{n}": F.col(f"typed_{n}").isNull() & ~is_blank(n)
            for n in UPLOAD_PARSERS
        }
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into typed columns, keeping the raw strings in ``original``.

    Missing and invalid values become null. ``bad_columns`` lists the invalid columns in
    alphabetical order, and is null if there are none.
    """
    invalid_names = [
        F.when(F.col(f"invalid_{name}"), name) for name in sorted(UPLOAD_PARSERS)
    ]
    typed_df = _with_typed_values(uploads).select(
        *ENVELOPE_COLUMNS,
        *[F.col(f"typed_{name}").alias(name) for name in UPLOAD_PARSERS],
        F.concat_ws(",", *invalid_names).alias("bad_columns"),
        F.struct(*UPLOAD_PARSERS).alias("original"),
    )
    return typed_df.replace("", None, "bad_columns")


def check_upload_schema(uploads: DataFrame) -> DataFrame:
    """Count valid, missing and invalid records, and affected batches, per declared column."""
    flags = [
        f"{state}_{name}" for name in UPLOAD_PARSERS for state in ("missing", "invalid")
    ]
    records = (
        _with_typed_values(uploads)
        .withColumns({f"missing_{name}": is_blank(name) for name in UPLOAD_PARSERS})
        .select("record_id", "batch_id", *flags)
        .distinct()
    )
    batch_counts = records.groupBy("batch_id").agg(
        F.count("*").alias("records"), *[F.count_if(flag).alias(flag) for flag in flags]
    )

    def build_metrics(name: str) -> dict:
        missing = F.col(f"missing_{name}")
        invalid = F.col(f"invalid_{name}")
        return {
            "valid_count": total(F.col("records") - missing - invalid),
            "missing_count": total(missing),
            "invalid_count": total(invalid),
            "absent_batches": F.count_if(missing == F.col("records")),
            "invalid_batches": F.count_if(invalid > 0),
        }

    return batch_counts.agg(
        unpivot_by_label("column_name", {n: build_metrics(n) for n in UPLOAD_PARSERS})
    )


def upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column schema validation metrics for the untyped uploads."""
    return check_upload_schema(open_inputs(spark, data_dir).trip_uploads)
