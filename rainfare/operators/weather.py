"""Parse weather documents and flat weather records into typed daily rows.

A document is a JSON object whose ``daily`` object contains four parallel arrays.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.text import ANY_DECIMAL, matches, parse_date, parse_decimal
from rainfare.schemas import WEATHER_DAYS, WEATHER_MEASURES

# Maps output column names to the source array fields in the weather archive.
DAILY_ARRAY_FIELDS = {
    "date_text": "time",
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precip": "precipitation_sum",
}

# Columns that order readings for the same site and day from earliest to latest.
FETCH_ORDER = ("fetched_at", "doc_id", "entry_no")

_NUMERIC_ARRAYS_DDL = ", ".join(
    f"{DAILY_ARRAY_FIELDS[name]}: array<double>" for name in WEATHER_MEASURES
)
# The dates are declared as a variant because from_json would coerce any value to a string.
_TYPED_DAILY_SCHEMA = f"struct<time: variant, {_NUMERIC_ARRAYS_DDL}>"
_VARIANT_DAILY_SCHEMA = (
    f"struct<{', '.join(f'{name}: variant' for name in DAILY_ARRAY_FIELDS.values())}>"
)
_STRING_ARRAY_TYPES = ("ARRAY<STRING>", "ARRAY<VOID>", "VOID")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _with_parsed_document(
    df: DataFrame, json_text: Column, daily_schema: str
) -> DataFrame:
    """Add ``document``, which is null unless the text is exactly one JSON object of the schema.

    ``from_json`` stops reading after the first value. Wrapping the text in an envelope forces it
    to read trailing content too, which invalidates the document. The envelope's key and closing
    element contain a random sentinel, so no input can close the envelope early or open another.
    """
    sentinel = f"seal_{uuid.uuid4().hex}"
    schema = f"{sentinel} array<struct<daily: {daily_schema}, {sentinel}: boolean>>, corrupt string"
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), json_text, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    parsed_df = df.withColumn(
        "document", F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    )
    elements = F.col("document")[sentinel]
    is_valid = (
        F.col("document.corrupt").isNull()
        & (F.size(elements) == 2)
        & F.get(elements, 1)[sentinel]
    )
    return parsed_df.withColumn("document", F.when(is_valid, F.get(elements, 0)))


def _zip_arrays(arrays: dict[str, Column]) -> Column:
    """Zip arrays into an array of structs, padded to the longest. Null arrays count as empty."""
    return F.arrays_zip(
        *[F.coalesce(v, F.array()).alias(name) for name, v in arrays.items()]
    )


def _typed_entries() -> Column:
    """Return the daily entries of a ``document`` parsed with ``_TYPED_DAILY_SCHEMA``."""
    arrays = {
        name: F.col("document.daily")[source]
        for name, source in DAILY_ARRAY_FIELDS.items()
    }
    dates = arrays["date_text"]
    arrays["date_text"] = dates.try_cast("array<string>")
    dates_are_strings = dates.isNull() | F.schema_of_variant(dates).isin(
        *_STRING_ARRAY_TYPES
    )
    return F.when(dates_are_strings, _zip_arrays(arrays))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Explode each ``json_text`` document into one row per array position, keeping other columns.

    Shorter arrays are padded with nulls, and an invalid date only leaves ``weather_date`` null.
    Documents that are malformed or do not match the schema produce no rows.
    """
    passthrough_columns = docs.drop("json_text").columns
    parsed_df = _with_parsed_document(docs, F.col("json_text"), _TYPED_DAILY_SCHEMA)
    entries = parsed_df.select(
        *passthrough_columns, F.posexplode(_typed_entries()).alias("position", "entry")
    )
    return entries.select(
        *passthrough_columns,
        (F.col("position") + 1).alias("entry_no"),
        "entry.date_text",
        parse_date("entry.date_text").alias("weather_date"),
        *[f"entry.{name}" for name in WEATHER_MEASURES],
    )


def with_readable_flag(docs: DataFrame) -> DataFrame:
    """Add ``readable``, true if the text is a valid document with daily arrays, even empty ones."""
    is_readable = F.col("document.daily").isNotNull() & _typed_entries().isNotNull()
    parsed_df = _with_parsed_document(docs, F.col("json_text"), _TYPED_DAILY_SCHEMA)
    return parsed_df.select(*docs.columns, is_readable.alias("readable"))


def inspect_documents(docs: DataFrame) -> DataFrame:
    """Validate each document, adding ``status``, ``entry_count`` and ``yields_rows``.

    The status is the first failed check: unreadable, no_daily, empty, uneven, bad_date,
    repeated_date or missing_values; otherwise it is ok. ``yields_rows`` is true if flattening the
    document produces any rows.
    """
    daily = F.col("document.daily")

    def get_daily_field(name: str, data_type: str) -> Column:
        return F.try_variant_get(daily[DAILY_ARRAY_FIELDS[name]], "$", data_type)

    def get_array_length(name: str) -> Column:
        return F.coalesce(
            F.array_size(get_daily_field(name, "array<variant>")), F.lit(0)
        )

    measures_json = F.concat(
        *[F.to_json(get_daily_field(name, "variant")) for name in WEATHER_MEASURES]
    )
    profiled_df = _with_parsed_document(
        docs, F.col("json_text"), _VARIANT_DAILY_SCHEMA
    ).select(
        *docs.columns,
        daily.isNotNull().alias("has_daily"),
        F.array(*[get_array_length(name) for name in DAILY_ARRAY_FIELDS]).alias(
            "lengths"
        ),
        F.transform(get_daily_field("date_text", "array<string>"), parse_date).alias(
            "dates"
        ),
        matches(measures_json, r"(?:\[[-+0-9.eE,]*+\])*").alias("only_numbers"),
    )
    # Parsing ``daily`` as a string accepts any value, so this fails only for invalid JSON.
    profiled_df = _with_parsed_document(
        profiled_df, F.when(~F.col("has_daily"), F.col("json_text")), "string"
    )
    max_length = F.array_max("lengths")
    status = (
        F.when(~F.col("has_daily") & F.col("document").isNull(), "unreadable")
        .when(~F.col("has_daily"), "no_daily")
        .when(max_length == 0, "empty")
        .when(F.array_min("lengths") < max_length, "uneven")
        .when(F.size(F.array_compact("dates")) < max_length, "bad_date")
        .when(F.size(F.array_distinct("dates")) < max_length, "repeated_date")
        .when(~F.col("only_numbers"), "missing_values")
        .otherwise("ok")
    )
    status_df = profiled_df.select(
        *docs.columns, status.alias("status"), max_length.alias("entry_count")
    )
    is_ok = F.col("status") == "ok"
    reparsed_df = _with_parsed_document(
        status_df, F.when(~is_ok, F.col("json_text")), _TYPED_DAILY_SCHEMA
    )
    has_entries = F.coalesce(F.array_size(_typed_entries()), F.lit(0)) > 0
    return reparsed_df.select(
        *status_df.columns, (is_ok | has_entries).alias("yields_rows")
    )


def cast_flat_weather(df: DataFrame, date_column: str) -> DataFrame:
    """Add ``weather_date`` and cast the measures to double. Invalid values become null."""
    string_columns = {
        name.lower() for name, data_type in df.dtypes if data_type == "string"
    }

    def cast_measure(name: str) -> Column:
        if name not in string_columns:
            return F.col(name).cast("double")
        number = parse_decimal(name, ANY_DECIMAL)
        return F.when(F.abs(number) < float("inf"), number)

    date = (
        parse_date(date_column)
        if date_column in string_columns
        else F.to_date(date_column)
    )
    return df.withColumns(
        {"weather_date": date, **{n: cast_measure(n) for n in WEATHER_MEASURES}}
    )


def prepare_weather(weather: DataFrame) -> DataFrame:
    """Normalize any supported weather format into typed daily rows for joining.

    Supports documents in ``json_text``, parsed documents with a ``daily`` struct, and flat rows
    with a ``date`` column.
    """
    if "json_text" in weather.columns:
        typed_df = flatten_documents(weather)
    elif "daily" in weather.columns:
        arrays = {
            name: F.col("daily")[source] for name, source in DAILY_ARRAY_FIELDS.items()
        }
        typed_df = cast_flat_weather(
            weather.select(F.inline(_zip_arrays(arrays))), "date_text"
        )
    else:
        typed_df = cast_flat_weather(weather, "date")
    return typed_df.select(*WEATHER_DAYS.names)
