"""Building small inputs. All rows are made up for the tests."""

import datetime as dt
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainfare import schemas

NAN = float("nan")

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS,
    "trip_reissues": schemas.TRIP_REISSUES,
    "trip_uploads": schemas.TRIP_UPLOADS,
    "zones": schemas.ZONES,
    "zone_csv_lines": schemas.ZONE_CSV_LINES,
    "weather_days": schemas.WEATHER_DAYS,
    "weather_updates": schemas.WEATHER_UPDATES,
    "weather_docs": schemas.WEATHER_DOCS,
    "price_quotes": schemas.PRICE_QUOTES,
    "zone_distances": schemas.ZONE_DISTANCES,
}

parse_datetime = dt.datetime.fromisoformat
parse_date = dt.date.fromisoformat


def trip(
    pickup: str | dt.datetime | None = "2023-03-01 08:00", minutes: float = 10, **values
):
    """Build a valid trip record with optional column overrides."""
    start = parse_datetime(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start and start + dt.timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "source_month": parse_date("2023-03-01"),
        **values,
    }


def make_upload_record(record_id: int, **values):
    """Build a valid upload record with optional column overrides."""
    return {
        "record_id": record_id,
        "batch_id": 1,
        "received_at": parse_datetime("2023-03-02 06:00"),
        "vendorid": "1",
        "tpep_pickup_datetime": "2023-03-01 08:00:00",
        "tpep_dropoff_datetime": "2023-03-01 08:10:00",
        "passenger_count": "1",
        "trip_distance": "2.5",
        "pulocationid": "7",
        "fare_amount": "10.00",
        "total_amount": "12.00",
        **values,
    }


def make_weather_json(time, precip=None, **overrides) -> str:
    """Build multi-line weather JSON; temperature lists default to the length of ``time``."""
    num_days = len(time) if isinstance(time, list) else 0
    daily = {
        "time": time,
        "temperature_2m_max": [9.5] * num_days,
        "temperature_2m_min": [-1] * num_days,
        "precipitation_sum": [0.0] * num_days if precip is None else precip,
        **overrides,
    }
    return json.dumps({"latitude": 1.5, "daily": daily}, indent=2)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(
    path: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path, write_statistics=False)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder``; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )
