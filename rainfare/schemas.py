"""Input and output schemas. Timestamps are local wall-clock times without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + struct_of(**columns).fields)


TRIPS = struct_of(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    transit_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    source_month=DATE,
)

PROCESSED_TRIPS = extend_schema(
    TRIPS,
    trip_duration_minutes=DOUBLE,
    pickup_hour=INT,
    pickup_day_of_week=INT,
    pickup_month=INT,
    avg_speed_mph=DOUBLE,
    fare_per_mile=DOUBLE,
    pickup_borough=STRING,
    pickup_date=DATE,
    temp_max=DOUBLE,
    temp_min=DOUBLE,
    precip=DOUBLE,
)

DAILY_AGGREGATIONS = struct_of(
    pickup_date=TIMESTAMP_NTZ,
    pickup_borough=STRING,
    trip_count=BIGINT,
    avg_distance=DOUBLE,
    avg_fare=DOUBLE,
    daily_revenue=DOUBLE,
    avg_duration=DOUBLE,
    avg_temp_max=DOUBLE,
    avg_precip=DOUBLE,
)

HOURLY_PATTERNS = struct_of(
    pickup_hour=INT,
    pickup_day_of_week=INT,
    trip_count=BIGINT,
    avg_fare=DOUBLE,
    fare_stddev=DOUBLE,
)

VENDOR_PERFORMANCE = struct_of(
    vendorid=BIGINT,
    total_trips=BIGINT,
    avg_distance=DOUBLE,
    avg_fare=DOUBLE,
    total_revenue=DOUBLE,
)

TRIP_REISSUES = extend_schema(TRIPS, revision=INT)

TRIP_UPLOADS = struct_of(
    record_id=BIGINT,
    batch_id=BIGINT,
    received_at=TIMESTAMP_NTZ,
    vendorid=STRING,
    tpep_pickup_datetime=STRING,
    tpep_dropoff_datetime=STRING,
    passenger_count=STRING,
    trip_distance=STRING,
    pulocationid=STRING,
    fare_amount=STRING,
    total_amount=STRING,
)

ZONES = struct_of(
    locationid=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
)

ZONE_CSV_LINES = struct_of(
    line_id=BIGINT, edition_date=DATE, line_no=INT, line_text=STRING
)

WEATHER_DAYS = struct_of(
    weather_date=DATE, temp_max=DOUBLE, temp_min=DOUBLE, precip=DOUBLE
)

RAW_WEATHER = struct_of(date=STRING, temp_max=DOUBLE, temp_min=DOUBLE, precip=DOUBLE)

WEATHER_UPDATES = struct_of(
    update_id=BIGINT,
    issued_at=TIMESTAMP_NTZ,
    date_text=STRING,
    temp_max=STRING,
    temp_min=STRING,
    precip=STRING,
)

WEATHER_DOCS = struct_of(
    doc_id=BIGINT, site_id=BIGINT, fetched_at=TIMESTAMP_NTZ, json_text=STRING
)

PRICE_QUOTES = struct_of(
    quote_id=BIGINT,
    quoted_at=TIMESTAMP_NTZ,
    pulocationid=BIGINT,
    base_fare=DOUBLE,
    multiplier=DOUBLE,
    booked=BOOLEAN,
)

ZONE_DISTANCES = struct_of(
    distance_id=BIGINT, from_zone=BIGINT, to_zone=BIGINT, road_miles=DOUBLE
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("pulocationid", "dolocationid")
WEATHER_MEASURES = ("temp_max", "temp_min", "precip")
