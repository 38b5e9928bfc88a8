"""Read monthly Parquet trip files into one declared schema, handling schema drift.

Every file is validated, whether it is named directly, matched by a glob or found in a directory.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rainfare.operators.cleaning import ZERO_FILL_COLUMNS
from rainfare.schemas import DROPOFF, PICKUP, PROCESSED_TRIPS, TRIPS
from rainfare.session import limit_trip_task_size
from rainfare.storage.footers import (
    exact_path,
    read_file_schemas,
    list_files,
    total_bytes,
)

# Columns required for cleaning and joins.
REQUIRED_COLUMNS = (*ZERO_FILL_COLUMNS, PICKUP, DROPOFF, "pulocationid")
# Maps alternative source column names to their declared names.
COLUMN_ALIASES = {"mta_tax": "transit_tax"}

_TYPE_FAMILIES = (NumericType, (TimestampType, TimestampNTZType), DateType, StringType)
# Matches yyyy-MM in the file name, or else its directory name, but not inside a generated ID.
_PATH_MONTH_PATTERN = (
    r".*(?<![0-9])([12][0-9]{3}-(?:0[1-9]|1[0-2]))(?![0-9a-f])[^/]*(?:/[^/]*)?$"
)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DeliveryError(ValueError):
    """Raised when a source file is missing or cannot be read as trips."""


@dataclass(frozen=True)
class ReadOptions:
    """Options for handling undeclared columns and time zones when reading trip files."""

    keep_undeclared: bool = False
    """Whether to append undeclared columns, filled with null for files that lack them."""
    time_zone: str = "UTC"
    """Time zone for converting instants to local timestamps; UTC keeps the stored values."""


@dataclass(frozen=True)
class Delivery:
    """A source trip file and its differences from the declared schema."""

    path: str
    schema: StructType

    @cached_property
    def fields(self) -> dict[str, StructField]:
        """Source fields keyed by lowercase name, with aliases resolved to declared names."""
        fields_by_name = {field.name.lower(): field for field in self.schema}
        for alias, declared_name in COLUMN_ALIASES.items():
            if alias in fields_by_name and declared_name not in fields_by_name:
                fields_by_name[declared_name] = fields_by_name.pop(alias)
        return fields_by_name

    @cached_property
    def in_path(self) -> tuple[str, ...]:
        """Declared columns available only from ``column=value`` partition directories."""
        path = self.path.lower()
        return tuple(
            n for n in TRIPS.names if n not in self.fields and f"/{n}=" in path
        )

    @property
    def absent(self) -> list[str]:
        """Declared columns missing from both the file and its partition path."""
        return [
            name for name in TRIPS.names if name not in (*self.fields, *self.in_path)
        ]

    @property
    def undeclared(self) -> list[str]:
        """Source columns that are not in the declared schema."""
        return [
            field.name for name, field in self.fields.items() if name not in TRIPS.names
        ]

    def faults(self) -> list[str]:
        """Return the file's schema validation errors."""
        errors = [
            f"lacks required column {name}"
            for name in self.absent
            if name in REQUIRED_COLUMNS
        ]
        if len(self.fields) < len(self.schema):
            errors.append("has column names that differ only in case")
        for target_field in TRIPS:
            source_field = self.fields.get(target_field.name)
            if source_field and not _is_castable(
                source_field.dataType, target_field.dataType
            ):
                errors.append(
                    f"has {source_field.name} as {source_field.dataType.simpleString()}"
                )
        return errors

    def columns(self, options: ReadOptions) -> list[Column | str]:
        """Return select expressions that apply the declared column names, order and types."""
        extra_columns = [
            _quoted_column(name) for name in self.undeclared if options.keep_undeclared
        ]
        return [
            *(self._declared(field, options.time_zone) for field in TRIPS),
            *extra_columns,
        ]

    def _declared(self, target_field: StructField, time_zone: str) -> Column | str:
        name = target_field.name
        source_field = self.fields.get(target_field.name)
        if source_field == target_field:
            return name
        if source_field:
            value = _prepare_for_cast(source_field, target_field.dataType, time_zone)
        elif name in self.in_path:
            value = F.nullif(
                _extract_from_path(f"(?i).*/{name}=([^/]*)/"),
                F.lit(_HIVE_DEFAULT_PARTITION),
            )
        else:
            value = (
                _extract_from_path(_PATH_MONTH_PATTERN)
                if name == "source_month"
                else F.lit(None)
            )
        return value.cast(target_field.dataType).alias(name)


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _extract_from_path(pattern: str) -> Column:
    return F.nullif(F.regexp_extract("_metadata.file_path", pattern, 1), F.lit(""))


def _is_castable(source_type: DataType, target_type: DataType) -> bool:
    return isinstance(source_type, NullType) or any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in _TYPE_FAMILIES
    )


def _prepare_for_cast(
    source_field: StructField, target_type: DataType, time_zone: str
) -> Column:
    """Prepare a column so its cast neither depends on the session time zone nor fails on NaN."""
    value = _quoted_column(source_field.name)
    if isinstance(source_field.dataType, TimestampType):
        since_epoch = F.unix_micros(value) * F.expr("INTERVAL '0.000001' SECOND")
        utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
        return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.when(~F.isnan(value), value)
    return value


def validate_delivery_schemas(
    spark: SparkSession, files: Sequence[str]
) -> list[Delivery]:
    """Return a ``Delivery`` per file URI, raising ``DeliveryError`` if any schema is invalid."""
    deliveries = [
        Delivery(*path_and_schema)
        for path_and_schema in read_file_schemas(spark, files).items()
    ]
    for delivery in deliveries:
        if errors := delivery.faults():
            raise DeliveryError(f"{delivery.path} {'; '.join(errors)}")
    return deliveries


def find_trip_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the file URIs at or under a path or glob; raise ``DeliveryError`` if there are none."""
    if files := list_files(spark, pattern):
        return files
    raise DeliveryError(f"no trip delivery at {pattern}")


def find_deliveries(spark: SparkSession, pattern: str) -> list[Delivery]:
    """Find and validate the trip files at or under a path or glob."""
    return validate_delivery_schemas(spark, find_trip_files(spark, pattern))


def build_schema_drift_report(
    deliveries: Sequence[Delivery],
) -> dict[str, dict[str, list[str]]]:
    """Return the missing and undeclared columns of each file, keyed by path."""
    return {
        delivery.path: {"absent": delivery.absent, "undeclared": delivery.undeclared}
        for delivery in deliveries
    }


def read_deliveries(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    options: ReadOptions,
    *extra_columns: Column,
) -> DataFrame:
    """Read one or more trip files into the declared schema and append ``extra_columns``.

    Columns are matched by name, ignoring case and position, and missing optional columns are null.
    A missing ``source_month`` is parsed from the yyyy-MM in the file or directory name. Files with
    the same schema and partition columns share one scan. Updates the session's task sizing through
    ``limit_trip_task_size``.
    """
    limit_trip_task_size(
        spark, total_bytes(spark, [delivery.path for delivery in deliveries])
    )
    deliveries_by_schema = defaultdict(list)
    for delivery in deliveries:
        deliveries_by_schema[delivery.schema.json(), delivery.in_path].append(delivery)
    if options.keep_undeclared:
        _validate_undeclared_columns(
            [group[0] for group in deliveries_by_schema.values()]
        )
    scans = [
        spark.read.schema(group[0].schema)
        .parquet(*[exact_path(delivery.path) for delivery in group])
        .select(*group[0].columns(options), *extra_columns)
        for group in deliveries_by_schema.values()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def _validate_undeclared_columns(deliveries: Sequence[Delivery]) -> None:
    """Reject undeclared columns that use reserved names or have incompatible types across files."""
    types_by_name = {}
    for delivery in deliveries:
        for name in map(str.lower, delivery.undeclared):
            data_type = delivery.fields[name].dataType
            if name in PROCESSED_TRIPS.names or name == "weather_date":
                raise DeliveryError(
                    f"{delivery.path} has {name}, a name that processing uses"
                )
            expected_type = types_by_name.setdefault(name, data_type)
            if expected_type != data_type and not all(
                isinstance(t, NumericType) for t in (expected_type, data_type)
            ):
                raise DeliveryError(
                    f"{delivery.path} has {name} in another type than others do"
                )


def read_trip_files(
    spark: SparkSession, pattern: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read all trip files at or under a path or glob using ``read_deliveries``."""
    return read_deliveries(spark, find_deliveries(spark, pattern), options)
