"""Numeric expressions that treat NaN as a missing value and never divide by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

# Approximate relative error in sums of doubles caused by differences in summation order.
FLOAT_TOLERANCE = 1e-12


def is_positive(name: str) -> Column:
    """Check whether a double is positive, excluding NaN, which Spark sorts above every number."""
    value = F.col(name)
    return value.isNotNull() & (value > 0) & ~F.isnan(value)


def zero_if_missing(name: str) -> Column:
    """Replace null and NaN with 0 in a double column."""
    return F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0))


def has_value(field: StructField) -> Column:
    """Check whether a column of any type is neither null nor NaN."""
    value = F.col(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, or return 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def exceeds_with_tolerance(value: Column, limit: Column) -> Column:
    """Check whether ``value`` exceeds a computed ``limit`` by more than floating-point error."""
    return value - limit > F.greatest(F.abs(value), F.abs(limit)) * FLOAT_TOLERANCE
