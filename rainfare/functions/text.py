"""Strict parsing of strings into typed values.

Spark's casts accept far more than a schema is meant to allow ('2023-1', '1d', 'Infinity'). Each
parser first validates the entire string against a regex and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_INTEGER = r"-?[0-9]{1,18}"

PLAIN_DECIMAL = _INTEGER + r"(?:\.[0-9]++)?"
UNSIGNED_DECIMAL = r"[0-9]++(?:\.[0-9]++)?"
ANY_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def matches(text: Column, form: str) -> Column:
    """Check whether ``text`` fully matches ``form``. Unlike ``$``, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{form})\z")


def is_blank(name: str) -> Column:
    """Check whether a string column is null, or is empty or 'NaN' after trimming."""
    return F.col(name).isNull() | F.trim(name).isin("", "NaN")


def _parse(value: Column | str, form: str, data_type: str) -> Column:
    text = F.trim(value)
    return F.when(matches(text, form), text.try_cast(data_type))


def parse_date(value: Column | str) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _parse(value, _DATE, "date")


def parse_time(value: Column | str) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format as ``TIMESTAMP_NTZ``."""
    return _parse(value, _TIME, "timestamp_ntz")


def parse_integer(value: Column | str) -> Column:
    """Parse an integer of up to 18 ASCII digits with an optional minus sign."""
    return _parse(value, _INTEGER, "long")


def parse_decimal(value: Column | str, form: str = PLAIN_DECIMAL) -> Column:
    """Parse an ASCII decimal as a double, using one of the patterns above as ``form``."""
    return _parse(value, form, "double")
