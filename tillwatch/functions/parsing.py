"""Strict parsers for numeric, date and time strings. Invalid input returns null.

Spark's casts alone are too lenient: they trim whitespace and accept `NaN`, `1d` or `2025-3`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer that fits in `data_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse a finite number as a double. Exponents are allowed; thousands separators are not."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def calendar_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def clock_hour(text: Column) -> Column:
    """Extract the hour from a valid H:m:s time, with one or two digits per component."""
    return F.regexp_extract(text, _TIME_PATTERN, 1).try_cast("int")


def leading_hour(text: Column) -> Column:
    """Parse the integer before the first colon, ignoring the rest and clamping to the 32-bit range."""
    digits = F.substring_index(text, ":", 1)
    clamped_value = F.when(digits.contains("-"), -(2**31)).otherwise(2**31 - 1)
    return F.coalesce(
        digits.try_cast("int"),
        F.when(F.trim(digits).rlike(_INTEGER_PATTERN), clamped_value),
    )
