"""Expressions for parsing a transaction CSV line into fields, typed values and error flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions import parsing
from tillwatch.functions.conditions import any_of
from tillwatch.schema import MONEY_COLUMNS, TRANSACTION_COLUMNS

HEADER = ",".join(TRANSACTION_COLUMNS)
PARSE_ERRORS = ("short", "long", "bad_number")

# Quotes are escaped by doubling, so backslashes are literal. An unclosed quote extends to the end of the line.
_WITHIN_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_WITHIN_QUOTES}"?)?[^,]*+)'


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_WITHIN_QUOTES})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def fields(line: Column) -> Column:
    """Split a CSV line into an array of string fields.

    Spark's CSV parser would fail on very wide lines and truncate any line at the character U+FFFF.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _extract_transaction_fields(line_fields: Column) -> dict[str, Column]:
    """Map transaction column names to fields by position. Empty and missing fields become null."""
    return {
        name: F.nullif(F.get(line_fields, index), F.lit(""))
        for index, name in enumerate(TRANSACTION_COLUMNS)
    }


def _numbers(raw_values: dict[str, Column]) -> dict[str, Column]:
    return {
        "customer_id": parsing.parse_integer(raw_values["customer_id"], "bigint"),
        "is_fraud": parsing.parse_integer(raw_values["is_fraud"], "int"),
    } | {name: parsing.decimal_number(raw_values[name]) for name in MONEY_COLUMNS}


def values(line_fields: Column) -> list[Column]:
    """Convert the output of `fields` to typed transaction columns. Invalid numbers become null."""
    raw_values = _extract_transaction_fields(line_fields)
    return [
        value.alias(name) for name, value in (raw_values | _numbers(raw_values)).items()
    ]


def parse_error_flags(line_fields: Column) -> dict[str, Column]:
    """Return a boolean column for each of the `PARSE_ERRORS`, given the output of `fields`."""
    raw_values = _extract_transaction_fields(line_fields)
    return {
        "short": F.size(line_fields) < len(TRANSACTION_COLUMNS),
        "long": F.size(line_fields) > len(TRANSACTION_COLUMNS),
        "bad_number": any_of(
            raw_values[name].isNotNull() & value.isNull()
            for name, value in _numbers(raw_values).items()
        ),
    }
