"""Strict parsing of strings into numbers and timestamps.

Spark's casts are permissive: they accept ``2020-1-5`` as a timestamp and ``1e3`` or ``7d`` as a number. These
expressions validate the format first, and return null for malformed or out-of-range values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from cabstand.functions.names import quote_identifier

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

_PATTERN_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    column_sql = quote_identifier(column)
    return expr(
        rf"CASE WHEN {column_sql} RLIKE r'\A{pattern}\z' THEN try_cast({column_sql} AS {data_type}) END"
    )


def parse_text(column: str, data_type: str) -> Column:
    """Parse a plain integer, plain decimal or valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``data_type``."""
    if data_type == "string":
        return expr(quote_identifier(column))
    return _cast_if_matches(
        column, _PATTERN_BY_TYPE[data_type.partition("(")[0]], data_type
    )


def parse_id(column: str) -> Column:
    """Parse a string id as a bigint: ``' 42 '`` and ``'042'`` become 42, and ``'42.0'`` becomes null."""
    return _cast_if_matches(column, rf"\s*+{_INTEGER_PATTERN}\s*+", "bigint")


def parse_number_lenient(column: str, data_type: str = "double") -> Column:
    """Parse a number, allowing surrounding whitespace and scientific notation."""
    return _cast_if_matches(
        column, rf"\s*+{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?\s*+", data_type
    )


def parse_integer_lenient(column: str) -> Column:
    """Parse a whole number in any numeric format, including ``'42.0'``, as a bigint."""
    number = parse_number_lenient(column, "decimal(38,18)")
    return coalesce(parse_id(column), when(number % 1 == 0, number.try_cast("bigint")))
