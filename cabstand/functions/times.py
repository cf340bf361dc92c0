"""Calendar and duration expressions for TIMESTAMP_NTZ columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` first convert their input to the session time zone, which
shifts values around DST transitions. These expressions avoid that by using only subtraction and casts.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, unix_micros

from cabstand.functions.names import quote_identifier

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_of(column: str) -> Column:
    """Return the date part of a timestamp."""
    return expr(f"CAST({quote_identifier(column)} AS DATE)")


def month_start(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return expr(f"trunc(CAST({quote_identifier(column)} AS DATE), 'MONTH')")


def calendar_part(column: str, part: str) -> Column:
    """Extract ``year``, ``quarter``, ``month``, ``dayofweek_iso`` or ``hour`` from a timestamp as a bigint."""
    return expr(f"CAST(extract({part} FROM {quote_identifier(column)}) AS BIGINT)")


def format_timestamp_micros(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return expr(
        f"rpad(substring_index(CAST({quote_identifier(column)} AS STRING) || '.', '.', 2), 26, '0')"
    )


def _elapsed(start: str, end: str, unit: str) -> Column:
    return expr(f"({end} - {start}) DIV {unit}")


def microseconds_between(start: str, end: str) -> Column:
    """Return the signed difference in microseconds."""
    return _elapsed(quote_identifier(start), quote_identifier(end), _MICROSECOND)


def seconds_between(start: str, end: str) -> Column:
    """Return the signed difference in seconds, truncated toward zero."""
    return _elapsed(quote_identifier(start), quote_identifier(end), "INTERVAL 1 SECOND")


def hours_between(start: str, end: str) -> Column:
    """Return the signed difference in hours, truncated toward zero."""
    return _elapsed(quote_identifier(start), quote_identifier(end), "INTERVAL 1 HOUR")


def time_bucket(column: str, seconds: int) -> Column:
    """Return a timestamp's bucket index, using fixed-width buckets of ``seconds`` starting at 0001-01-01."""
    return _elapsed(
        _MIN_TIMESTAMP, quote_identifier(column), f"INTERVAL {seconds:d} SECOND"
    )


def minute_boundaries(start: str, end: str) -> Column:
    """Return the signed number of minute boundaries crossed. For example, 00:00:59 to 00:01:00 is 1."""
    return time_bucket(end, 60) - time_bucket(start, 60)


def ntz_to_instant(column: str) -> Column:
    """Interpret a TIMESTAMP_NTZ as a UTC instant, since watermarks and event-time windows require an instant."""
    return timestamp_micros(_elapsed(_EPOCH, quote_identifier(column), _MICROSECOND))


def instant_to_ntz(column: str) -> Column:
    """Invert ``ntz_to_instant``. ``column`` may reference a struct field, such as ``window.start``."""
    return expr(_EPOCH) + unix_micros(column) * expr(_MICROSECOND)
