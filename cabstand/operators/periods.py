"""Time range filters with partition pruning.

Spark does not derive a partition filter from a timestamp predicate. These filters add one when the table has
a matching date or month column (``pickup_date``, ``pickup_month``, ``dropoff_date``).
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.functions.times import timestamp_ntz_literal


def filter_time_range(
    df: DataFrame, column: str, start: datetime, end: datetime = datetime.max
) -> DataFrame:
    """Return the rows where ``column`` is between ``start`` and ``end``, inclusive."""
    df = df.filter(
        col(column).between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )
    prefix = column.removesuffix("_datetime").rpartition("_")[2]
    lower_bounds = {
        f"{prefix}_date": start.date(),
        f"{prefix}_month": start.date().replace(day=1),
    }
    for partition_column, lower_bound in lower_bounds.items():
        if partition_column in df.columns:
            df = df.filter(
                f"{partition_column} BETWEEN DATE '{lower_bound}' AND DATE '{end.date()}'"
            )
    return df


def filter_date_range(
    df: DataFrame, column: str, start: date, end: date = date.max
) -> DataFrame:
    """Return the rows where ``column`` falls on a date from ``start`` to ``end``, including the entire end date."""
    return filter_time_range(
        df, column, datetime.combine(start, time.min), datetime.combine(end, time.max)
    )
