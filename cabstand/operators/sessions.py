"""Gap-based sessionization of batch event data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag

from cabstand.functions.times import time_bucket


def sessionize(
    events_df: DataFrame, keys: Sequence[str], time_column: str, gap_seconds: int
) -> DataFrame:
    """Return one row per key and session, with its ``first_time``, ``last_time`` and number of ``events``.

    A session ends when consecutive events are more than ``gap_seconds`` apart. All events in a time bucket
    of that width belong to the same session, so events are pre-aggregated per bucket. The window over a
    key's buckets then scales with the time range rather than with event volume.
    """
    buckets_df = (
        events_df.filter(col(time_column).isNotNull())
        .groupBy(*keys, time_bucket(time_column, gap_seconds).alias("slot"))
        .agg(
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            count("*").alias("events"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    is_new_session = expr(
        f"first_time - previous_time > INTERVAL {gap_seconds:d} SECOND"
    )
    return (
        buckets_df.withColumn("previous_time", lag("last_time").over(window))
        .withColumn(
            "session",
            count_if(is_new_session).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
