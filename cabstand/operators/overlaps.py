"""Peak concurrency of overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, first, lit, stack

from cabstand.functions.times import date_of, time_bucket


def compute_daily_peak_concurrency(
    intervals_df: DataFrame, keys: Sequence[str], start_column: str, end_column: str
) -> DataFrame:
    """Return the peak number of concurrent intervals for each key and ``day`` on which an interval starts.

    Intervals are half-open, ``[start, end)``; those that are empty, reversed or have a null bound are ignored.
    ``started`` counts the intervals that start on the day, and ``carried_over`` counts earlier ones still open
    when the day begins. ``peak_at`` is the first timestamp with ``peak`` open intervals.

    A running sum over a key's full history would run in a single task. Instead, starts and ends are netted per
    timestamp, then rolled up by minute and by day. Each window over timestamps covers at most one minute of a
    key's distinct timestamps, and the cost of an interval does not depend on its duration.
    """
    deltas_df = (
        intervals_df.filter(col(start_column) < col(end_column))
        .select(
            *keys,
            stack(lit(2), col(start_column), lit(1), col(end_column), lit(-1)).alias(
                "peak_at", "change"
            ),
        )
        .groupBy(*keys, "peak_at")
        .agg(expr("count_if(change > 0) AS started"), expr("sum(change) AS net"))
        .withColumns(
            {
                "day": date_of("peak_at"),
                "minute": time_bucket("peak_at", 60),
                "rise": col("net"),
            }
        )
        .withColumn(
            "ended_at_midnight",
            expr("if(peak_at = CAST(day AS TIMESTAMP_NTZ), started - net, 0)"),
        )
    )
    daily_df = _merge_segments(
        _merge_segments(deltas_df, [*keys, "day", "minute"]), [*keys, "day"]
    )
    return (
        daily_df.withColumn("open_before", _preceding_net_change(keys))
        .filter("started > 0")
        .withColumn("carried_over", expr("open_before - ended_at_midnight"))
        .select(
            *keys,
            "day",
            "started",
            "carried_over",
            expr("greatest(carried_over, open_before + rise) AS peak"),
            expr(
                "if(open_before + rise > carried_over, peak_at, CAST(day AS TIMESTAMP_NTZ)) AS peak_at"
            ),
        )
    )


def _preceding_net_change(keys: Sequence[str]) -> Column:
    """Return the net change in open intervals over the preceding segments of the group."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("peak_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("net").over(preceding_window), lit(0))


def _merge_segments(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each group's time segments into a single segment.

    ``net`` is the change in open intervals over a segment, ``rise`` is the peak relative to the segment's
    starting count, and ``peak_at`` is when that peak is first reached.
    """
    peak_window = Window.partitionBy(*keys).orderBy(desc("rise"), "peak_at")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("started", "net", "ended_at_midnight")
    ]
    return (
        segments_df.withColumn("rise", _preceding_net_change(keys) + col("rise"))
        .withColumn("peak_at", first("peak_at").over(peak_window))
        .groupBy(*keys, "peak_at")
        .agg(*sum_exprs, F.max("rise").alias("rise"))
    )
