"""Session and hourly window aggregations over drop-off time.

Only on-time messages are aggregated. This bounds how far out of order drop-offs can arrive, so the watermark never
drops one of them, and a timestamp that is years in the future cannot advance the watermark.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    session_window,
    window,
)

from cabstand.functions.times import ntz_to_instant, instant_to_ntz
from cabstand.operators.frames import union_all
from cabstand.operators.lookups import broadcast_if_small
from cabstand.storage.files import FileSystem
from cabstand.storage.tables import Table
from cabstand.streaming.messages import (
    MAX_DELAY_SECONDS,
    decode_messages,
    with_arrival_status,
)
from cabstand.streaming.runner import append_stream, get_checkpoint_path
from cabstand.streaming.tally import ProgressCounter

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WindowResult:
    """The windows after a run, with the number of messages excluded in this run and across all runs.

    ``finished`` holds the finalized windows written to the table. ``still_open`` is read from the state store without
    closing its windows, so a later run can update them. Neither count includes messages excluded by the
    ``uncounted_batches``, which completed just before a crash.
    """

    finished: DataFrame
    still_open: DataFrame
    set_aside: int
    set_aside_in_all_runs: int
    uncounted_batches: int

    def all(self) -> DataFrame:
        return union_all([self.finished, self.still_open])


def route_sessions(
    messages_df: DataFrame,
    table: Table,
    gap: str = "5 minutes",
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> WindowResult:
    """Append per-route sessions of drop-offs at most ``gap`` apart. A session ends ``gap`` after its last drop-off."""
    route_keys = ["pulocationid", "dolocationid"]
    sessions_df = (
        _filter_on_time_trips(messages_df)
        .groupBy(*route_keys, session_window("event_time", gap))
        .count()
    )

    def format_output(df: DataFrame) -> DataFrame:
        return df.select(
            *route_keys,
            instant_to_ntz("session_window.start").alias("session_start"),
            instant_to_ntz("session_window.end").alias("session_end"),
            col("count").alias("trips"),
        )

    return _run_windowed_stream(
        sessions_df,
        format_output,
        ["value.*"],
        table,
        trigger_interval,
        state_partitions,
    )


def write_hourly_zone_totals(
    messages_df: DataFrame,
    zones_df: DataFrame,
    table: Table,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> WindowResult:
    """Append trip counts and tip totals by pickup location and drop-off hour."""
    hourly_df = (
        _filter_on_time_trips(messages_df)
        .groupBy(window("event_time", "1 hour"), "pulocationid")
        .agg(count("*").alias("count"), F.sum("tip_amount").alias("sum"))
    )
    zone_names_df = broadcast_if_small(
        zones_df.selectExpr("locationid AS pulocationid", "zone")
    )

    def format_output(df: DataFrame) -> DataFrame:
        return df.join(zone_names_df, "pulocationid", "left").select(
            instant_to_ntz("window.start").alias("hour_start"),
            "pulocationid",
            "zone",
            col("count").alias("trips"),
            coalesce("sum", lit(0.0)).alias("tip_amount"),
        )

    return _run_windowed_stream(
        hourly_df,
        format_output,
        ["key.*", "value.*"],
        table,
        trigger_interval,
        state_partitions,
    )


def _filter_on_time_trips(messages_df: DataFrame) -> DataFrame:
    columns = [
        "pulocationid",
        "dolocationid",
        "tip_amount",
        ntz_to_instant("lpep_dropoff_datetime").alias("event_time"),
    ]
    return (
        with_arrival_status(decode_messages(messages_df))
        .select("arrival", *columns)
        .observe("messages", expr("count_if(arrival <> 'timely') AS set_aside"))
        .filter("arrival = 'timely'")
        .withWatermark("event_time", f"{MAX_DELAY_SECONDS + 1} seconds")
    )


def _run_windowed_stream(
    windowed_df: DataFrame,
    format_output: Callable[[DataFrame], DataFrame],
    state_columns: list[str],
    table: Table,
    trigger_interval: str | None,
    state_partitions: int | None,
) -> WindowResult:
    """Append finalized windows to ``table`` and read the open ones from the state store.

    ``windowed_df`` must use the state store's aggregate column names so that ``format_output`` works on both.
    """
    checkpoint_path = get_checkpoint_path(table)
    counter = ProgressCounter(table.spark, checkpoint_path, _get_excluded_count)
    append_stream(
        format_output(windowed_df), table, trigger_interval, state_partitions, counter
    )
    logger.info(
        "%d messages were not timely and are not in %s", counter.this_run, table.name
    )

    finalized_df = table.read()
    open_df = finalized_df.limit(0)
    if FileSystem(table.spark, checkpoint_path).exists(f"{checkpoint_path}/state"):
        open_df = format_output(
            table.spark.read.format("statestore")
            .load(checkpoint_path)
            .select(*state_columns)
        )
    return WindowResult(
        finalized_df, open_df, counter.this_run, counter.all_runs, counter.uncounted()
    )


def _get_excluded_count(report: dict) -> int:
    return report.get("observedMetrics", {}).get("messages", {}).get("set_aside", 0)
