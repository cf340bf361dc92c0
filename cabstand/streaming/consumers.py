"""Streaming consumers that update tables without a watermark, so late messages are never dropped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cabstand.feeds import GREEN
from cabstand.functions.parsing import parse_id
from cabstand.functions.times import seconds_between, timestamp_ntz_literal
from cabstand.operators.frames import union_all
from cabstand.operators.lookups import broadcast_if_small
from cabstand.operators.percentiles import compute_exact_percentiles
from cabstand.operators.ranking import first_per_group
from cabstand.storage.tables import Table
from cabstand.streaming.messages import TRIP_COLUMNS, decode_messages
from cabstand.streaming.runner import (
    append_stream,
    get_batch_label,
    get_checkpoint_path,
    run_stream,
)

_ROUTE_KEYS = ["pulocationid", "dolocationid"]


def store_messages(
    messages: DataFrame, table: Table, quarantine: Table, every: str | None = None
) -> DataFrame:
    """Decode and append every message with status ``ok`` or ``rejected``; rejected payloads go to ``quarantine``."""
    decoded = decode_messages(messages).selectExpr(
        "message_id",
        "sent_at",
        "if(readable, 'ok', 'rejected') AS status",
        *TRIP_COLUMNS,
        "if(readable, NULL, payload) AS payload",
    )
    quarantine_columns = ["message_id", "sent_at", "payload"]
    table.create(decoded.drop("payload").schema)
    quarantine.create(decoded.select(*quarantine_columns).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_label = get_batch_label(batch_df, batch_id)
        batch_df.persist()
        try:
            table.append(batch_df.drop("payload"), once=batch_label)
            quarantine.append(
                batch_df.filter("status = 'rejected'").select(*quarantine_columns),
                once=batch_label,
            )
        finally:
            batch_df.unpersist()

    run_stream(
        table.spark,
        decoded.writeStream.foreachBatch(write_batch),
        get_checkpoint_path(table),
        every,
    )
    return table.read()


def zone_running_totals(
    messages: DataFrame,
    table: Table,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain one row per pickup location with its running totals and latest message.

    The totals live in the streaming state, and each batch upserts the full values of those that changed. This
    makes replays idempotent: a replayed batch rewrites the same rows instead of incrementing them.
    """
    totals = (
        decode_messages(messages)
        .filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid")
        .agg(
            expr("count(*) AS trips"),
            expr("coalesce(sum(trip_distance), 0) AS trip_distance"),
            expr("coalesce(sum(tip_amount), 0) AS tip_amount"),
            expr("max(struct(sent_at, message_id, dolocationid)) AS last"),
        )
        .withColumns(
            {
                f"last_{name}": col(f"last.{name}")
                for name in ("message_id", "sent_at", "dolocationid")
            }
        )
        .drop("last")
    )
    table.create(totals.schema)

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.rewrite(
            first_per_group(
                union_all([updates_df, table.read()]), ["pulocationid"], ["trips DESC"]
            )
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(table.spark, writer, get_checkpoint_path(table), every, state_partitions)
    return table.read()


def compute_route_thresholds(
    green_trips: DataFrame, before: date, min_trips: int = 5
) -> DataFrame:
    """Compute ``p90_seconds``, the 90th percentile duration, for routes with at least ``min_trips`` earlier trips."""
    history = (
        green_trips.filter(col(GREEN.pickup) < timestamp_ntz_literal(before))
        .withColumns({name: parse_id(name) for name in _ROUTE_KEYS})
        .withColumn("seconds", seconds_between(GREEN.pickup, GREEN.dropoff))
        .filter("seconds > 0")
        .dropna(subset=_ROUTE_KEYS)
    )
    route_stats = compute_exact_percentiles(
        history,
        _ROUTE_KEYS,
        "seconds",
        {"p90_seconds": 0.9},
        interpolate=False,
        counts={"trips": lit(True)},
    )
    return route_stats.filter(col("trips") >= min_trips).drop("trips")


def write_slow_trip_alerts(
    messages: DataFrame, thresholds: DataFrame, table: Table, every: str | None = None
) -> DataFrame:
    """Append an alert for each message whose trip took longer than its route's ``p90_seconds``."""
    alerts = (
        decode_messages(messages)
        .withColumn("duration_seconds", seconds_between(GREEN.pickup, GREEN.dropoff))
        .join(broadcast_if_small(thresholds), _ROUTE_KEYS)
        .filter("duration_seconds > p90_seconds")
        .select("message_id", *_ROUTE_KEYS, "duration_seconds", "p90_seconds")
    )
    append_stream(alerts, table, every)
    return table.read()
