"""Deduplication of redelivered messages.

A message is a redelivery if the previous message with the same payload, whether kept or dropped, was sent within
the deduplication window. Spark's built-in deduplication measures from the first occurrence instead of the latest
and evicts state by watermark, so its result would depend on micro-batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lag, struct, xxhash64

from cabstand.functions.times import time_bucket, timestamp_ntz_literal
from cabstand.operators.frames import union_all
from cabstand.storage.tables import Table
from cabstand.streaming.runner import get_batch_label, get_checkpoint_path, run_stream


def first_deliveries(
    messages: DataFrame, seen_payloads: DataFrame, within_seconds: int
) -> DataFrame:
    """Remove redelivered messages. ``seen_payloads`` holds each earlier ``payload`` with its latest ``sent_at``.

    Within a time bucket of ``within_seconds``, only a payload's first message can be new. Pre-aggregating each
    bucket to that message before the shuffle prevents a heavily repeated payload from causing skew.
    """
    # Payloads share a common prefix and are slow to sort, so lead with their hash to speed up comparisons.
    dedup_keys = [xxhash64("payload").alias("digest"), "payload"]
    buckets = (
        messages.filter("payload IS NOT NULL")
        .groupBy(*dedup_keys, time_bucket("sent_at", within_seconds).alias("slot"))
        .agg(
            F.min(struct("sent_at", "message_id")).alias("first"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    last_seen = seen_payloads.select(*dedup_keys, col("sent_at").alias("last_sent_at"))
    payload_window = Window.partitionBy("digest", "payload").orderBy(
        asc_nulls_first("slot")
    )
    return (
        union_all([buckets, last_seen], fill_missing=True)
        .withColumn("previous", lag("last_sent_at").over(payload_window))
        .filter("slot IS NOT NULL")
        .filter(
            f"previous IS NULL OR first.sent_at - previous > INTERVAL {within_seconds:d} SECOND"
        )
        .select("first.message_id", "first.sent_at", "payload")
    )


def _get_recent_payloads(payloads: DataFrame, within_seconds: int) -> DataFrame:
    """Return the latest ``sent_at`` of each payload that is still within the deduplication window."""
    max_sent_at = payloads.agg(F.max("sent_at")).first()[0]
    if max_sent_at is not None:
        payloads = payloads.filter(
            col("sent_at")
            >= timestamp_ntz_literal(max_sent_at - timedelta(seconds=within_seconds))
        )
    return (
        payloads.filter("payload IS NOT NULL")
        .groupBy("payload")
        .agg(F.max("sent_at").alias("sent_at"))
    )


def drop_redeliveries(
    messages: DataFrame,
    table: Table,
    within_seconds: int = 3600,
    every: str | None = None,
) -> DataFrame:
    """Append messages to ``table`` as they arrive, dropping redeliveries and null payloads.

    The state holds the payloads from the last ``within_seconds``. It alternates between two folders under the
    checkpoint, so a replayed batch finds the previous batch's state intact.
    """
    table.create(messages.select("message_id", "sent_at", "payload").schema)
    state_paths = [
        f"{get_checkpoint_path(table)}/sightings/{parity}" for parity in ("even", "odd")
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_payloads = batch_df.select("payload", "sent_at")
        if batch_id == 0:
            seen_payloads = batch_payloads.limit(0)
        else:
            seen_payloads = batch_df.sparkSession.read.schema(
                batch_payloads.schema
            ).parquet(state_paths[(batch_id - 1) % 2])
        table.append(
            first_deliveries(batch_df, seen_payloads, within_seconds),
            once=get_batch_label(batch_df, batch_id),
        )
        recent_payloads = _get_recent_payloads(
            union_all([batch_payloads, seen_payloads]), within_seconds
        )
        recent_payloads.write.mode("overwrite").parquet(state_paths[batch_id % 2])

    run_stream(
        table.spark,
        messages.writeStream.foreachBatch(write_batch),
        get_checkpoint_path(table),
        every,
    )
    return table.read()
