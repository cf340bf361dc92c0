"""Entry points for the message jobs that read their input tables from a data folder.

Output is written to ``warehouse``, or to a scratch warehouse if none is given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.sources.datasets import read_table, get_table_path
from cabstand.storage.warehouse import Warehouse
from cabstand.streaming import consumers, publish
from cabstand.streaming.messages import (
    decode_messages,
    build_delay_report,
    find_longest_sessions,
)
from cabstand.streaming.runner import get_checkpoint_path
from cabstand.streaming.topics import FolderTopic


def _get_trip_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(get_table_path(data_dir, "trip_messages"))


def publish_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish every green trip to the ``green_topic`` folder and return the decoded messages."""
    topic_table = (warehouse or Warehouse.scratch(spark)).table("green_topic")
    topic = FolderTopic(topic_table.path)
    publish.publish_trips(
        spark,
        get_table_path(data_dir, "green_trips"),
        topic,
        get_checkpoint_path(topic_table),
    )
    return decode_messages(topic.read(spark).select("payload")).drop("readable")


def stream_decode_messages(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Consume trip messages into ``decoded_messages``, quarantining malformed payloads in ``rejected_messages``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("decoded_messages")
    quarantine = warehouse.table("rejected_messages")
    return consumers.store_messages(
        _get_trip_topic(data_dir).stream(spark), table, quarantine
    )


def stream_slow_trip_alerts(
    spark: SparkSession,
    data_dir: str,
    history_before: str = "2019-10-01",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Flag streamed trips that exceed the 90th percentile duration of historical green trips on their route."""
    warehouse = warehouse or Warehouse.scratch(spark)
    thresholds = consumers.compute_route_thresholds(
        read_table(spark, data_dir, "green_trips"), date.fromisoformat(history_before)
    )
    stored_thresholds = warehouse.table("route_thresholds").replace(thresholds)
    return consumers.write_slow_trip_alerts(
        _get_trip_topic(data_dir).stream(spark),
        stored_thresholds,
        warehouse.table("slow_trip_alerts"),
    )


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily message arrival delays, to help choose a watermark delay for streaming jobs."""
    return build_delay_report(_get_trip_topic(data_dir).read(spark))


def longest_route_sessions(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` route sessions by trip count in the stored messages."""
    return find_longest_sessions(_get_trip_topic(data_dir).read(spark), places)
