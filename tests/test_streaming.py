"""Tests for the streaming jobs. Each delivery triggers a new run, so the tests also cover checkpoint recovery.

All messages, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cabstand.feeds import GREEN
from cabstand.functions.sql import parse_id_sql
from cabstand.session import tuned
from cabstand.sources.datasets import MESSAGE_COLUMNS
from cabstand.streaming import consumers, queries, sql, windows
from cabstand.streaming.arrivals import watch_monthly_files
from cabstand.streaming.messages import decode_messages, find_longest_sessions
from cabstand.streaming.publish import publish_trips
from cabstand.streaming.redeliveries import drop_redeliveries
from cabstand.streaming.runner import get_checkpoint_path
from cabstand.streaming.tally import ProgressCounter
from cabstand.streaming.topics import FolderTopic, KafkaTopic, resolve_topic
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_raw_trips_df,
    run_sql,
    make_trip,
    collect_sorted_rows,
    write_csv,
    create_zones_df,
)

# The next hour does not exist in the test session's time zone (daylight saving time gap).
START_TIME = datetime(2019, 3, 10, 1)


def minutes_after_start(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def payload(dropoff_minutes: float, pickup_zone_id: int | None = 1, **fields) -> str:
    return json.dumps(
        {
            "lpep_dropoff_datetime": str(minutes_after_start(dropoff_minutes)),
            "PULocationID": pickup_zone_id,
            **fields,
        }
    )


class MessageProducer:
    """Writes messages to a folder topic. Each message is a (send time in minutes after START_TIME, payload) tuple."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        folder.mkdir()

    def deliver(self, *messages: tuple[float, str | None]):
        rows = [
            (self.sent + index, minutes_after_start(minute), body)
            for index, (minute, body) in enumerate(messages)
        ]
        if rows:
            pq.write_table(
                create_arrow_table(MESSAGE_COLUMNS, rows), self.folder / "_unfinished"
            )
            (self.folder / "_unfinished").rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(rows)
        return FolderTopic(str(self.folder)).stream(self.spark)


@pytest.fixture
def sender(spark, tmp_path):
    return MessageProducer(spark, tmp_path / "topic")


def delete_last_commit(checkpoint_path: str) -> None:
    """Delete the latest commit to simulate a crash just after the batch was written, forcing a replay."""
    commits_dir = Path(checkpoint_path.removeprefix("file:"), "commits")
    last_batch_id = max(
        int(commit.name) for commit in commits_dir.iterdir() if commit.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.stream_decode_messages, sql.DECODED_MESSAGES_SQL),
        (queries.stream_slow_trip_alerts, sql.SLOW_TRIP_ALERTS_SQL),
        (queries.message_delay_report, sql.MESSAGE_DELAYS_SQL),
        (queries.longest_route_sessions, sql.LONGEST_ROUTE_SESSIONS_SQL),
    ],
)
def test_job_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_published_trips_round_trip(spark, data_dir):
    _, expected_trips = run_sql(
        data_dir,
        f"""SELECT date_trunc('second', lpep_pickup_datetime), date_trunc('second', lpep_dropoff_datetime),
                   {parse_id_sql("pulocationid")}, {parse_id_sql("dolocationid")},
                   passenger_count::DOUBLE, trip_distance::DOUBLE, tip_amount::DOUBLE
            FROM green_trips""",
    )
    messages = collect_sorted_rows(queries.publish_trips(spark, data_dir))
    assert_same_rows([message[1:] for message in messages], expected_trips)
    for body, *values in messages:
        assert list(json.loads(body).values()) == [
            str(v) if isinstance(v, datetime) else v for v in values
        ]


def test_publisher_resumes_without_duplicates(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "trips")
    checkpoint_path = str(tmp_path / "state")
    topic = FolderTopic(str(tmp_path / "topic"))
    create_raw_trips_df(
        spark, GREEN, make_trip(GREEN, pulocationid=" 07", dolocationid="x")
    ).write.parquet(source_path)
    assert publish_trips(spark, source_path, topic, checkpoint_path).messages == 1
    assert json.loads(topic.read(spark).first().payload) == {
        "lpep_pickup_datetime": "2020-01-15 08:00:00",
        "lpep_dropoff_datetime": None,
        "PULocationID": 7,
        "DOLocationID": None,
        "passenger_count": None,
        "trip_distance": 2.5,
        "tip_amount": None,
    }
    delete_last_commit(checkpoint_path)
    create_raw_trips_df(spark, GREEN, make_trip(GREEN), make_trip(GREEN)).write.parquet(
        source_path, "append"
    )
    publish_trips(spark, source_path, topic, checkpoint_path)

    failed_task_output = create_arrow_table(MESSAGE_COLUMNS, [(0, START_TIME, "{}")])
    pq.write_table(failed_task_output, tmp_path / "topic/part-unfinished.parquet")
    consumed_df = consumers.store_messages(
        topic.stream(spark), warehouse.table("decoded"), warehouse.table("rejected")
    )
    assert (
        topic.read(spark).count()
        == consumed_df.select("message_id").distinct().count()
        == 3
    )


def test_publishes_monthly_csv_file(spark, tmp_path):
    source_path = write_csv(
        tmp_path / "green_tripdata_2020-01.csv.gz",
        GREEN,
        make_trip(GREEN),
        make_trip(GREEN),
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    assert (
        publish_trips(spark, source_path, topic, str(tmp_path / "state")).messages == 2
    )
    published_df = decode_messages(topic.read(spark))
    assert (
        collect_sorted_rows(published_df, "lpep_pickup_datetime", "trip_distance")
        == [(datetime(2020, 1, 15, 8), 2.5)] * 2
    )


def test_file_with_year_old_mtime_is_processed_exactly_once(
    spark, warehouse, sender, tmp_path
):
    topic = FolderTopic(str(tmp_path / "published"))
    table = warehouse.table("totals")
    (tmp_path / "parquet").mkdir()
    for month, age_in_days, new_trip_count in (
        ("2020-01", 0, 1),
        ("2019-01", 365, 1),
        ("2019-01", 365, 0),
    ):
        if new_trip_count:
            record = make_trip(GREEN, f"{month}-15 08:00:00")
            csv_path = write_csv(
                tmp_path / f"csv/green_tripdata_{month}.csv.gz", GREEN, record
            )
            parquet_path = tmp_path / f"parquet/green_tripdata_{month}.parquet"
            message_path = sender.folder / f"{sender.sent}.parquet"
            pq.write_table(create_arrow_table(GREEN.fields, [record]), parquet_path)
            sender.deliver((0, payload(0)))
            for path in csv_path, parquet_path, message_path:
                os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        publish_result = publish_trips(
            spark, str(tmp_path / "csv"), topic, str(tmp_path / "state")
        )
        assert (publish_result.messages, publish_result.messages_in_all_runs) == (
            new_trip_count,
            sender.sent,
        )
        file_stats_df = watch_monthly_files(warehouse, str(tmp_path / "parquet"), GREEN)
        totals_df = consumers.zone_running_totals(
            sender.deliver(), table, state_partitions=1
        )
    assert topic.read(spark).count() == 2
    assert collect_sorted_rows(file_stats_df, "rows_seen", "rows_inserted") == [
        (1, 1),
        (1, 1),
    ]
    assert collect_sorted_rows(totals_df, "trips") == [(2,)]


def test_backlog_is_processed_in_batches_with_exact_counts(spark, warehouse, sender):
    for minute in range(6):
        sender.deliver((minute, payload(minute)), (minute, "ping"))
    table = warehouse.table("sessions")
    with tuned(spark, {"spark.sql.streaming.numRecentProgressUpdates": 3}):
        first_run = windows.route_sessions(
            resolve_topic(str(sender.folder), 1).stream(spark),
            table,
            state_partitions=2,
        )
    checkpoint_dir = Path(get_checkpoint_path(table).removeprefix("file:"))
    assert (checkpoint_dir / "commits/5").exists() and len(
        list(checkpoint_dir.glob("state/0/[0-9]*"))
    ) == 2
    assert first_run.set_aside == 6 and collect_sorted_rows(
        first_run.all(), "session_start", "trips"
    ) == [(minutes_after_start(0), 6)]
    second_run = windows.route_sessions(sender.deliver((7, "ping")), table)
    assert (
        second_run.set_aside,
        second_run.set_aside_in_all_runs,
        second_run.uncounted_batches,
    ) == (1, 7, 0)


def test_reports_batch_left_uncounted_by_crash(spark, tmp_path, monkeypatch):
    def publish_month(month: str):
        write_csv(
            tmp_path / f"csv/green_tripdata_{month}.csv",
            GREEN,
            make_trip(GREEN, f"{month}-15 08:00:00"),
        )
        return publish_trips(
            spark, str(tmp_path / "csv"), topic, str(tmp_path / "state")
        )

    topic = FolderTopic(str(tmp_path / "published"))
    with monkeypatch.context() as patch:
        patch.setattr(ProgressCounter, "note", lambda *_: None)
        publish_month("2020-01")
    publish_result = publish_month("2020-02")
    assert (
        topic.read(spark).count(),
        publish_result.messages_in_all_runs,
        publish_result.uncounted_batches,
    ) == (2, 1, 1)


def test_decoding_rejects_json_injection_and_nulls_only_field_with_duplicate_keys(
    spark,
):
    nested_payload = '{"PULocationID":7,"tip_amount":{"a":1,"a":2},"trip_distance":"2","passenger_count":1e0}'
    messages_df = create_df(
        spark,
        {"payload": "string"},
        [('{"PULocationID":7}],"x":[1',), (nested_payload,)],
    )
    columns = (
        "readable",
        "pulocationid",
        "tip_amount",
        "trip_distance",
        "passenger_count",
    )
    assert collect_sorted_rows(decode_messages(messages_df), *columns) == [
        (False, *[None] * 4),
        (True, 7, None, None, 1.0),
    ]


def test_longest_sessions_allow_five_minute_gaps_and_exclude_null_routes(spark):
    trips = [
        (1, 0),
        (1, 5),
        (1, 10),
        (1, 15.05),
        (1, 16),
        (2, 3),
        (2, 3),
        *[(None, 0)] * 4,
    ]
    messages = [
        (0, minutes_after_start(9_000), payload(minute, pickup_zone_id, DOLocationID=3))
        for pickup_zone_id, minute in trips
    ]
    sessions_df = find_longest_sessions(
        create_df(spark, MESSAGE_COLUMNS, messages), places=2
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, 3, minutes_after_start(0), minutes_after_start(10), 3),
        (2, 3, minutes_after_start(3), minutes_after_start(3), 2),
    ]


def test_resolves_topic_from_folder_path_or_kafka_url():
    assert resolve_topic("/data/topic") == FolderTopic("/data/topic")
    assert resolve_topic("kafka://a:9092,b:9092/trips") == KafkaTopic(
        "a:9092,b:9092", "trips"
    )


def test_decoding_quarantines_malformed_payloads_once(warehouse, sender):
    table = warehouse.table("decoded")
    quarantine_table = warehouse.table("rejected")
    consumers.store_messages(
        sender.deliver((0, payload(0)), (1, "ping")), table, quarantine_table
    )
    delete_last_commit(get_checkpoint_path(table))
    stored_df = consumers.store_messages(
        sender.deliver((2, json.dumps(payload(0))), (3, None)), table, quarantine_table
    )
    assert collect_sorted_rows(stored_df, "message_id", "status", "pulocationid") == [
        (0, "ok", 1),
        (1, "rejected", None),
        (2, "ok", 1),
        (3, "rejected", None),
    ]
    assert collect_sorted_rows(quarantine_table.read(), "message_id", "payload") == [
        (1, "ping"),
        (3, None),
    ]


def test_out_of_order_message_merges_two_sessions(warehouse, sender):
    table = warehouse.table("sessions")
    columns = ("pulocationid", "session_start", "session_end", "trips")
    invalid_messages = [(20, payload(9_000_000)), (20, payload(-41)), (20, "ping")]
    first_run = windows.route_sessions(
        sender.deliver((0, payload(0)), (10, payload(10)), *invalid_messages), table
    )
    assert first_run.set_aside == 3
    assert collect_sorted_rows(first_run.finished) == []
    assert collect_sorted_rows(first_run.still_open, *columns) == [
        (1, minutes_after_start(0), minutes_after_start(5), 1),
        (1, minutes_after_start(10), minutes_after_start(15), 1),
    ]

    windows.route_sessions(sender.deliver((65, payload(65, None))), table)
    windows.route_sessions(
        sender.deliver((65, payload(5)), (65, payload(15.05)), (200, payload(200))),
        table,
    )
    delete_last_commit(get_checkpoint_path(table))
    last_run = windows.route_sessions(sender.deliver(), table)
    assert collect_sorted_rows(last_run.finished, *columns) == [
        (None, minutes_after_start(65), minutes_after_start(70), 1),
        (1, minutes_after_start(0), minutes_after_start(15), 3),
        (1, minutes_after_start(15.05), minutes_after_start(20.05), 1),
    ]
    assert collect_sorted_rows(last_run.still_open, *columns) == [
        (1, minutes_after_start(200), minutes_after_start(205), 1)
    ]


def test_hourly_windows_stay_open_for_messages_within_watermark(
    spark, warehouse, sender
):
    table = warehouse.table("hours")
    first_stream = sender.deliver((0, payload(0, tip_amount=1.5)), (119, payload(119)))
    windows.write_hourly_zone_totals(first_stream, create_zones_df(spark), table)
    second_stream = sender.deliver(
        (119, payload(59, tip_amount=2)),
        (119, payload(60, None)),
        (130, payload(125, 999)),
    )
    hourly_totals = windows.write_hourly_zone_totals(
        second_stream, create_zones_df(spark), table
    )
    assert collect_sorted_rows(hourly_totals.finished) == [
        (minutes_after_start(0), 1, "Harbour", 2, 3.5)
    ]
    assert collect_sorted_rows(hourly_totals.still_open) == [
        (minutes_after_start(60), None, None, 1, 0.0),
        (minutes_after_start(60), 1, "Harbour", 1, 0.0),
        (minutes_after_start(120), 999, None, 1, 0.0),
    ]


def test_job_with_trigger_interval_runs_until_stopped(spark, warehouse, sender):
    table = warehouse.table("totals")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            consumers.zone_running_totals,
            sender.deliver((0, payload(0))),
            table,
            "100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            sender.deliver((1, payload(1)))
            while query.lastProgress.batchId < 1:
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(future.result(), "trips") == [(2,)]


def test_empty_topic_produces_no_windows(warehouse, sender):
    assert (
        collect_sorted_rows(
            windows.route_sessions(sender.deliver(), warehouse.table("sessions")).all()
        )
        == []
    )


def test_drop_redeliveries_matches_sequential_deduplication(warehouse, sender):
    rng = random.Random(3)
    messages = [
        (20 * minute, rng.choice(["a", "b", "c", "", None]))
        for minute in sorted(rng.choices(range(40), k=90))
    ]
    last_seen, expected = {}, []
    for message_id, (minute, body) in enumerate(messages):
        if body is not None and minute - last_seen.get(body, -999) > 60:
            expected.append((message_id, minutes_after_start(minute), body))
        last_seen[body] = minute

    table = warehouse.table("kept")
    for start in range(0, len(messages), 30):
        deduplicated_df = drop_redeliveries(
            sender.deliver(*messages[start : start + 30]), table
        )
        delete_last_commit(get_checkpoint_path(table))
    assert collect_sorted_rows(deduplicated_df) == expected


def test_running_totals_count_replayed_batch_once(warehouse, sender):
    table = warehouse.table("totals")
    first_batch = [
        (0, payload(0, tip_amount=1, DOLocationID=3)),
        (1, payload(0, 2)),
        (2, payload(0, None)),
    ]
    consumers.zone_running_totals(sender.deliver(*first_batch), table)
    delete_last_commit(get_checkpoint_path(table))
    totals_df = consumers.zone_running_totals(
        sender.deliver((9000, payload(0, trip_distance=2.5, tip_amount=2))), table
    )
    assert collect_sorted_rows(totals_df) == [
        (1, 2, 2.5, 3.0, 3, minutes_after_start(9000), None),
        (2, 1, 0.0, 0.0, 1, minutes_after_start(1), None),
    ]


def test_alerts_require_enough_history_and_duration_above_threshold(
    spark, warehouse, sender
):
    historical_trips = [
        make_trip(GREEN, minutes_after_start(0), minutes_after_start(minutes))
        for minutes in range(1, 11)
    ]
    historical_trips += [
        make_trip(
            GREEN, minutes_after_start(0), minutes_after_start(1), pulocationid="2"
        )
    ] * 4
    thresholds_df = consumers.compute_route_thresholds(
        create_raw_trips_df(spark, GREEN, *historical_trips), date(2019, 10, 1)
    )
    table = warehouse.table("alerts")

    def make_message(duration_minutes: int, pickup_zone_id: int = 1) -> tuple:
        return 99, payload(
            duration_minutes,
            pickup_zone_id,
            lpep_pickup_datetime=str(minutes_after_start(0)),
            DOLocationID=3,
        )

    consumers.write_slow_trip_alerts(
        sender.deliver(make_message(9), make_message(10)), thresholds_df, table
    )
    delete_last_commit(get_checkpoint_path(table))
    alerts_df = consumers.write_slow_trip_alerts(
        sender.deliver(make_message(90, pickup_zone_id=2), make_message(90)),
        thresholds_df,
        table,
    )
    assert collect_sorted_rows(alerts_df) == [(1, 1, 3, 600, 540), (3, 1, 3, 5400, 540)]


def test_watched_files_merge_consistently_across_single_multi_file_and_replayed_batches(
    warehouse, tmp_path
):
    def write_monthly_file(month: str, *vendor_ids: str) -> None:
        arrow_table = create_arrow_table(
            GREEN.fields,
            [
                make_trip(GREEN, "2003-01-01 00:00:00", vendorid=vendor_id)
                for vendor_id in vendor_ids
            ],
        )
        pq.write_table(arrow_table, tmp_path / f"in/green_tripdata_{month}.parquet")

    (tmp_path / "in").mkdir()
    write_monthly_file("2020-01", "1", "1")
    watch_monthly_files(warehouse, str(tmp_path / "in"), GREEN)
    delete_last_commit(get_checkpoint_path(warehouse.table("green_arrived_trips")))
    write_monthly_file("2020-02", "1", "2")
    write_monthly_file("2020-03", "2")
    file_stats_df = watch_monthly_files(warehouse, str(tmp_path / "in"), GREEN)
    assert collect_sorted_rows(file_stats_df) == [
        ("green_tripdata_2020-01.parquet", 2, 2, Decimal(24)),
        ("green_tripdata_2020-02.parquet", 2, 1, Decimal(12)),
        ("green_tripdata_2020-03.parquet", 1, 0, Decimal(0)),
    ]
