"""Tests for publishing monthly CSV files. The malformed lines are synthetic."""

from __future__ import annotations

import os
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cabstand.feeds import GREEN, YELLOW
from cabstand.streaming.consumers import store_messages
from cabstand.streaming.messages import decode_messages
from cabstand.streaming.publish import publish_monthly_files, publish_trips
from cabstand.streaming.tally import BatchCountStore
from cabstand.streaming.topics import FolderTopic
from tests.support import (
    format_csv_line,
    stop,
    make_trip,
    collect_sorted_rows,
    write_csv,
)


def make_green_csv_line(pickup_location_id: int, **fields) -> str:
    return format_csv_line(
        GREEN, make_trip(GREEN, pulocationid=pickup_location_id, **fields)
    )


def read_pickup_location_ids(spark, topic: FolderTopic) -> list[int]:
    return [
        location_id
        for (location_id,) in collect_sorted_rows(
            decode_messages(topic.read(spark)), "pulocationid"
        )
    ]


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def publish(spark, tmp_path, topic):
    return partial(
        publish_monthly_files,
        spark,
        str(tmp_path / "in"),
        topic,
        str(tmp_path / "state"),
    )


def test_valid_lines_are_published_exactly_once_regardless_of_file_age(
    spark, warehouse, tmp_path, topic, publish
):
    malformed_lines = ["", "1,2", make_green_csv_line(9, tip_amount="much")]
    write_csv(
        tmp_path / "in/green_tripdata_2020-01.csv",
        GREEN,
        make_green_csv_line(1),
        *malformed_lines,
        make_green_csv_line(1),
        make_green_csv_line(2) + ",surplus",
    )
    write_csv(tmp_path / "in/yellow_tripdata_2020-01.csv", YELLOW, make_trip(YELLOW))
    write_csv(tmp_path / "in/green_tripdata_2020-13.csv", GREEN, make_green_csv_line(9))
    (tmp_path / "in/green_tripdata_2020-02.csv").write_text(
        f"{make_green_csv_line(9)}\n{make_green_csv_line(3)}"
    )
    first_run = publish(files_per_batch=2)
    assert (first_run.messages, first_run.broken_lines) == (4, 3)

    late_file = write_csv(
        tmp_path / "in/green_tripdata_2019-01.csv.gz", GREEN, make_green_csv_line(1), ""
    )
    os.utime(late_file, (0, time.time() - 366 * 24 * 3600))
    second_run, third_run = publish(), publish()
    assert (
        second_run.messages,
        second_run.broken_lines,
        third_run.messages,
        third_run.broken_lines,
    ) == (1, 1, 0, 0)
    assert (third_run.messages_in_all_runs, third_run.broken_lines_in_all_runs) == (
        5,
        4,
    )
    assert read_pickup_location_ids(spark, topic) == [1, 1, 1, 2, 3]
    assert (
        store_messages(
            topic.stream(spark),
            warehouse.table("consumed"),
            warehouse.table("rejected"),
        ).count()
        == 5
    )


def test_crash_after_delivery_does_not_duplicate_messages_or_lose_counts(
    spark, tmp_path, topic, publish, monkeypatch
):
    write_csv(
        tmp_path / "in/green_tripdata_2020-01.csv", GREEN, make_green_csv_line(1), ""
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchCountStore, "record", stop)
        publish()
    resumed_run = publish()
    assert (resumed_run.messages_in_all_runs, resumed_run.broken_lines_in_all_runs) == (
        1,
        1,
    )
    assert read_pickup_location_ids(spark, topic) == [1]
    with pytest.raises(ValueError, match="another publisher"):
        publish_trips(spark, str(tmp_path / "in"), topic, str(tmp_path / "other_state"))
