"""Jobs that publish trips to a topic."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cabstand.feeds import GREEN, to_ddl
from cabstand.sources.csv_lines import BROKEN, parse_lines, read_data_lines
from cabstand.sources.monthly_files import build_source_file_pattern
from cabstand.storage.scratch import materialize, scratch_scope
from cabstand.streaming.files import stream_files, stream_paths
from cabstand.streaming.messages import TRIP_COLUMNS, with_payload
from cabstand.streaming.runner import get_batch_label, run_stream
from cabstand.streaming.tally import BatchCountStore, ProgressCounter
from cabstand.streaming.topics import Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Run duration and counts of delivered messages and malformed lines, for this run and across all runs.

    ``uncounted_batches`` counts batches delivered just before a crash, whose messages are missing from all totals.
    """

    messages: int
    seconds: float
    messages_in_all_runs: int
    broken_lines: int = 0
    broken_lines_in_all_runs: int = 0
    uncounted_batches: int = 0


def publish_trips(
    spark: SparkSession,
    path: str,
    topic: Topic,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    csv: bool | None = None,
) -> PublishResult:
    """Publish each green trip in the Parquet or CSV files at ``path`` as one message, and wait for delivery.

    Files already recorded in ``checkpoint`` are skipped.
    """
    start_time = time.monotonic()
    messages = _to_messages(
        stream_files(spark, path, to_ddl(GREEN.fields), files_per_batch, csv)
    )
    counter = ProgressCounter(
        spark, checkpoint, lambda progress: progress["numInputRows"]
    )
    run_stream(spark, topic.writer(messages), checkpoint, every, tally=counter)
    result = PublishResult(
        counter.this_run,
        time.monotonic() - start_time,
        counter.all_runs,
        uncounted_batches=counter.uncounted(),
    )
    logger.info(
        "delivered %d messages in %.2f seconds", result.messages, result.seconds
    )
    return result


def publish_monthly_files(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> PublishResult:
    """Publish each line of the green monthly CSV files in ``folder`` as one message, and wait for delivery.

    Every plain or gzip file not yet recorded in ``checkpoint`` is processed regardless of age, so files must arrive
    atomically. Files with non-matching names are not opened. Header lines and extra fields are ignored. Malformed
    lines are counted but not published. Counts stay exact across restarts because they are persisted per batch.
    """
    start_time = time.monotonic()
    sent_counts = BatchCountStore(spark, f"{checkpoint}/counts")
    malformed_counts = BatchCountStore(spark, f"{checkpoint}/broken_lines")

    @scratch_scope()
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            parsed = parse_lines(read_data_lines(spark, paths), GREEN.fields)
            is_malformed = coalesce(col("problem").isin(*BROKEN), lit(False))
            lines = materialize(
                parsed.select(*TRIP_COLUMNS, is_malformed.alias("broken")), spark
            )
            topic.send(
                _to_messages(lines.filter("NOT broken")),
                get_batch_label(batch_df, batch_id),
            )
            num_sent, num_malformed = lines.selectExpr(
                "count_if(NOT broken)", "count_if(broken)"
            ).first()
            sent_counts.record(batch_id, num_sent)
            malformed_counts.record(batch_id, num_malformed)

    is_green_file = col("path").rlike(
        f"/{build_source_file_pattern(GREEN.service)}(/[^/]+)?$"
    )
    new_files = stream_paths(spark, folder, files_per_batch).filter(is_green_file)
    run_stream(
        spark, new_files.writeStream.foreachBatch(publish_batch), checkpoint, every
    )
    elapsed_seconds = time.monotonic() - start_time
    logger.info(
        "delivered %d messages in %.2f seconds; %d lines were broken",
        sent_counts.this_run,
        elapsed_seconds,
        malformed_counts.this_run,
    )
    return PublishResult(
        sent_counts.this_run,
        elapsed_seconds,
        sent_counts.all_runs,
        malformed_counts.this_run,
        malformed_counts.all_runs,
    )


def _to_messages(green_trips: DataFrame) -> DataFrame:
    return with_payload(green_trips).selectExpr(
        "xxhash64(uuid()) AS message_id", "payload"
    )
