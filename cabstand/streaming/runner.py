"""Helpers for running streaming queries.

By default a job processes all available data and exits, so that a scheduler can rerun it. If ``every`` is a trigger
interval, such as ``"30 seconds"``, it keeps running instead. Either way it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cabstand.session import is_local_mode, get_parallelism, tuned
from cabstand.storage.tables import Table
from cabstand.streaming.tally import ProgressCounter

# Progress updates are polled every second, and far fewer batches than this can complete between polls.
_PROGRESS_RETENTION_SETTINGS = {"spark.sql.streaming.numRecentProgressUpdates": 1_000}


def get_checkpoint_path(table: Table) -> str:
    """Return the checkpoint location (offsets and state) of the stream that writes to ``table``."""
    return f"{table.state_folder}/stream"


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None,
    state_partitions: int | None = None,
    tally: ProgressCounter | None = None,
) -> None:
    """Run a streaming query until it terminates or is stopped.

    ``state_partitions`` is fixed by the checkpoint's first run. On a cluster it defaults to the session's shuffle
    partitions, regardless of the initial executor count; in local mode, to the number of cores.
    """
    # Merge session windows locally before the shuffle to reduce skew from hot keys.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if state_partitions or is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = state_partitions or get_parallelism(
            spark
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with tuned(spark, _PROGRESS_RETENTION_SETTINGS):
        with tuned(spark, settings):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            while not query.awaitTermination(1):
                if tally:
                    tally.note(query)
        finally:
            query.stop()
            if tally:
                tally.note(query)


def append_stream(
    df: DataFrame,
    table: Table,
    every: str | None,
    state_partitions: int | None = None,
    tally: ProgressCounter | None = None,
) -> None:
    """Append a stream to a table. The file sink's metadata log provides exactly-once semantics."""
    table.create(df.schema)
    writer = df.writeStream.format("parquet").option("path", table.path)
    run_stream(
        table.spark, writer, get_checkpoint_path(table), every, state_partitions, tally
    )
    table.spark.catalog.refreshTable(table.name)


def get_batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch's idempotency key, which is stable across replays but differs for a new checkpoint."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id}"
