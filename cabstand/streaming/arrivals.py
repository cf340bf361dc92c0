"""Incremental ingestion of monthly files from a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from cabstand.feeds import Feed, to_ddl
from cabstand.maintenance.merging import (
    merge_new_trips,
    get_monthly_table,
    compute_totals_per_file,
    with_pickup_month,
)
from cabstand.operators.spread import ROW_POSITION, with_row_position
from cabstand.sources.monthly_files import source_file_name
from cabstand.storage.warehouse import Warehouse
from cabstand.streaming.files import stream_files
from cabstand.streaming.runner import get_batch_label, get_checkpoint_path, run_stream


def _count_rows_seen(trips: DataFrame) -> DataFrame:
    return trips.groupBy("filename").agg(count("*").alias("rows_seen"))


def watch_monthly_files(
    warehouse: Warehouse,
    folder: str,
    feed: Feed,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new trips from each Parquet file that arrives in ``folder`` into ``<service>_arrived_trips``.

    Monthly files must arrive atomically; move a multi-part file in as a folder. Rows are attributed to their
    ``filename`` column, falling back to the source file name. Returns the rows seen, rows inserted and total
    amount of the inserted rows for every file so far. ``files_per_batch`` counts part files and can split a
    month across batches, causing its duplicates to be treated as resent trips, so set it only when each month
    is a single file.
    """
    trips = with_row_position(
        stream_files(
            warehouse.spark,
            folder,
            to_ddl(feed.raw_columns),
            files_per_batch,
            csv=False,
        )
    )
    trips = trips.withColumn("filename", coalesce("filename", source_file_name()))
    trips_table = get_monthly_table(warehouse, f"{feed.service}_arrived_trips")
    trips_table.create(with_pickup_month(trips, feed.pickup).drop(ROW_POSITION).schema)
    files_table = warehouse.table(f"{feed.service}_arrived_files")
    files_table.create(_count_rows_seen(trips).schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_new_trips(trips_table, batch_df, feed, file_by_file=True)
        files_table.append(
            _count_rows_seen(batch_df), once=get_batch_label(batch_df, batch_id)
        )

    run_stream(
        warehouse.spark,
        trips.writeStream.foreachBatch(merge_batch),
        get_checkpoint_path(trips_table),
        every,
    )

    file_counts = (
        files_table.read()
        .groupBy("filename")
        .agg(F.sum("rows_seen").alias("rows_seen"))
    )
    return file_counts.join(
        compute_totals_per_file(trips_table), "filename", "left"
    ).selectExpr(
        "filename",
        "rows_seen",
        "coalesce(row_count, 0) AS rows_inserted",
        "coalesce(total_amount, 0) AS total_amount",
    )
