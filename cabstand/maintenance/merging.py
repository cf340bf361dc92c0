"""Merge batches of typed trips into tables partitioned by pickup month.

Pickup time is part of the trip key, so a batch can only match rows in the partitions for its own pickup
months. Other partitions are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from cabstand.feeds import TRIP_KEY, Feed
from cabstand.functions.times import month_start
from cabstand.operators.frames import union_all
from cabstand.operators.merge import filter_new_rows, ensure_deterministic
from cabstand.operators.spread import ROW_POSITION, count_rows_per_partition
from cabstand.storage.scratch import scratch_scope
from cabstand.storage.tables import Table
from cabstand.storage.warehouse import Warehouse

PICKUP_MONTH = "pickup_month"

# The current version of a trip is the greatest when ordered by these columns. Nulls sort lowest.
_VERSION_COLUMNS = ("filename", "total_amount", "fare_amount", "tip_amount")


def get_monthly_table(warehouse: Warehouse, name: str) -> Table:
    """Return a table partitioned by pickup month."""
    return warehouse.table(name, partition_by=PICKUP_MONTH)


def with_pickup_month(
    trips: DataFrame, pickup_col: str = "pickup_datetime"
) -> DataFrame:
    """Add the ``pickup_month`` partition column."""
    return trips.withColumn(PICKUP_MONTH, month_start(pickup_col))


def compute_totals_per_file(table: Table) -> DataFrame:
    """Return a trip table's ``row_count`` and summed ``total_amount`` per monthly source file."""
    grouped = table.read().groupBy("filename")
    return grouped.agg(
        count("*").alias("row_count"), F.sum("total_amount").alias("total_amount")
    )


def _read_affected_partitions(table: Table, batch: DataFrame) -> DataFrame:
    table.create(batch.drop(ROW_POSITION).schema)
    return table.read_partitions(
        count_rows_per_partition(batch, PICKUP_MONTH) if table.has_files() else []
    )


@scratch_scope()
def merge_new_trips(
    table: Table, batch: DataFrame, feed: Feed, file_by_file: bool = False
) -> None:
    """Insert raw rows whose trip key is not yet in the table, without updating or deleting existing rows.

    New rows with duplicate keys are all inserted. With ``file_by_file``, only rows from the first file that
    contains the key are inserted.
    """
    batch = with_pickup_month(ensure_deterministic(batch), feed.pickup)
    existing_df = _read_affected_partitions(table, batch)
    if file_by_file or table.has_files():
        batch = filter_new_rows(
            batch,
            existing_df,
            feed.trip_key,
            in_order_of="filename" if file_by_file else None,
        )
    table.append(batch)


def upsert(
    table: Table, batch: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> None:
    """Union a batch with the existing rows in its partitions, apply ``deduplicate`` and write the result."""
    merged_df = deduplicate(
        union_all([batch, _read_affected_partitions(table, batch)]).drop(PICKUP_MONTH)
    )
    write = table.rewrite if table.has_files() else table.append
    write(with_pickup_month(merged_df).select(*batch.columns))


def upsert_corrections(table: Table, batch: DataFrame, feed: Feed) -> None:
    """Upsert the version of each trip key from the latest file, tracking the ``first_file`` it appeared in.

    Existing and incoming rows are ranked the same way, so the upsert is idempotent and independent of batch order.
    """
    amount_cols = ("fare_amount", "tip_amount", "total_amount")
    versions = feed.without_prefix(batch).selectExpr(
        *TRIP_KEY, *amount_cols, "filename", "filename AS first_file"
    )
    upsert(table, with_pickup_month(versions), _get_latest_versions)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    # This is a sort-based aggregation, which is fastest with a high-cardinality leading key.
    return (
        versions.groupBy(
            "pickup_datetime", *(name for name in TRIP_KEY if name != "pickup_datetime")
        )
        .agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("version"),
            F.min("first_file").alias("first_file"),
        )
        .select(*TRIP_KEY, "version.*", "first_file")
    )
