"""Roll back the insert-only load of a monthly source file."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cabstand.feeds import Feed
from cabstand.maintenance.merging import PICKUP_MONTH, with_pickup_month
from cabstand.operators.frames import union_all
from cabstand.operators.merge import (
    filter_matching_rows,
    filter_new_rows,
    ensure_deterministic,
)
from cabstand.operators.spread import (
    ROW_POSITION,
    count_rows_per_partition,
    with_row_position,
)
from cabstand.storage.files import FileSystem
from cabstand.storage.scratch import scratch_scope
from cabstand.storage.tables import Table

logger = logging.getLogger(__name__)


@scratch_scope()
def withdraw_file(table: Table, sources: DataFrame, feed: Feed, filename: str) -> None:
    """Restore a monthly table to the state it would have if ``filename`` had never been merged.

    ``sources`` holds the raw rows of the merged files. The withdrawn file's rows are deleted, and each trip key left
    without rows is backfilled with all its rows from the first other file that contains it. Withdrawn files are
    logged and excluded from backfills unless merged again. Withdrawing an unknown or already withdrawn file is a no-op.

    Only data files that contain withdrawn rows are rewritten, however many partitions those rows span.
    The files are swapped in a single step, so an interrupted job can safely be rerun.
    """
    if table.partition_by != PICKUP_MONTH:
        raise ValueError(
            f"{table.name} is not a table that trips are merged into by pickup month"
        )
    sources = with_pickup_month(ensure_deterministic(sources), feed.pickup)
    table.create(sources.drop(ROW_POSITION).schema)
    is_withdrawn = col("filename").eqNullSafe(filename)
    data_files = table.files_with(is_withdrawn)
    if data_files or not sources.filter(is_withdrawn).isEmpty():
        # Log the withdrawal first, even if all of the file's rows were skipped as duplicates of earlier files:
        # they must not be backfilled when those files are withdrawn.
        FileSystem(table.spark, table.path).mark(
            f"{_get_withdrawal_log_path(table)}/{quote(filename, safe='')}"
        )
    if not data_files:
        logger.warning("%s has no rows of %s", table.name, filename)
        return

    affected_df = with_row_position(table.read_files(data_files))
    withdrawn_df = affected_df.filter(is_withdrawn)
    active_sources = sources.filter(
        ~col("filename").isin(filename, *_get_purged_files(table))
    )
    candidates_df = _filter_by_months(
        active_sources, count_rows_per_partition(withdrawn_df, PICKUP_MONTH)
    )
    matched_df = ensure_deterministic(
        filter_matching_rows(candidates_df, withdrawn_df, feed.trip_key).drop(
            ROW_POSITION
        )
    )
    retained_df = table.read_partitions(
        count_rows_per_partition(matched_df, PICKUP_MONTH)
    ).filter(~is_withdrawn)
    backfill_df = filter_new_rows(
        matched_df, retained_df, feed.trip_key, in_order_of="filename"
    )
    table.exchange_files(
        data_files, union_all([affected_df.filter(~is_withdrawn), backfill_df])
    )
    logger.info(
        "took %s out of %d data files of %s", filename, len(data_files), table.name
    )


def _get_withdrawal_log_path(table: Table) -> str:
    return f"{table.state_folder}/withdrawn"


def _get_purged_files(table: Table) -> set[str]:
    """Return the withdrawn source files that have no rows in the table."""
    withdrawn_files = set(
        map(
            unquote,
            FileSystem(table.spark, table.path).names(_get_withdrawal_log_path(table)),
        )
    )
    row_counts = count_rows_per_partition(
        table.read().filter(col("filename").isin(*withdrawn_files)), "filename"
    )
    return withdrawn_files.difference(row_counts)


def _filter_by_months(trips: DataFrame, months: Collection[date | None]) -> DataFrame:
    month = col(PICKUP_MONTH)
    return trips.filter(
        month.isin([*filter(None, months)]) | (month.isNull() & lit(None in months))
    )
