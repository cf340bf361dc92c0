"""Idempotent loads of monthly taxi CSV files into raw tables.

Each file is loaded in full or not at all. Rows are fingerprinted and inserted only if the fingerprint is not already
in the target table. A range of months runs as one job, with the same result as loading them sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, unhex, when
from pyspark.sql.types import StructType

from cabstand.feeds import COLUMN_COMMENTS, TAXI_FEEDS, Feed, get_feed
from cabstand.functions.keys import fingerprint
from cabstand.functions.times import date_of, month_start
from cabstand.ingest.lake import land_csv_months, overwrite_month_partitions
from cabstand.operators.frames import union_all
from cabstand.operators.merge import filter_new_rows
from cabstand.operators.spread import (
    ROW_POSITION,
    count_rows_per_partition,
    with_row_position,
)
from cabstand.sources.csv_lines import (
    BROKEN,
    SURPLUS_FIELDS,
    numbered_within_file,
    parse_lines,
    read_data_lines,
)
from cabstand.sources.monthly_files import (
    Month,
    build_file_name,
    find_files,
    month_range,
)
from cabstand.storage.scratch import materialize, scratch_scope
from cabstand.storage.tables import Table
from cabstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

_PARTITION_FUNCTIONS = {"pickup_date": date_of, "pickup_month": month_start}


@dataclass(frozen=True)
class LoadRules:
    """Validation, deduplication and partitioning settings for a type of raw table."""

    table_suffix: str
    fatal_problems: tuple[str, ...]
    stop_at_failure: bool
    fingerprinted_amounts: tuple[str, ...]
    binary_fingerprint: bool
    partition_by: str

    def table(self, warehouse: Warehouse, feed: Feed) -> Table:
        """Return the target table for a feed under these rules."""
        return warehouse.table(f"{feed.service}_{self.table_suffix}", self.partition_by)


# Any malformed line fails its file. A trip resent with a different distance or fare is inserted as a new row.
STRICT_RULES = LoadRules(
    table_suffix="records",
    fatal_problems=(*BROKEN, SURPLUS_FIELDS),
    stop_at_failure=True,
    fingerprinted_amounts=("trip_distance", "fare_amount"),
    binary_fingerprint=False,
    partition_by="pickup_month",
)

# Extra fields are ignored, a failed file does not block the others, and the first version of a trip is kept.
TOLERANT_RULES = LoadRules(
    table_suffix="trips",
    fatal_problems=BROKEN,
    stop_at_failure=False,
    fingerprinted_amounts=(),
    binary_fingerprint=True,
    partition_by="pickup_date",
)


@dataclass(frozen=True)
class FileOutcome:
    """Load result for one monthly file: ``loaded``, ``failed`` with a ``reason``, or ``skipped`` after a failure."""

    service: str
    month: Month
    status: str
    data_lines: int
    reason: str | None = None


class LoadFailedError(Exception):
    """Raised when a monthly file is missing or contains a malformed line. The target table is unchanged."""


def load_month(
    warehouse: Warehouse, folder: str, service: str, year: int, month: int
) -> FileOutcome:
    """Load one file into ``<service>_records`` in strict mode, raising ``LoadFailedError`` on failure."""
    (outcome,) = load_files(
        warehouse,
        folder,
        get_feed(service, TAXI_FEEDS),
        [Month(year, month)],
        STRICT_RULES,
    )
    if outcome.status == FAILED:
        raise LoadFailedError(
            f"{build_file_name(service, outcome.month)}: {outcome.reason}"
        )
    return outcome


def backfill(
    warehouse: Warehouse, folder: str, service: str, start_month: str, end_month: str
) -> list[FileOutcome]:
    """Load an inclusive month range into ``<service>_records`` in strict mode, stopping at the first failure."""
    return load_files(
        warehouse,
        folder,
        get_feed(service, TAXI_FEEDS),
        month_range(start_month, end_month),
        STRICT_RULES,
    )


def land_and_load(
    warehouse: Warehouse,
    source: str,
    lake: str,
    service: str,
    start_month: str | None = None,
    end_month: str | None = None,
) -> list[FileOutcome]:
    """Land one month, a range or all months in the lake, then load the landed files into ``<service>_trips``."""
    feed = get_feed(service, TAXI_FEEDS)
    months = month_range(start_month, end_month) if start_month else None
    landed_months = land_csv_months(warehouse.spark, source, lake, feed, months)
    return load_files(warehouse, lake, feed, months or landed_months, TOLERANT_RULES)


@scratch_scope()
def load_files(
    warehouse: Warehouse, folder: str, feed: Feed, months: list[Month], rules: LoadRules
) -> list[FileOutcome]:
    """Parse the files for ``months`` once into scratch storage, validate each, and insert new rows from valid ones."""
    files = find_files(warehouse.spark, folder, feed.service, months)
    lines_df = read_data_lines(warehouse.spark, files.values())
    staged_df = with_row_position(
        materialize(
            _build_table_rows(parse_lines(lines_df, feed.fields), feed, rules),
            warehouse.spark,
        )
    )
    table = rules.table(warehouse, feed)
    table.create(
        _with_column_comments(staged_df.drop("problem", ROW_POSITION).schema, feed),
        f"Raw {feed.service} taxi trips",
    )

    outcomes = _validate_files(staged_df, files, feed, months, rules)
    valid_filenames = [
        build_file_name(feed.service, outcome.month)
        for outcome in outcomes
        if outcome.status == LOADED
    ]
    if valid_filenames:
        batch_df = staged_df.filter(col("filename").isin(valid_filenames)).drop(
            "problem"
        )
        if len(valid_filenames) > 1 or table.has_files():
            batch_df = filter_new_rows(
                batch_df,
                _prune_target_partitions(table, batch_df, feed),
                ["unique_row_id"],
                in_order_of="filename",
            )
        table.append(batch_df)
        logger.info(
            "%s now has the new rows of %s", table.name, ", ".join(valid_filenames)
        )
    return outcomes


def _build_table_rows(parsed_df: DataFrame, feed: Feed, rules: LoadRules) -> DataFrame:
    row_id = fingerprint(
        {
            name: feed.fields[name]
            for name in (*feed.trip_key, *rules.fingerprinted_amounts)
        }
    )
    derived_columns = {
        "unique_row_id": unhex(row_id) if rules.binary_fingerprint else row_id,
        rules.partition_by: _PARTITION_FUNCTIONS[rules.partition_by](feed.pickup),
    }
    return parsed_df.withColumns(derived_columns).selectExpr(
        "unique_row_id", *feed.raw_columns, rules.partition_by, "problem"
    )


def _with_column_comments(schema: StructType, feed: Feed) -> StructType:
    commented_schema = StructType()
    for field in schema:
        comment = COLUMN_COMMENTS[field.name.removeprefix(feed.time_prefix)]
        commented_schema.add(field.name, field.dataType, metadata={"comment": comment})
    return commented_schema


def _validate_files(
    staged_df: DataFrame,
    available_months: Collection[Month],
    feed: Feed,
    months: list[Month],
    rules: LoadRules,
) -> list[FileOutcome]:
    is_fatal = col("problem").isin(*rules.fatal_problems)
    file_stats = (
        staged_df.groupBy("filename").agg(count("*"), count_if(is_fatal)).collect()
    )
    counts_by_file = {
        filename: (line_count, malformed_count)
        for filename, line_count, malformed_count in file_stats
    }
    outcomes, skip_remaining = [], False
    for month in months:
        filename = build_file_name(feed.service, month)
        line_count, malformed_count = counts_by_file.get(filename, (0, 0))
        if skip_remaining:
            outcomes.append(FileOutcome(feed.service, month, SKIPPED, line_count))
        elif malformed_count or month not in available_months:
            reason = (
                f"{malformed_count} of {line_count} lines are faulty"
                if malformed_count
                else "the file is missing"
            )
            logger.warning("%s was not loaded: %s", filename, reason)
            outcomes.append(
                FileOutcome(feed.service, month, FAILED, line_count, reason)
            )
            skip_remaining = rules.stop_at_failure
        else:
            outcomes.append(FileOutcome(feed.service, month, LOADED, line_count))
    return outcomes


def _prune_target_partitions(
    table: Table, batch_df: DataFrame, feed: Feed
) -> DataFrame:
    """Read only the partitions that may contain the batch's fingerprints, avoiding a full table scan.

    Partitions are derived from trip timestamps because a file can contain trips from other months. A trip with only
    a drop-off time has the same fingerprint as one with only that time as its pickup, so both that time's partition
    and the null partition are read.
    """
    if not table.has_files():
        return table.read()
    partition_fn = _PARTITION_FUNCTIONS[table.partition_by]
    partition_values_df = batch_df.select(
        coalesce(partition_fn(feed.pickup), partition_fn(feed.dropoff)).alias("period")
    )
    return table.read_partitions(
        [*count_rows_per_partition(partition_values_df, "period"), None]
    )


def read_months(
    spark: SparkSession,
    folder: str,
    start_month: str,
    end_month: str,
    quarantine_path: str,
    feeds: Sequence[Feed] = TAXI_FEEDS,
) -> DataFrame:
    """Read an inclusive range of monthly files as typed rows with ``service`` and ``filename`` columns.

    Extra fields are ignored. Malformed lines do not fail their file: they are written, with their position and error
    type, to the Parquet dataset at ``quarantine_path``. Each read overwrites that file's quarantine partition.
    """
    files_by_feed = {
        feed: find_files(
            spark, folder, feed.service, month_range(start_month, end_month)
        )
        for feed in feeds
    }
    is_malformed = col("problem").isin(*BROKEN)

    def parse_feed(feed: Feed) -> DataFrame:
        lines_df = read_data_lines(spark, files_by_feed[feed].values())
        return feed.without_prefix(parse_lines(lines_df, feed.fields)).selectExpr(
            f"'{feed.service}' AS service", "*"
        )

    parsed_df = union_all(map(parse_feed, feeds), fill_missing=True)
    staged_df = materialize(
        parsed_df.withColumn("line_text", when(is_malformed, col("line_text"))), spark
    )
    diagnostic_columns = [
        "file_path",
        "split_start",
        "line_no",
        "problem",
        "field_count",
        "bad_field",
        "line_text",
    ]
    malformed_df = numbered_within_file(
        staged_df.filter(is_malformed).select("filename", *diagnostic_columns),
        staged_df,
    ).drop("split_start")
    overwrite_month_partitions(
        malformed_df,
        quarantine_path,
        (
            build_file_name(feed.service, month)
            for feed in feeds
            for month in files_by_feed[feed]
        ),
    )
    return staged_df.filter(col("problem").isNull() | ~is_malformed).drop(
        *diagnostic_columns
    )
