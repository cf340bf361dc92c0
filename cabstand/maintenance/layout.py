"""Manage the physical layout of tables: partitioning, clustering, file sizing and compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cabstand.functions.times import date_of
from cabstand.operators.lookups import join_null_safe
from cabstand.operators.spread import (
    repartition_by_file_count,
    count_rows_per_partition,
    with_row_position,
)
from cabstand.storage.scratch import materialize
from cabstand.storage.tables import Table
from cabstand.storage.warehouse import Warehouse

ROWS_PER_FILE = 500_000


def get_yellow_by_dropoff_date_table(warehouse: Warehouse) -> Table:
    """Return the copy of the yellow Parquet feed that is partitioned for queries on drop-off time."""
    return warehouse.table("yellow_by_dropoff_date", partition_by="dropoff_date")


def write_clustered(
    table: Table,
    parquet_df: DataFrame,
    timestamp_col: str,
    cluster_by: str = "vendorid",
) -> DataFrame:
    """Overwrite a table, partitioned by the date of ``timestamp_col`` and sorted by ``cluster_by``, and read it back.

    This enables partition pruning on the date and data skipping on ``cluster_by`` using file statistics.
    """
    return table.replace(
        with_row_position(parquet_df).withColumn(
            table.partition_by, date_of(timestamp_col)
        ),
        sort_by=[cluster_by],
    )


def write_balanced_files(
    table: Table, parquet_df: DataFrame, num_files: int
) -> DataFrame:
    """Overwrite a partitioned table with ``num_files`` similarly sized files per partition, and read it back."""
    target_file_counts = dict.fromkeys(
        count_rows_per_partition(parquet_df, table.partition_by), num_files
    )
    return table.replace(
        repartition_by_file_count(
            with_row_position(parquet_df), table.partition_by, target_file_counts
        ),
        balance=False,
    )


def count_rows_per_file(
    table_df: DataFrame, partition_by: str, *aggregates: Column
) -> DataFrame:
    """Return one row per non-empty data file, with its partition, ``file_rows`` count and any extra ``aggregates``."""
    grouped_by_file = table_df.groupBy(
        partition_by, col("_metadata.file_path").alias("file_path")
    )
    return grouped_by_file.agg(count("*").alias("file_rows"), *aggregates)


def get_partition_sizes(table: Table) -> DataFrame:
    """Return each partition's ``row_count`` and number of ``files``."""
    file_stats_df = count_rows_per_file(table.read(), table.partition_by)
    return file_stats_df.groupBy(table.partition_by).agg(
        F.sum("file_rows").alias("row_count"), count("*").alias("files")
    )


def compact(table: Table, target_rows: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite only the partitions that have more files than needed at ``target_rows`` rows per file.

    Returns the partition sizes before compaction. An interrupted run never loses or duplicates rows; see
    ``Table.rewrite``.
    """
    partition_col = table.partition_by
    before_df = materialize(get_partition_sizes(table))
    targets_df = before_df.withColumn(
        "needed", expr(f"ceil(row_count / {target_rows:d})")
    )
    target_file_counts = dict(
        targets_df.filter("files > needed").select(partition_col, "needed").collect()
    )
    if target_file_counts:
        table.rewrite(
            repartition_by_file_count(
                with_row_position(table.read_partitions(target_file_counts)),
                partition_col,
                target_file_counts,
            ),
            balance=False,
        )
    return before_df


def compact_trips(table: Table, target_rows: int = ROWS_PER_FILE) -> DataFrame:
    """Compact a trip table and return each partition's resulting row count, total amount and before/after file counts."""
    partition_col = table.partition_by
    before_df = compact(table, target_rows).selectExpr(
        partition_col, "files AS files_before"
    )
    after_df = (
        count_rows_per_file(
            table.read(), partition_col, F.sum("total_amount").alias("amount")
        )
        .groupBy(partition_col)
        .agg(
            expr("sum(file_rows) AS row_count"),
            expr("CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount"),
            expr("count(*) AS files_after"),
        )
    )
    comparison_df = join_null_safe(after_df, before_df, [partition_col])
    return comparison_df.select(
        partition_col, "row_count", "total_amount", "files_before", "files_after"
    )
