"""Balanced repartitioning, even when the data is skewed toward one partition or one duplicated row.

Hashing a row's values cannot separate exact duplicates, and a random salt is not deterministic across task
retries. Rows are therefore distributed by their position in the source Parquet files.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.lookups import (
    broadcast_if_small,
    estimated_bytes,
    join_null_safe,
)
from cabstand.session import get_parallelism

ROW_POSITION = "_place"

_MAX_ROWS_PER_TASK = 5_000_000
# Opening and closing a file takes about as long as writing this many rows.
_FILE_OVERHEAD_ROWS = 10_000

_MIN_REPARTITION_BYTES = 256 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def may_underutilize_cores(parquet_df: DataFrame) -> bool:
    """Return whether a non-trivial input has less than one full row group per core. Scans cannot split row groups."""
    return (
        _MIN_REPARTITION_BYTES
        < estimated_bytes(parquet_df)
        < _ROW_GROUP_BYTES * get_parallelism(parquet_df.sparkSession)
    )


def repartition_if_small(parquet_df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition before expensive parsing if the scan may leave cores idle. Large inputs are unchanged."""
    if may_underutilize_cores(parquet_df):
        return parquet_df.repartition(
            get_parallelism(parquet_df.sparkSession), unique_key
        )
    return parquet_df


def with_row_position(parquet_df: DataFrame) -> DataFrame:
    """Add a row position that is consecutive within each Parquet file and stable across scans."""
    return parquet_df.withColumn(
        ROW_POSITION,
        expr("shiftright(xxhash64(_metadata.file_path), 1) + _metadata.row_index"),
    )


def count_rows_per_partition(df: DataFrame, partition_column: str) -> dict:
    """Collect the row count per partition value. Values are days, months or monthly files, so the result is small."""
    return dict(df.groupBy(partition_column).count().collect())


def rebalance_for_write(positioned_df: DataFrame, partition_column: str) -> DataFrame:
    """Balance the write load across tasks: small partitions share a task and large ones span several."""
    row_counts = count_rows_per_partition(positioned_df, partition_column)
    *start_slots, total_slots = accumulate(
        (count + _FILE_OVERHEAD_ROWS for count in row_counts.values()), initial=0
    )
    slots_per_task = min(
        max(
            total_slots // get_parallelism(positioned_df.sparkSession) + 1,
            2 * _FILE_OVERHEAD_ROWS,
        ),
        _MAX_ROWS_PER_TASK,
    )
    spans = [
        count if 2 * count > slots_per_task else 1 for count in row_counts.values()
    ]
    return _repartition_by_slot(
        positioned_df,
        partition_column,
        list(zip(row_counts, start_slots, spans)),
        slots_per_task,
    )


def repartition_by_file_count(
    positioned_df: DataFrame, partition_column: str, file_counts: Mapping[object, int]
) -> DataFrame:
    """Distribute each partition's rows evenly over dedicated tasks, one per output file in ``file_counts``."""
    return _repartition_by_slot(
        positioned_df,
        partition_column,
        list(
            zip(
                file_counts,
                accumulate(file_counts.values(), initial=0),
                file_counts.values(),
            )
        ),
        1,
    )


def _repartition_by_slot(
    positioned_df: DataFrame,
    partition_column: str,
    slot_ranges: list[tuple],
    slots_per_task: int,
) -> DataFrame:
    """Hash each row to a slot in its partition's range, given as (partition value, start slot, slot count)."""
    if not slot_ranges:
        return positioned_df.drop(ROW_POSITION).limit(0)
    schema = {
        partition_column: dict(positioned_df.dtypes)[partition_column],
        "_start": "bigint",
        "_span": "bigint",
    }
    lookup_df = broadcast_if_small(
        create_small_dataframe(positioned_df.sparkSession, slot_ranges, schema)
    )
    _, last_start, last_span = slot_ranges[-1]
    num_tasks = (last_start + last_span - 1) // slots_per_task + 1
    task_id = expr(
        f"int((_start + pmod(xxhash64({ROW_POSITION}), _span)) DIV {slots_per_task})"
    )
    assigned_df = (
        join_null_safe(positioned_df, lookup_df, [partition_column])
        .withColumn("_task", task_id)
        .drop(ROW_POSITION, "_start", "_span")
    )
    return assigned_df.repartitionById(num_tasks, "_task").drop("_task")
