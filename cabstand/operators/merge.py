"""Skew-resistant anti and semi joins for filtering a batch by key, as in an insert-only merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, expr, lit, struct, xxhash64

from cabstand.operators.lookups import broadcast_if_small, join_null_safe
from cabstand.operators.spread import ROW_POSITION, with_row_position
from cabstand.storage.scratch import materialize

_ROWS_PER_CHUNK = 100_000
# Struct comparison is null-safe. The hash comes first because Spark sorts numbers much faster than structs.
_HASHED_KEY_COLUMNS = ["_hash", "_key"]


def filter_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    in_order_of: str | None = None,
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``existing_df``, using null-safe equality.

    The batch is not deduplicated: new rows that share a key are all returned. If ``in_order_of`` names a
    non-null column, such as the file name, the result is equivalent to one merge per value in ascending
    order, so each key's rows come from the first file that contains it.

    The batch must come from ``with_row_position`` or ``ensure_deterministic``. Only keys are shuffled to
    identify new rows, once per batch chunk in which they occur. Rejected keys are then anti-joined back on
    key and chunk, so the rows of a hot key are not concentrated in one task.
    """
    chunk_columns = [in_order_of, "_chunk"] if in_order_of else ["_chunk"]
    batch_df = _with_chunk_id(batch_df)
    existing_keys_df = _select_distinct_keys(existing_df, keys).withColumn(
        "_held", lit(True)
    )
    is_rejected = col("_held").isNotNull()
    if in_order_of:
        is_rejected |= (
            dense_rank().over(
                Window.partitionBy(*_HASHED_KEY_COLUMNS).orderBy(in_order_of)
            )
            > 1
        )
    flagged_keys_df = (
        _select_distinct_keys(batch_df, keys, *chunk_columns)
        .join(existing_keys_df, _HASHED_KEY_COLUMNS, "left")
        .withColumn("_refused", is_rejected)
    )
    rejected_keys_df = materialize(
        flagged_keys_df.filter("_refused").select("_key.*", *chunk_columns)
    )
    return join_null_safe(
        batch_df,
        broadcast_if_small(rejected_keys_df),
        [*keys, *chunk_columns],
        "left_anti",
    ).drop("_chunk")


def filter_matching_rows(
    batch_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is in ``lookup_df``.

    See ``filter_new_rows`` for null handling, skew handling and the requirements on the batch.
    """
    batch_df = _with_chunk_id(batch_df)
    joined_df = _select_distinct_keys(batch_df, keys, "_chunk").join(
        _select_distinct_keys(lookup_df, keys), _HASHED_KEY_COLUMNS, "left_semi"
    )
    matched_keys_df = materialize(joined_df.select("_key.*", "_chunk"))
    return join_null_safe(
        batch_df, broadcast_if_small(matched_keys_df), [*keys, "_chunk"], "left_semi"
    ).drop("_chunk")


def ensure_deterministic(batch_df: DataFrame) -> DataFrame:
    """Return a batch whose rows and row positions are stable across scans, materializing it only if needed."""
    return (
        batch_df
        if ROW_POSITION in batch_df.columns
        else with_row_position(materialize(batch_df))
    )


def _with_chunk_id(batch_df: DataFrame) -> DataFrame:
    return batch_df.withColumn("_chunk", expr(f"{ROW_POSITION} DIV {_ROWS_PER_CHUNK}"))


def _select_distinct_keys(
    df: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    return (
        df.select(xxhash64(*keys), struct(*keys), *extra_columns)
        .toDF(*_HASHED_KEY_COLUMNS, *extra_columns)
        .distinct()
    )
