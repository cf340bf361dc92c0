"""Joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cabstand.functions.names import quote_identifier

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For file sources it is based on file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame is small enough to broadcast."""
    return estimated_bytes(rows) <= limit_bytes


def broadcast_if_small(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table is within ``limit_bytes``.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup_df) if is_small(lookup_df, limit_bytes) else lookup_df


def join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``rows``."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
        for key, alias in aliases.items()
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
