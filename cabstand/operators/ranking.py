"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    ``order`` holds SQL sort expressions such as ``"trips DESC"``. Because the row number is compared with a
    constant, Spark also applies the limit before the shuffle (``WindowGroupLimit``), so each input task
    shuffles at most ``n`` rows per group regardless of group size.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    )
    return df.withColumn("place", row_number).filter(f"place <= {n:d}")


def nth_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the ``n``-th row of each group, omitting groups with fewer than ``n`` rows."""
    return top_n_per_group(df, keys, order, n).filter(f"place = {n:d}").drop("place")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(df, keys, order, 1).drop("place")
