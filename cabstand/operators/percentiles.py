"""Exact percentiles from value counts.

Spark's ``percentile`` buffers an entire group in one task's memory. This module first aggregates rows into a
histogram, so the tasks that rank a group process only its distinct values, using a sort that can spill to disk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, isnull, when

from cabstand.operators.lookups import join_null_safe


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    *,
    interpolate: bool = True,
    counts: Mapping[str, Column] | None = None,
    range_width: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column for each entry of ``percentiles`` (name to fraction).

    Nulls are ignored, and an all-null group gets null percentiles. For n values in ascending order,
    percentile p is the linearly interpolated double at position 1 + p * (n - 1). If ``interpolate`` is
    false, it is the value at position ceil(p * n), the nearest rank.

    ``counts`` maps output column names to conditions whose matching rows are counted per group in the same pass.

    Values in cents or whole seconds have low cardinality regardless of group size. For high-cardinality
    values, set ``range_width`` to split them into buckets of that width, which are ranked in parallel.

    For pre-aggregated input, ``weight`` names the column that holds each value's frequency.
    """
    counts = counts or {}
    frequency = (
        F.sum(when(isnull(value), 0).otherwise(col(weight))) if weight else count(value)
    )
    histogram_df = df.groupBy(*keys, value).agg(
        frequency.alias("_weight"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    if range_width is None:
        ranked_df = _with_cumulative_weight(histogram_df, keys, value)
    else:
        ranked_df = _with_cumulative_weight_by_range(
            histogram_df, keys, value, range_width
        )
    percentile_fn = (
        _interpolated_percentile if interpolate else _nearest_rank_percentile
    )
    return ranked_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts),
        *(
            percentile_fn(value, Fraction(str(fraction))).alias(name)
            for name, fraction in percentiles.items()
        ),
    )


def _with_cumulative_weight(
    histogram_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add ``_rank``, the cumulative weight through each row, and ``_total``, the group's total weight."""
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "_rank": F.sum("_weight").over(running_window),
            "_total": F.sum("_weight").over(full_window),
        }
    )


def _with_cumulative_weight_by_range(
    histogram_df: DataFrame, keys: Sequence[str], value: str, width: int
) -> DataFrame:
    range_keys = [*keys, "_range"]
    bucketed_df = histogram_df.withColumn("_range", floor(col(value) / width))
    range_weights_df = bucketed_df.groupBy(*range_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets_df = _with_cumulative_weight(range_weights_df, keys, "_range").selectExpr(
        *range_keys, "_rank - _weight AS _below", "_total"
    )
    local_ranks_df = _with_cumulative_weight(bucketed_df, range_keys, value).drop(
        "_total"
    )
    return join_null_safe(local_ranks_df, offsets_df, range_keys).withColumn(
        "_rank", expr("_below + _rank")
    )


def _value_at_rank_sql(value: str, rank_sql: str) -> str:
    return f"min(CASE WHEN _rank >= {rank_sql} THEN {value} END)"


def _nearest_rank_percentile(value: str, p: Fraction) -> Column:
    return expr(
        _value_at_rank_sql(
            value, f"(_total * {p.numerator} + {p.denominator - 1}) DIV {p.denominator}"
        )
    )


def _interpolated_percentile(value: str, p: Fraction) -> Column:
    # Use integer arithmetic for positions: in floating point, 0.9 * 10 may fall on either side of 9.
    scaled_offset = f"(_total - 1) * {p.numerator}"
    lower = f"double({_value_at_rank_sql(value, f'1 + {scaled_offset} DIV {p.denominator}')})"
    upper = f"double({_value_at_rank_sql(value, f'least(2 + {scaled_offset} DIV {p.denominator}, _total)')})"
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_offset} % {p.denominator}) / {p.denominator})"
    )
