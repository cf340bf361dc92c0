"""Exact column-level profiling for arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, lit, map_from_arrays

from cabstand.feeds import AMOUNT_TYPE, TIMESTAMP_TYPE
from cabstand.functions.names import quote_identifier
from cabstand.operators.frames import union_all

# Metric name -> (applicable type family, aggregate expression, result type).
_RANGE_METRICS = {
    "min_number": (AMOUNT_TYPE, "min(value)", AMOUNT_TYPE),
    "max_number": (AMOUNT_TYPE, "max(value)", AMOUNT_TYPE),
    "min_time": (TIMESTAMP_TYPE, "min(value)", TIMESTAMP_TYPE),
    "max_time": (TIMESTAMP_TYPE, "max(value)", TIMESTAMP_TYPE),
    "max_length": ("string", "max(length(value))", "bigint"),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count, distinct count, and min/max value or max string length per table and column.

    Columns of the same type are unpivoted and counted by value, so each column is scanned once and
    skewed values are partially aggregated before the shuffle.
    """
    profiles = []
    for table_name, df in tables.items():
        columns_by_type: dict[str, list[str]] = {}
        for column, data_type in df.dtypes:
            columns_by_type.setdefault(
                AMOUNT_TYPE if data_type == "int" else data_type, []
            ).append(column)
        profiles += [
            _profile_type_family(df, columns, type_family).select(
                lit(table_name).alias("table_name"), "*"
            )
            for type_family, columns in columns_by_type.items()
        ]
    return union_all(profiles)


def _profile_type_family(
    df: DataFrame, columns: list[str], type_family: str
) -> DataFrame:
    value_counts_df = (
        df.selectExpr(
            *(
                f"CAST({quote_identifier(name)} AS {type_family}) AS {quote_identifier(name)}"
                for name in columns
            )
        )
        .unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name")
    )
    range_exprs = (
        expr(
            f"CAST({agg_expr if metric_family == type_family else 'NULL'} AS {data_type}) AS {name}"
        )
        for name, (metric_family, agg_expr, data_type) in _RANGE_METRICS.items()
    )
    return (
        union_all([value_counts_df, column_names_df], fill_missing=True)
        .groupBy("column_name")
        .agg(
            expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count"),
            expr("count(value) AS distinct_count"),
            *range_exprs,
        )
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each column's non-null count along with the total row count."""
    counts = expr(
        f"array({', '.join(f'count({quote_identifier(name)})' for name in df.columns)})"
    )
    totals_df = df.agg(
        map_from_arrays(lit(df.columns), counts).alias("filled"),
        count("*").alias("row_count"),
    )
    return totals_df.selectExpr(
        "explode(filled) AS (column_name, filled_values)", "row_count"
    )
