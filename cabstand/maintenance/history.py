"""Combine the legacy CSV and newer Parquet yellow taxi feeds into a single history with a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstand.feeds import AMOUNT_TYPE, YELLOW, YELLOW_PARQUET
from cabstand.functions.parsing import parse_id
from cabstand.operators.frames import union_all

# Use the Parquet feed's columns and integer IDs, but keep the CSV feed's exact decimal amounts.
HISTORY_COLUMNS = {
    name: AMOUNT_TYPE if dtype == "double" else dtype
    for name, dtype in YELLOW_PARQUET.raw_columns.items()
}


def _conform_to_history_schema(trips: DataFrame) -> DataFrame:
    string_id_columns = [
        name
        for name, dtype in trips.dtypes
        if dtype == "string" and HISTORY_COLUMNS.get(name) == "bigint"
    ]
    cast_exprs = [
        f"try_cast({name} AS {dtype}) AS {name}"
        for name, dtype in HISTORY_COLUMNS.items()
        if name in trips.columns
    ]
    return trips.withColumns(
        {name: parse_id(name) for name in string_id_columns}
    ).selectExpr(*cast_exprs)


def build_yellow_history(csv_df: DataFrame, parquet_df: DataFrame) -> DataFrame:
    """Union both feeds under a common schema. Failed casts and columns missing from a feed become null."""
    return YELLOW.without_prefix(
        union_all(
            map(_conform_to_history_schema, (csv_df, parquet_df)), fill_missing=True
        )
    )
