"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from cabstand.feeds import to_ddl


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids starting Python workers on the executors."""
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return spark.createDataFrame(table, to_ddl(columns))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. It does not
    inline through a generator, so exploding a single-element array prevents repeated evaluation.
    """
    return df.withColumn(name, explode(array(expression)))
