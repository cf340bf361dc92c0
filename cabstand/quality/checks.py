"""Declarative column-level data quality checks, evaluated together in a single pass over a table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from cabstand.operators.lookups import broadcast_if_small

WARN = "warn"
ERROR = "error"

_CHECK_RESULT_TYPE = "struct<check_name: string, severity: string, failures: bigint>"


@dataclass(frozen=True)
class Check(ABC):
    """A validation rule for one column. A failure with severity ``error`` should block downstream builds."""

    name: str
    column: str
    _: KW_ONLY
    severity: str = WARN

    # Whether a candidate value fails only when duplicated, and whether failures count rows or distinct values.
    repeats_only: ClassVar[bool] = False
    counts_rows: ClassVar[bool] = False

    @abstractmethod
    def mark(self, df: DataFrame, candidate_column: str) -> DataFrame:
        """Add ``candidate_column``, holding the value as a string if it may violate the rule and null otherwise."""


class Unique(Check):
    """Check that non-null values are unique."""

    repeats_only = True

    def mark(self, df: DataFrame, candidate_column: str) -> DataFrame:
        return df.withColumn(candidate_column, col(self.column).cast("string"))


class NotNull(Check):
    """Check that the column contains no nulls."""

    counts_rows = True

    def mark(self, df: DataFrame, candidate_column: str) -> DataFrame:
        return df.withColumn(candidate_column, when(isnull(self.column), "null"))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in ``values``, using exact string comparison."""

    values: Sequence[object]

    def mark(self, df: DataFrame, candidate_column: str) -> DataFrame:
        string_value = col(self.column).cast("string")
        return df.withColumn(
            candidate_column,
            when(~string_value.isin(*map(str, self.values)), string_value),
        )


@dataclass(frozen=True)
class ForeignKey(Check):
    """Check that every non-null value exists in ``parent_key``, which must be a unique column of ``parent``."""

    parent: DataFrame
    parent_key: str

    counts_rows = True

    def mark(self, df: DataFrame, candidate_column: str) -> DataFrame:
        value = col(self.column)
        parent_value = col(candidate_column)
        parent_keys_df = broadcast_if_small(
            self.parent.select(col(self.parent_key).alias(candidate_column))
        )
        return df.join(parent_keys_df, value == parent_value, "left").withColumn(
            candidate_column, when(parent_value.isNull(), value.cast("string"))
        )


class _RowCountCheck(Check):
    """Flag every row so that the total row count is computed in the same pass as the checks."""

    counts_rows = True

    def mark(self, df: DataFrame, candidate_column: str) -> DataFrame:
        return df.withColumn(candidate_column, lit(""))


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per ``check_name`` and ``bad_value``, with the number of ``records`` that have that value."""
    candidate_columns = [f"_suspect_{index}" for index in range(len(checks))]
    for check, candidate_column in zip(checks, candidate_columns):
        df = check.mark(df, candidate_column)
    is_uniqueness_check = col("check_name").isin(
        [check.name for check in checks if check.repeats_only]
    )
    return (
        df.select(*candidate_columns)
        .toDF(*(check.name for check in checks))
        .unpivot([], None, "check_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("check_name", "bad_value")
        .agg(count("*").alias("records"))
        .filter(~is_uniqueness_check | (col("records") > 1))
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``failures``, ``rows_checked`` and ``status`` (``pass`` or the check's severity)."""
    row_count_check = _RowCountCheck("_every_row", "")

    def count_failures(check: Check) -> Column:
        failure_count = when(
            col("check_name") == check.name, col("records") if check.counts_rows else 1
        )
        return coalesce(F.sum(failure_count), lit(0))

    result_structs = [
        struct(lit(check.name), lit(check.severity), count_failures(check)).cast(
            _CHECK_RESULT_TYPE
        )
        for check in checks
    ]
    return (
        find_violations(df, [*checks, row_count_check])
        .agg(
            array(result_structs).alias("outcomes"),
            count_failures(row_count_check).alias("rows_checked"),
        )
        .selectExpr("inline(outcomes)", "rows_checked")
        .withColumn("status", expr("if(failures = 0, 'pass', severity)"))
    )
