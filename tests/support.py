"""Helpers for building test data and comparing results."""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import AMOUNT_TYPE, TIMESTAMP_TYPE, Feed, to_ddl
from cabstand.sources.datasets import TABLES, ZONE_COLUMNS, get_table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    AMOUNT_TYPE: pa.decimal128(18, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}
_STRING_PARSERS = {AMOUNT_TYPE: Decimal, TIMESTAMP_TYPE: datetime.fromisoformat}

ZONE_ROWS = [
    (1, "North", "Harbour", "Boro Zone"),
    (2, "North", "Harbour", "Boro Zone"),
    (3, "South", 'Mill, "Old" Side', "Yellow Zone"),
    (12, "South", "harbour", "Boro Boro boro"),
    (23, "East", " Søndre Café ", "Airfields"),
    (42, "East", "NA", ""),
    (264, "Unknown", "N/A", "N/A"),
]


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments) -> None:
    raise Stop


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or partial mappings. Amounts and timestamps may be given as strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]

    def build_column(name: str, data_type: str) -> pa.Array:
        parse = _STRING_PARSERS.get(data_type, str)
        raw_values = (record.get(name) for record in records)
        parsed_values = [
            parse(value) if isinstance(value, str) else value for value in raw_values
        ]
        return pa.array(parsed_values, _ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in columns.items()}
    )


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), to_ddl(columns))


def create_zones_df(spark: SparkSession) -> DataFrame:
    return create_df(spark, ZONE_COLUMNS, ZONE_ROWS)


def make_trip(
    feed: Feed,
    pickup: str | None = "2020-01-15 08:00:00",
    dropoff: str | None = None,
    **fields,
) -> dict:
    """Build a realistic raw trip record between two known zones, with ``fields`` overriding the defaults."""
    defaults = {
        "filename": f"{feed.service}_tripdata_2020-01.csv",
        feed.operator: "1",
        feed.pickup: pickup,
        feed.dropoff: dropoff,
        "pulocationid": "1",
        "dolocationid": "3",
        "trip_distance": "2.50",
        "fare_amount": "10.00",
        "total_amount": "12.00",
        "payment_type": 1,
    }
    return defaults | fields


def create_raw_trips_df(spark: SparkSession, feed: Feed, *trips: dict) -> DataFrame:
    return create_df(spark, feed.raw_columns, trips)


def format_csv_line(feed: Feed, record: Mapping) -> str:
    return ",".join(
        "" if record.get(name) is None else str(record[name]) for name in feed.fields
    )


def write_csv(path: Path, feed: Feed, *lines: str | Mapping) -> str:
    """Write raw lines or trip records to a CSV file with a header, gzipped if the path ends in ``.gz``."""
    csv_lines = [
        ",".join(feed.fields),
        *(
            line if isinstance(line, str) else format_csv_line(feed, line)
            for line in lines
        ),
    ]
    content = "".join(f"{csv_line}\n" for csv_line in csv_lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write every table to ``data_dir`` as Parquet and return the directory path. Tables without given rows are empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            create_arrow_table(columns, rows.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return _sort_rows(
        map(tuple, (rows.select(*columns) if columns else rows).collect())
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(rows: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert rows.columns == columns
    assert_same_rows(collect_sorted_rows(rows), expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
