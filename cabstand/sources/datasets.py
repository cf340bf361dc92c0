"""Schemas and readers for the raw tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import (
    FHV,
    GREEN,
    TIMESTAMP_TYPE,
    YELLOW,
    YELLOW_PARQUET,
    Feed,
    to_ddl,
)

ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
LINE_COLUMNS = {"filename": "string", "line_no": "bigint", "line_text": "string"}
MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "sent_at": TIMESTAMP_TYPE,
    "payload": "string",
}
PAGE_COLUMNS = {"page_no": "bigint", "body": "string"}

TABLES = {
    "green_trips": GREEN.raw_columns,
    "yellow_trips": YELLOW.raw_columns,
    "fhv_trips": FHV.raw_columns,
    "yellow_parquet_trips": YELLOW_PARQUET.raw_columns,
    "taxi_zones": ZONE_COLUMNS,
    "trip_csv_lines": LINE_COLUMNS,
    "trip_messages": MESSAGE_COLUMNS,
    "ride_pages": PAGE_COLUMNS,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[table])).parquet(
        get_table_path(data_dir, table)
    )


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...]
) -> dict[Feed, DataFrame]:
    """Read the raw trips table for each of the given CSV feeds."""
    return {
        feed: read_table(spark, data_dir, f"{feed.service}_trips") for feed in feeds
    }
