"""Load rides from the paginated JSON source into a table with a fixed schema."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_keys, map_values, transform

from cabstand.feeds import TIMESTAMP_TYPE
from cabstand.functions.json_values import json_kind, json_scalar, snake_case
from cabstand.functions.parsing import parse_text
from cabstand.sources.pages import parse_page_records, read_pages
from cabstand.storage.scratch import scratch_scope
from cabstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RIDE_COLUMNS = {
    "vendor_name": "string",
    "trip_pickup_date_time": TIMESTAMP_TYPE,
    "trip_dropoff_date_time": TIMESTAMP_TYPE,
    "passenger_count": "bigint",
    "trip_distance": "double",
    "payment_type": "string",
    "fare_amt": "double",
    "tip_amt": "double",
    "total_amt": "double",
    "surcharge_amt": "double",
    "driver_note": "string",
}


def parse_rides(
    pages_df: DataFrame, columns: Mapping[str, str] = RIDE_COLUMNS
) -> DataFrame:
    """Parse pages into one row per record. Fields map to columns by snake_case name; type mismatches become null."""
    records_df = parse_page_records(pages_df).withColumns(
        {
            "names": transform(map_keys("fields"), snake_case),
            "values": map_values("fields"),
        }
    )
    value_exprs = (
        f"get(values, int(array_position(names, '{name}')) - 1) AS {name}"
        for name in columns
    )
    scalar_exprs = {
        name: json_scalar(name, "string" if data_type == TIMESTAMP_TYPE else data_type)
        for name, data_type in columns.items()
    }
    timestamp_exprs = {
        name: parse_text(name, TIMESTAMP_TYPE)
        for name, data_type in columns.items()
        if data_type == TIMESTAMP_TYPE
    }
    return (
        records_df.selectExpr("page_no", "record_no", *value_exprs)
        .withColumns(scalar_exprs)
        .withColumns(timestamp_exprs)
    )


@scratch_scope()
def load_rides(
    warehouse: Warehouse,
    location: str,
    first_page: int = 1,
    last_page: int | None = None,
) -> DataFrame:
    """Overwrite ``rides`` from a paginated source, and record pages that yielded no rides in ``unreadable_pages``."""
    pages_df = read_pages(warehouse.spark, location, first_page, last_page)
    rides_df = warehouse.table("rides").replace(parse_rides(pages_df))
    unreadable_df = pages_df.select("page_no").join(
        rides_df.filter("record_no = 1"), "page_no", "left_anti"
    )
    report_table = warehouse.table("unreadable_pages")
    if unreadable_count := report_table.replace(unreadable_df).count():
        logger.warning(
            "%d pages could not be read; see %s", unreadable_count, report_table.name
        )
    return rides_df


def build_field_inventory(pages_df: DataFrame) -> DataFrame:
    """Return the record count and page range for each combination of raw top-level field name and JSON type."""
    # Deduplicate repeated keys within a record, keeping the last value.
    entries_sql = """
        CASE WHEN size(array_distinct(map_keys(fields))) = size(fields) THEN map_entries(fields)
        ELSE filter(map_entries(fields),
                    (entry, place) -> NOT array_contains(slice(map_keys(fields), place + 2, size(fields)), entry.key))
        END"""
    return (
        parse_page_records(pages_df)
        .selectExpr("page_no", f"inline({entries_sql})")
        .groupBy(
            col("key").alias("field_name"),
            json_kind("value", integers=False).alias("json_kind"),
        )
        .agg(
            count("*").alias("records"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
        )
        .withColumn("column_name", snake_case("field_name"))
        .select(
            "field_name",
            "json_kind",
            "column_name",
            "records",
            "first_page",
            "last_page",
        )
    )
