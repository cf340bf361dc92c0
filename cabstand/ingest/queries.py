"""Ingestion jobs that read their source tables from a data directory.

Output tables are written to ``warehouse``, or to a scratch warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cabstand.ingest import evolution, rides
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.quality.profile import count_non_nulls
from cabstand.sources.datasets import read_table, get_table_path
from cabstand.sources.pages import parse_page_records, read_pages
from cabstand.storage.warehouse import Warehouse

_ADDED_COLUMN_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "data_type": "string",
    "added_in_run": "bigint",
}


def load_paged_rides(
    spark: SparkSession,
    data_dir: str,
    first_page: int = 1,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the paginated source into the typed ``rides`` table and return its rows."""
    return rides.load_rides(
        warehouse or Warehouse.scratch(spark),
        get_table_path(data_dir, "ride_pages"),
        first_page,
    )


def ride_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the paginated source with their JSON types and column names."""
    return rides.build_field_inventory(
        read_pages(spark, get_table_path(data_dir, "ride_pages"))
    )


def evolve_ride_schema(
    spark: SparkSession,
    data_dir: str,
    runs: int = 2,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally load all fields of the paginated source into ``ride_records`` and its child tables.

    Pages are split across ``runs`` consecutive loads. Returns one row per added column, with its type, the run
    that added it and its final non-null count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    pages_df = read_pages(spark, get_table_path(data_dir, "ride_pages"))
    last_page = pages_df.agg(F.max("page_no")).first()[0] or 0
    schema_history = []
    for run in range(1, runs + 1):
        batch_df = pages_df.filter(
            f"page_no > {last_page * (run - 1) // runs} AND page_no <= {last_page * run // runs}"
        )
        schema_changes = evolution.load_records(
            warehouse,
            "ride_records",
            parse_page_records(batch_df),
            ["page_no", "record_no"],
        )
        schema_history += [
            (table, *column, run)
            for table, columns in schema_changes.items()
            for column in columns.items()
        ]
    non_null_counts_df = union_all(
        count_non_nulls(warehouse.table(name).read()).withColumn(
            "table_name", lit(name)
        )
        for name in {"ride_records", *(entry[0] for entry in schema_history)}
    )
    return create_small_dataframe(spark, schema_history, _ADDED_COLUMN_SCHEMA).join(
        non_null_counts_df, ["table_name", "column_name"]
    )
