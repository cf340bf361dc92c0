"""Table maintenance jobs that read their input tables from a data directory.

Output is written to ``warehouse``, or to a scratch warehouse if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabstand.feeds import YELLOW_PARQUET
from cabstand.maintenance.history import build_yellow_history
from cabstand.maintenance.layout import (
    count_rows_per_file,
    write_clustered,
    write_balanced_files,
)
from cabstand.sources.datasets import read_table, get_table_path
from cabstand.storage.warehouse import Warehouse

_DESCRIBED_TABLES = (
    "green_trips",
    "yellow_trips",
    "fhv_trips",
    "yellow_parquet_trips",
    "taxi_zones",
)


def write_clustered_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the yellow Parquet feed clustered by pickup date and vendor, and summarize the output by those keys."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "yellow_clustered", partition_by="pickup_date"
    )
    written_df = write_clustered(
        table,
        read_table(spark, data_dir, "yellow_parquet_trips"),
        YELLOW_PARQUET.pickup,
    )
    return written_df.groupBy("pickup_date", "vendorid").agg(
        count("*").alias("trips"),
        F.min(YELLOW_PARQUET.dropoff).alias("first_dropoff"),
        F.max(YELLOW_PARQUET.dropoff).alias("last_dropoff"),
    )


def repartition_months(
    spark: SparkSession,
    data_dir: str,
    files: int = 4,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rewrite each month of the yellow Parquet feed as a partition of evenly sized files, and summarize each."""
    table = (warehouse or Warehouse.scratch(spark)).table(
        "yellow_months", partition_by="filename"
    )
    written_df = write_balanced_files(
        table, read_table(spark, data_dir, "yellow_parquet_trips"), files
    )
    pickup = YELLOW_PARQUET.pickup
    file_stats = count_rows_per_file(
        written_df,
        "filename",
        F.min(pickup).alias("first"),
        F.max(pickup).alias("last"),
    )
    return file_stats.groupBy("filename").agg(
        F.sum("file_rows").alias("row_count"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
        count("*").alias("file_count"),
        F.max("file_rows").alias("largest_file_rows"),
    )


def conform_yellow_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Combine the older CSV and newer Parquet yellow feeds into the ``yellow_history`` table."""
    csv_df, parquet_df = (
        read_table(spark, data_dir, name)
        for name in ("yellow_trips", "yellow_parquet_trips")
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .table("yellow_history")
        .replace(build_yellow_history(csv_df, parquet_df))
    )


def describe_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register trips and zones as external tables, then list the namespace's columns, types and row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for name in _DESCRIBED_TABLES:
        warehouse.external_table(name, get_table_path(data_dir, name))
    return warehouse.describe()
