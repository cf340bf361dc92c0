"""A catalog namespace whose tables are stored under one root folder."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from cabstand.functions.names import quote_identifier
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.storage.files import FileSystem
from cabstand.storage.scratch import create_scratch_folder
from cabstand.storage.tables import Table

_COLUMN_METADATA_SCHEMA = {
    "table_name": "string",
    "column_name": "string",
    "column_no": "bigint",
    "data_type": "string",
    "comment": "string",
}


class Warehouse:
    """A catalog namespace, created if it does not exist, whose tables are folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "trips"):
        self.spark = spark
        self.root = FileSystem(spark, root).absolute(root)
        self.namespace = namespace
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION :root",
            args={"root": self.root},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex}",
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name for use in SQL."""
        return f"{quote_identifier(self.namespace)}.{quote_identifier(name)}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table, which need not exist yet."""
        state_folder = f"{self.root}/_state/{name}"
        return Table(
            self.spark,
            self.qualified(name),
            f"{self.root}/{name}",
            state_folder,
            partition_by,
        )

    def partitioned_table(self, name: str) -> Table:
        """Return a handle to an existing partitioned table, inferring the partition column from its folder names."""
        folder_names = FileSystem(self.spark, self.root).names(f"{self.root}/{name}")
        partition_columns = {
            folder.partition("=")[0] for folder in folder_names if "=" in folder
        }
        if len(partition_columns) != 1:
            raise ValueError(f"{self.root}/{name} is not a partitioned table")
        return self.table(name, partition_columns.pop())

    def replace_view(self, name: str, df: DataFrame) -> None:
        """Create or replace the session-scoped temporary view ``<namespace>_<name>`` from ``df``."""
        df.createOrReplaceTempView(self._view_name(name))

    def view(self, name: str) -> DataFrame | None:
        """Return a temporary view of this warehouse, or None if it is not registered in this session."""
        view_name = self._view_name(name)
        return (
            self.spark.table(view_name)
            if self.spark.catalog.tableExists(view_name)
            else None
        )

    def external_table(
        self,
        name: str,
        pattern: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace an external table over the files matching ``pattern``. No data is copied."""
        table_name = self.qualified(name)
        if self.spark.catalog.tableExists(table_name):
            if self.spark.catalog.getTable(table_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table_name} owns its data and cannot be declared anew"
                )
            self.spark.sql(f"DROP TABLE {table_name}")
        # Use an absolute path, since the catalog resolves relative paths against the namespace location.
        location = FileSystem(self.spark, pattern).absolute(pattern)
        return self.spark.catalog.createTable(
            table_name, location, file_format, schema, **(options or {})
        )

    def describe(self) -> DataFrame:
        """Return one row per column of each catalog table, with its position, type and the table's row count."""
        catalog_entries = (
            self.spark.sql(f"SHOW TABLES IN {quote_identifier(self.namespace)}")
            .filter("NOT isTemporary")
            .collect()
        )
        tables = {
            entry.tableName: self.spark.table(self.qualified(entry.tableName))
            for entry in catalog_entries
        }
        return list_columns(self.spark, tables).drop("comment")

    def _view_name(self, name: str) -> str:
        return quote_identifier(f"{self.namespace}_{name}")


def list_columns(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    known_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return one row per column of each table, with its position, type, comment and the table's row count.

    Tables in ``known_counts`` are not scanned.
    """
    known_counts = known_counts or {}
    column_metadata = [
        (
            name,
            field.name,
            position,
            field.dataType.simpleString(),
            field.metadata.get("comment"),
        )
        for name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    columns_df = create_small_dataframe(spark, column_metadata, _COLUMN_METADATA_SCHEMA)
    known_counts_df = create_small_dataframe(
        spark,
        list(known_counts.items()),
        {"table_name": "string", "row_count": "bigint"},
    )
    count_dfs = [
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
        if name not in known_counts
    ]
    return columns_df.join(union_all([known_counts_df, *count_dfs]), "table_name")
