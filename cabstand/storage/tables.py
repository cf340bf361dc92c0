"""Parquet tables registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.functions.names import quote_identifier, quote_literal
from cabstand.operators.spread import ROW_POSITION, rebalance_for_write
from cabstand.session import (
    CODEGEN_METHOD_LIMIT_SETTINGS,
    get_file_listing_settings,
    tuned,
)
from cabstand.storage.comments import get_table_comment
from cabstand.storage.files import FileSystem
from cabstand.storage.journal import Journal

_APPEND = "append"
_REWRITE = "rewrite"
_REPLACE = "replace"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening a file has a fixed cost regardless of row count, so small writes to many partitions need all cores.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class Table:
    """Read/write handle for a table's single writer. Other readers query the table by ``name``.

    Every change is fully staged in the journal and then moved into place, so its rows are written once and may
    be derived from the table itself. A job that fails or stops before the commit leaves the table unchanged; a
    change interrupted after the commit is completed on the next access. Replaced files are archived under
    ``replaced`` in the state folder until their owner's retention policy removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        state_folder: str,
        partition_by: str | None,
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.state_folder = state_folder
        self.partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._journal = Journal(self._files, f"{state_folder}/journal", self._apply)

    def has_files(self) -> bool:
        """Return whether the table has data files, written in this session or an earlier one."""
        self._recover()
        return self._files.holds_data(self.path)

    def create(self, schema: StructType, comment: str = "") -> None:
        """Register the table in the catalog if it does not exist. Existing files at its path become its data."""
        self._recover()
        if self.spark.catalog.tableExists(self.name):
            return
        nullable_schema = StructType()
        for field in schema:
            nullable_schema.add(field.name, field.dataType, metadata=field.metadata)
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self._files.make_folder(self.path)
        self.spark.sql(
            f"CREATE TABLE {self.name} ({nullable_schema.toDDL()}) USING parquet {partition_clause} LOCATION :path COMMENT :comment",
            args={"path": self.path, "comment": comment},
        )
        self._refresh_catalog(self._partitions_in(self.path))

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add columns to the schema. Existing rows are not rewritten and read as null in the new columns."""
        if columns:
            columns_ddl = ", ".join(
                f"{quote_identifier(name)} {data_type}"
                for name, data_type in columns.items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Rows appended later are not included."""
        self._recover()
        return self._scan(self.path)

    def peek(self) -> DataFrame | None:
        """Read the table without side effects. Return None if it does not exist or a change is partially applied."""
        exists = self.spark.catalog.tableExists(self.name) or self._files.holds_data(
            self.path
        )
        return (
            self._scan(self.path) if exists and not self._journal.unfinished() else None
        )

    def comment(self) -> str:
        """Return the table comment from the catalog, or from the data files if the table is not registered."""
        if self.spark.catalog.tableExists(self.name):
            return self.spark.catalog.getTable(self.name).description or ""
        return get_table_comment(self._scan(self.path).schema)

    def files_with(self, condition: Column) -> list[str]:
        """Return the table-relative paths of the data files that contain a row matching ``condition``."""
        if not self.has_files():
            return []
        paths = (
            self.read()
            .filter(condition)
            .select("_metadata.file_path")
            .distinct()
            .collect()
        )
        depth = 2 if self.partition_by else 1
        return sorted(unquote("/".join(path.split("/")[-depth:])) for (path,) in paths)

    def read_files(self, data_files: Iterable[str]) -> DataFrame:
        """Read the given data files, identified by relative paths as returned by ``files_with``."""
        return self._scan(
            *(f"{self.path}/{name}" for name in data_files), basePath=self.path
        )

    def read_partitions(self, values: Iterable[date | None]) -> DataFrame:
        """Read the given partitions without listing the files of any other partition."""
        self._recover()
        partitions = set(map(self._partition_name, values)).intersection(
            self._files.names(self.path)
        )
        if partitions:
            return self._scan(
                *(f"{self.path}/{name}" for name in sorted(partitions)),
                basePath=self.path,
            )
        return (
            self._scan()
            if self.spark.catalog.tableExists(self.name)
            else self.read().limit(0)
        )

    def replace(
        self,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        balance: bool = True,
        comment: str = "",
    ) -> DataFrame:
        """Replace the table's schema and data with ``df`` and return the stored result.

        ``sort_by`` sorts the rows within each file. If ``balance`` is false, ``df`` is not repartitioned and one
        file is written per task and table partition.
        """
        self._recover()
        df = self._balanced(df) if balance else df
        if sort_by:
            df = df.sortWithinPartitions(*filter(None, [self.partition_by]), *sort_by)
        self._journal.commit(_REPLACE, lambda staging_dir: self._write(df, staging_dir))
        self.create(df.schema, comment)
        return self.read()

    def append(self, df: DataFrame, once: str | None = None) -> None:
        """Append ``df`` atomically. ``once`` is an idempotency key: later appends with the same key are skipped."""
        self._recover()
        operation = f"{_APPEND}-{once}" if once else _APPEND
        if not (once and self._files.exists(self._receipt(operation))):
            self._journal.commit(
                operation,
                lambda staging_dir: self._write(self._balanced(df), staging_dir),
            )

    def rewrite(self, df: DataFrame, balance: bool = True) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        See ``replace`` for ``balance``.
        """
        self.overwrite_partitions(self._balanced(df) if balance else df, [])

    def overwrite_partitions(
        self, df: DataFrame, values: Iterable[date | None]
    ) -> None:
        """Overwrite the partitions present in ``df`` without a shuffle, and truncate any others in ``values``."""
        self._recover()
        target_partitions = set(map(self._partition_name, values)).intersection(
            self._files.names(self.path)
        )

        def stage(staging_dir: str) -> None:
            self._write(df, staging_dir)
            for name in target_partitions:
                self._files.make_folder(f"{staging_dir}/{name}")

        self._journal.commit(_REWRITE, stage)

    def exchange_files(self, data_files: Iterable[str], df: DataFrame) -> None:
        """Replace ``data_files``, as returned by ``files_with``, with ``df``. Other files are left untouched."""
        self._recover()

        def stage(staging_dir: str) -> None:
            self._write(self._balanced(df), staging_dir)
            for name in data_files:
                self._files.mark(
                    f"{staging_dir.rpartition('/')[0]}/displaces/{quote(name, safe='')}"
                )

        self._journal.commit(_APPEND, stage)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Repartition so that each table partition gets few files, while splitting large ones across tasks.

        Spark's rebalance hint uses compressed sizes, so it misses skew caused by many exact duplicates. Inputs
        that may contain them go through ``with_row_position`` first and are distributed by row count.
        """
        if not self.partition_by:
            return df.drop(ROW_POSITION)
        if ROW_POSITION in df.columns:
            return rebalance_for_write(df, self.partition_by)
        return df.hint("rebalance", self.partition_by)

    def _write(self, df: DataFrame, folder: str) -> None:
        with self._tuned(df.sparkSession):
            df.write.parquet(folder, partitionBy=self.partition_by)

    def _recover(self) -> None:
        if _REPLACE in self._journal.recover() and self._files.holds_data(self.path):
            self.create(self._scan(self.path).schema, self.comment())

    def _apply(self, operation: str, entry_path: str, resumed: bool) -> None:
        """Move a journal entry's staged files into the table. Safe to resume, as moved files are no longer staged."""
        staging_dir = f"{entry_path}/rows"
        by_partition = self.partition_by and operation != _REPLACE
        partitions = self._partitions_in(staging_dir) if by_partition else []
        subpaths = (
            [f"/{name}" for name in partitions]
            if by_partition
            else [""] * self._files.exists(staging_dir)
        )
        archive_dir = f"{self.state_folder}/replaced/{entry_path.rpartition('/')[2]}"
        marked_files = (
            f"/{unquote(name)}" for name in self._files.names(f"{entry_path}/displaces")
        )
        files_to_archive = (
            subpath
            for subpath in marked_files
            if not resumed or self._files.exists(self.path + subpath)
        )
        self._files.move_into(
            [
                (self.path + subpath, archive_dir + subpath)
                for subpath in files_to_archive
            ]
        )
        if operation in (_REPLACE, _REWRITE) and not self._files.exists(
            f"{entry_path}/cleared"
        ):
            dirs_to_archive = (
                subpath
                for subpath in subpaths
                if self._files.holds_data(self.path + subpath)
            )
            self._files.move_into(
                [
                    (self.path + subpath, archive_dir + subpath)
                    for subpath in dirs_to_archive
                ]
            )
            if operation == _REPLACE:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._files.mark(f"{entry_path}/cleared")
        self._files.move_into(
            [(staging_dir + subpath, self.path + subpath) for subpath in subpaths]
        )
        if operation not in (_APPEND, _REWRITE, _REPLACE):
            self._files.mark(self._receipt(operation))
        self._refresh_catalog(self._partitions_in(self.path) if resumed else partitions)

    def _receipt(self, operation: str) -> str:
        return f"{self.state_folder}/receipts/{operation}"

    def _partition_name(self, value: date | None) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.options(mergeSchema=True, **options)
        if self.spark.catalog.tableExists(self.name):
            reader = reader.schema(self.spark.table(self.name).schema)
        with self._tuned(self.spark):
            return reader.parquet(*paths)

    def _tuned(self, spark: SparkSession) -> AbstractContextManager:
        return tuned(
            spark,
            CODEGEN_METHOD_LIMIT_SETTINGS
            | get_file_listing_settings(spark)
            | (_SMALL_WRITE_SETTINGS if self.partition_by else {}),
        )

    def _partitions_in(self, folder: str) -> list[str]:
        return self._files.data_names(folder) if self.partition_by else []

    def _refresh_catalog(self, partitions: Sequence[str]) -> None:
        """Register partitions, given by folder name, in the catalog and invalidate its cached file listing."""
        if not self.spark.catalog.tableExists(self.name):
            return
        if partitions:
            values = (unquote(name.partition("=")[2]) for name in partitions)
            literals = (
                "NULL" if value == _NULL_PARTITION else quote_literal(value)
                for value in values
            )
            partition_specs = " ".join(
                f"PARTITION ({self.partition_by} = {literal})" for literal in literals
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)
