"""File sources for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cabstand.sources.monthly_files import CSV_OPTIONS
from cabstand.storage.files import FileSystem

# By default Spark ignores files over a week older than the newest one it has seen, which would skip backfills.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    csv: bool | None = None,
) -> DataFrame:
    """Stream a single file, or every file under a folder regardless of age, oldest first.

    If ``csv`` is None, the format is inferred: CSV if ``path`` or an entry in it has a CSV extension, otherwise
    Parquet. An invalid value in a CSV file fails the stream.
    """
    fs = FileSystem(spark, path)
    reader = spark.readStream.schema(schema).format("parquet")
    if csv is None:
        csv = any(
            name.endswith((".csv", ".csv.gz")) for name in (path, *fs.data_names(path))
        )
    if csv:
        reader = reader.format("csv").options(**CSV_OPTIONS, mode="FAILFAST")
    return _load_stream(reader, fs, path, files_per_batch)


def stream_paths(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each file that ``stream_files`` would read, without opening the files."""
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).format("binaryFile")
    return _load_stream(reader, FileSystem(spark, path), path, files_per_batch).select(
        "path"
    )


def _load_stream(
    reader: DataStreamReader, fs: FileSystem, path: str, files_per_batch: int | None
) -> DataFrame:
    reader = reader.options(**_UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.is_folder(path):
        return reader.load(path, recursiveFileLookup=True)
    # The file source accepts a folder or a glob but not a single file, so wrap the file name in a glob.
    parent, separator, name = path.rpartition("/")
    return reader.load(f"{parent}{separator}{{{name}}}")
