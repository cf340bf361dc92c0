"""Land monthly files in the data lake and create tables over them.

Each month is stored in a ``filename=<monthly file>`` partition whose part files are written in parallel. Landing
a month again overwrites only that partition, even if the source file is now empty.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when
from pyspark.sql.types import StructType

from cabstand.feeds import FHV, YELLOW_PARQUET, Feed, to_ddl
from cabstand.functions.times import date_of
from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.spread import with_row_position
from cabstand.sources.csv_lines import parse_lines, read_data_lines, read_lines
from cabstand.sources.monthly_files import (
    CSV_OPTIONS,
    Month,
    build_file_name,
    find_files,
    source_file_name,
)
from cabstand.storage.files import FileSystem
from cabstand.storage.scratch import materialize, scratch_scope
from cabstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def overwrite_month_partitions(
    df: DataFrame,
    base_path: str,
    filenames: Iterable[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite the ``filenames`` partitions of a dataset partitioned by ``filename`` with ``df``.

    Dynamic partition overwrite only replaces partitions that receive rows. Any listed partition that still
    has its old part files after the write received none, so it is explicitly overwritten with an empty DataFrame.
    """
    fs = FileSystem(df.sparkSession, base_path)
    previous_files = {
        path: fs.data_names(path)
        for path in (f"{base_path.rstrip('/')}/filename={name}" for name in filenames)
    }
    writer = df.write.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
    writer.save(base_path, file_format, "overwrite", "filename")
    for path, part_files in previous_files.items():
        if part_files and fs.exists(f"{path}/{part_files[0]}"):
            df.drop("filename").limit(0).write.save(path, file_format, "overwrite")


def land_csv_months(
    spark: SparkSession,
    source: str,
    lake: str,
    feed: Feed,
    months: list[Month] | None,
    split_bytes: int | None = None,
) -> list[Month]:
    """Land a feed's plain or gzipped CSV files as uncompressed text, and return the months found.

    All months are landed if ``months`` is None. Lines are not parsed, so malformed ones are preserved.
    A header is prepended to each split that starts mid-file.
    """
    files = find_files(spark, source, feed.service, months)
    if files:
        line = col("line_text")
        needs_header = expr("line_no = 1 AND NOT is_header")
        with_header = when(
            needs_header, array(lit(",".join(feed.fields)), line)
        ).otherwise(array(line))
        lines_df = read_lines(spark, files.values(), split_bytes).select(
            "filename", explode(with_header)
        )
        # Each task holds one file's lines in order. This setting, scoped to the reader's session, avoids a sort on write.
        lines_df.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2)
        overwrite_month_partitions(
            lines_df,
            lake,
            (build_file_name(feed.service, month) for month in files),
            "text",
        )
    return list(files)


def land_parquet_months(
    spark: SparkSession, source: str, lake: str, feed: Feed, months: list[Month] | None
) -> list[Month]:
    """Land a feed's Parquet files for ``months`` (all if None), keeping every column. Return the months found."""
    files = find_files(spark, source, feed.service, months, "parquet")
    if files:
        source_df = spark.read.parquet(
            *files.values(), mergeSchema=True, recursiveFileLookup=True
        )
        landed_df = source_df.withColumn("filename", source_file_name())
        overwrite_month_partitions(
            landed_df,
            lake,
            (build_file_name(feed.service, month, "parquet") for month in files),
        )
    return list(files)


def _get_landing_path(lake: str, feed: Feed, month_glob: str, extension: str) -> str:
    return f"{lake.rstrip('/')}/filename={build_file_name(feed.service, month_glob, extension)}"


def store_yellow_parquet(warehouse: Warehouse, lake: str) -> DataFrame:
    """Register ``yellow_parquet_landed`` over all landed yellow Parquet files and copy it to ``yellow_parquet``."""
    if find_files(warehouse.spark, lake, YELLOW_PARQUET.service, extension="parquet"):
        path_glob = _get_landing_path(lake, YELLOW_PARQUET, "*", "parquet")
        landed_df = warehouse.external_table(
            "yellow_parquet_landed", path_glob, options={"mergeSchema": "true"}
        )
    else:
        landed_df = create_small_dataframe(warehouse.spark, [], YELLOW_PARQUET.fields)
    return warehouse.table("yellow_parquet").replace(landed_df)


@scratch_scope()
def store_fhv_trips(
    warehouse: Warehouse, lake: str, year: int | None = None
) -> tuple[DataFrame, int]:
    """Register the external table ``fhv_landed`` and copy its data to ``fhv_trips``, partitioned by pickup date.

    Covers all landed files unless ``year`` is given. Invalid timestamps become null. Returns the stored rows
    and the number of lines rejected for not having exactly seven fields.
    """
    spark, part_files = warehouse.spark, []
    if any(
        year in (None, month.year) for month in find_files(spark, lake, FHV.service)
    ):
        path_glob = _get_landing_path(
            lake, FHV, "*" if year is None else f"{year:04d}-*", "csv"
        )
        schema = StructType.fromDDL(to_ddl(FHV.fields))
        part_files = warehouse.external_table(
            "fhv_landed", path_glob, "csv", schema, CSV_OPTIONS
        ).inputFiles()
    # The external table pads short lines and skips empty ones, so parse its underlying files line by line instead.
    parsed_df = parse_lines(
        read_data_lines(spark, map(unquote, part_files)), FHV.fields
    )
    staged_df = with_row_position(
        materialize(parsed_df.select(*FHV.fields, "field_count"), spark)
    )
    has_expected_field_count = col("field_count") == len(FHV.fields)
    trips_df = (
        staged_df.filter(has_expected_field_count)
        .drop("field_count")
        .withColumn("pickup_date", date_of("pickup_datetime"))
    )
    stored_df = warehouse.table("fhv_trips", partition_by="pickup_date").replace(
        trips_df
    )
    rejected_count = staged_df.filter(~has_expected_field_count).count()
    logger.info("left out %d for-hire lines", rejected_count)
    return stored_df, rejected_count
