"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cabstand.session import tuned
from cabstand.storage.files import FileSystem
from cabstand.storage.scratch import create_scratch_folder, scratch_scope

# A materialized step's shuffle files are never read again, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back."""
    return _write_and_read_back(create_scratch_folder(df.sparkSession, "step"), df)


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate files."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = create_scratch_folder(df.sparkSession, "result")
        with scratch_scope():
            return _write_and_read_back(result_dir, operator(df, *args, **kwargs))

    return wrapper


def read_or_compute(
    spark: SparkSession, parent_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the result at ``parent_dir/name``, computing it first unless a previous run has already written it.

    The directory is committed atomically, so an interrupted run never leaves a partial result there.
    """
    fs = FileSystem(spark, parent_dir)
    result_dir = f"{parent_dir}/{name}"
    if not fs.exists(result_dir):
        staging_dir = fs.new_folder(parent_dir, "_writing")
        try:
            with scratch_scope():
                _write_and_read_back(f"{staging_dir}/rows", compute())
            fs.rename(f"{staging_dir}/rows", result_dir)
        finally:
            fs.discard(staging_dir)
    return spark.read.parquet(result_dir)


def _write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    with tuned(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
