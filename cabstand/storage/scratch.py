"""Scratch space that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cabstand.session import CODEGEN_METHOD_LIMIT_SETTINGS, is_local_mode, tuned
from cabstand.storage.files import FileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cabstand-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the checkpoint directory and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when the application ends.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = FileSystem(spark, checkpoint_dir)
    folder = fs.new_folder(checkpoint_dir, prefix)
    if (scope := _scope.get()) is None:
        fs.discard(folder, at_exit=True)
    else:
        scope.callback(fs.discard, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created within a block or decorated function. Its result must not depend on them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back using ``spark``, which defaults to the DataFrame's session.

    Unlike a checkpoint, the Parquet copy supports column pruning and has a known size.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    with tuned(df.sparkSession, CODEGEN_METHOD_LIMIT_SETTINGS):
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint directory to truncate lineage between iterations."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
