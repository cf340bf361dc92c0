"""Spark session creation and temporary configuration overrides.

The library works in any session: its results depend neither on the session's time zone nor on ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs share the generated staging code, which the default 100-entry cache keeps evicting and recompiling.
    "spark.sql.codegen.cache.maxEntries": "3000",
}

# Parsing twenty fields generates a method too large for the JVM to JIT-compile. This makes Spark split such methods.
CODEGEN_METHOD_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cabstand").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_file_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return the setting that limits parallel file listing to one task per core instead of one per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        )
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    The overrides are visible to other threads, so use this only for settings that cannot affect results.
    """
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session on the same cluster and catalog, with the caller's configuration overridden by ``settings``."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.get(key, None) != value and (
            new_session.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, str(value))
    return new_session
