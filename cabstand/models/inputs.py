"""Compute facts on the fly from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import FHV, TAXI_FEEDS, Feed
from cabstand.models.facts import fhv_facts, trip_facts
from cabstand.models.staging import (
    LOCATION_TIME_COLUMNS,
    TAXI_COLUMNS,
    stage_fhv,
    stage_taxi,
)
from cabstand.sources.datasets import read_feeds, read_table


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "taxi_zones")


def read_staged_taxis(
    spark: SparkSession, data_dir: str, *columns: str
) -> dict[Feed, DataFrame]:
    """Read and stage both taxi feeds, selecting location IDs, timestamps and the given ``columns``."""
    selected_cols = sorted({*LOCATION_TIME_COLUMNS, *columns}, key=TAXI_COLUMNS.index)
    return {
        feed: stage_taxi(raw, feed, selected_cols)
        for feed, raw in read_feeds(spark, data_dir, TAXI_FEEDS).items()
    }


def read_taxi_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the taxi facts with service type, zones, timestamps and the given ``columns``."""
    return trip_facts(
        read_staged_taxis(spark, data_dir, *columns), read_zones(spark, data_dir)
    )


def read_fhv_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the for-hire facts."""
    return fhv_facts(
        stage_fhv(read_table(spark, data_dir, "fhv_trips")), read_zones(spark, data_dir)
    )


def read_all_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for all three services, with service type, zones and timestamps."""
    fhv_df = stage_fhv(read_table(spark, data_dir, "fhv_trips")).select(
        *LOCATION_TIME_COLUMNS
    )
    return trip_facts(
        {**read_staged_taxis(spark, data_dir), FHV: fhv_df}, read_zones(spark, data_dir)
    )
