"""Build each model independently from the raw tables in a data directory.

Staging models are registered as views. Other models overwrite the table of the same name in ``warehouse``,
or in a scratch warehouse if none is given, and are read back from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabstand.feeds import CSV_FEEDS, FHV, GREEN, YELLOW
from cabstand.models import marts
from cabstand.models.catalog import store_model
from cabstand.models.inputs import read_fhv_facts, read_taxi_facts, read_zones
from cabstand.models.staging import TAXI_COLUMNS, create_staging_view
from cabstand.operators.frames import union_all
from cabstand.sources.datasets import read_feeds, read_table
from cabstand.storage.warehouse import Warehouse


def _persist_model(
    rows: DataFrame, name: str, warehouse: Warehouse | None
) -> DataFrame:
    return store_model(warehouse or Warehouse.scratch(rows.sparkSession), name, rows)


def stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the green feed, cleaned and deduplicated by vendor and pickup time."""
    return create_staging_view(read_table(spark, data_dir, "green_trips"), GREEN)


def stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the yellow feed, cleaned and deduplicated by vendor and pickup time."""
    return create_staging_view(read_table(spark, data_dir, "yellow_trips"), YELLOW)


def stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage for-hire trips that have a dispatching base, parsing location IDs as integers."""
    return create_staging_view(read_table(spark, data_dir, "fhv_trips"), FHV)


def staging_test_run(
    spark: SparkSession, data_dir: str, test_run: bool = True
) -> DataFrame:
    """Return the timestamps and location IDs of the rows staged for each feed in a test run."""
    output_cols = (
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_locationid",
        "dropoff_locationid",
    )
    return union_all(
        create_staging_view(raw, feed, test_run).select(
            lit(f"stage_{feed.service}").alias("model"), *output_cols
        )
        for feed, raw in read_feeds(spark, data_dir, CSV_FEEDS).items()
    )


def trip_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build facts for green and yellow trips between known zones, with pickup and drop-off borough and zone."""
    return _persist_model(
        read_taxi_facts(spark, data_dir, *TAXI_COLUMNS), "trip_facts", warehouse
    )


def fhv_facts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build facts for for-hire trips between known zones, with pickup and drop-off borough and zone."""
    return _persist_model(read_fhv_facts(spark, data_dir), "fhv_facts", warehouse)


def quarterly_revenue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of taxi revenue and year-over-year growth per quarter and service."""
    revenue = marts.quarterly_revenue(read_taxi_facts(spark, data_dir, "total_amount"))
    return _persist_model(revenue, "quarterly_revenue", warehouse)


def monthly_fare_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of exact p90, p95 and p97 valid fares per service and month."""
    percentiles = marts.monthly_fare_percentiles(
        read_taxi_facts(spark, data_dir, *marts.FARE_COLUMNS)
    )
    return _persist_model(percentiles, "monthly_fare_percentiles", warehouse)


def route_travel_time_p90(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of exact p90 for-hire travel time per month and zone pair."""
    travel_times = marts.route_travel_time_p90(
        read_fhv_facts(spark, data_dir), read_zones(spark, data_dir)
    )
    return _persist_model(travel_times, "route_travel_time_p90", warehouse)
