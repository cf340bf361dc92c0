"""Query entry points that run the analytics on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.analytics import clusters, durations, networks, sketches, tariff
from cabstand.feeds import YELLOW
from cabstand.models.inputs import read_all_facts, read_taxi_facts, read_zones
from cabstand.models.marts import FARE_COLUMNS
from cabstand.sources.datasets import read_table
from cabstand.storage.warehouse import Warehouse


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare percentiles per taxi service by month, by year and overall."""
    return sketches.approx_fare_percentiles(
        read_taxi_facts(spark, data_dir, *FARE_COLUMNS)
    )


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct yellow trips and routes per file and overall, via the ``yellow_file_sketches`` table."""
    table = (warehouse or Warehouse.scratch(spark)).table("yellow_file_sketches")
    sketches_df = table.replace(
        sketches.build_file_sketches(
            read_table(spark, data_dir, "yellow_trips"), YELLOW
        )
    )
    return sketches.estimate_distinct_counts(sketches_df)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the graph of trips between them."""
    return networks.compute_zone_pagerank(
        read_all_facts(spark, data_dir), read_zones(spark, data_dir)
    )


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips."""
    return networks.find_fastest_zone_paths(read_all_facts(spark, data_dir))


def fare_model(
    spark: SparkSession, data_dir: str, test_from: str = "2020-01-01"
) -> DataFrame:
    """Fit per-mile and per-minute rates for each taxi service and report the test error."""
    return tariff.fit_fare_model(
        read_taxi_facts(spark, data_dir, *tariff.TARIFF_COLUMNS),
        date.fromisoformat(test_from),
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    test_from: str = "2021-01-01",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train the duration model and return held-out taxi trips with actual and predicted durations."""
    facts = read_taxi_facts(spark, data_dir)
    return durations.train_and_test(
        facts, date.fromisoformat(test_from), warehouse or Warehouse.scratch(spark)
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile."""
    return clusters.cluster_zones_by_demand(read_all_facts(spark, data_dir))
