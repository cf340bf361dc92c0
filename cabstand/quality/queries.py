"""Entry points that run data quality checks and audits on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import CSV_FEEDS, TAXI_FEEDS
from cabstand.models.inputs import read_staged_taxis, read_zones
from cabstand.quality import amounts, raw_feeds, staged_feeds
from cabstand.quality.profile import profile_columns
from cabstand.sources.datasets import read_feeds


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten declared checks on the staged taxi feeds and return their failure counts and severities."""
    staged_dfs = read_staged_taxis(spark, data_dir, *staged_feeds.CHECKED_COLUMNS)
    return staged_feeds.build_quality_report(
        staged_dfs, read_zones(spark, data_dir)
    ).drop("rows_checked")


def check_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (vendor, pickup time) keys in each raw taxi feed."""
    return raw_feeds.find_duplicate_trips(read_feeds(spark, data_dir, TAXI_FEEDS))


def check_not_null_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the three raw feeds with a null operator, timestamp or location."""
    return raw_feeds.find_incomplete_trips(read_feeds(spark, data_dir, CSV_FEEDS))


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs in the three raw feeds that are missing from the zone lookup."""
    return raw_feeds.find_unknown_locations(
        read_feeds(spark, data_dir, CSV_FEEDS), read_zones(spark, data_dir)
    )


def check_accepted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undocumented values in the taxi feeds' code columns."""
    return raw_feeds.find_undocumented_codes(read_feeds(spark, data_dir, TAXI_FEEDS))


def reconcile_raw_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw taxi row counts with fact row counts by service and month."""
    return raw_feeds.reconcile_raw_to_facts(
        read_feeds(spark, data_dir, TAXI_FEEDS), read_zones(spark, data_dir)
    )


def compare_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct taxi trips under each candidate trip key."""
    return raw_feeds.compare_trip_keys(read_feeds(spark, data_dir, TAXI_FEEDS))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and value ranges for every column of the three raw feeds."""
    raw_dfs = read_feeds(spark, data_dir, CSV_FEEDS)
    return profile_columns(
        {f"{feed.service}_trips": df for feed, df in raw_dfs.items()}
    )


def daily_trip_calendar(
    spark: SparkSession,
    data_dir: str,
    first: str = "2019-01-01",
    last: str = "2021-07-31",
) -> DataFrame:
    """Return daily taxi trip counts for a date range, including days with no trips."""
    raw_dfs = read_feeds(spark, data_dir, TAXI_FEEDS)
    return raw_feeds.build_daily_trip_calendar(
        raw_dfs, date.fromisoformat(first), date.fromisoformat(last)
    )


def check_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxi records whose total differs from the sum of its components, by file and vendor."""
    return amounts.find_unbalanced_totals(read_feeds(spark, data_dir, TAXI_FEEDS))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly taxi refunds and how many of them match a recorded charge."""
    return amounts.matched_refunds(read_feeds(spark, data_dir, TAXI_FEEDS))


def resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each taxi file that are new, resent unchanged, or corrected."""
    return amounts.summarize_resent_trips(read_feeds(spark, data_dir, TAXI_FEEDS))
