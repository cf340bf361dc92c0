"""Entry points that run reports on the tables in a data directory. Dates use ``yyyy-MM-dd`` and months ``yyyy-MM``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import GREEN, YELLOW, YELLOW_PARQUET
from cabstand.ingest.rides import parse_rides
from cabstand.maintenance.layout import get_yellow_by_dropoff_date_table
from cabstand.models.inputs import (
    read_all_facts,
    read_fhv_facts,
    read_taxi_facts,
    read_zones,
)
from cabstand.models.marts import (
    FARE_COLUMNS,
    monthly_fare_percentiles,
    quarterly_revenue,
    route_travel_time_p90,
)
from cabstand.models.staging import TAXI_COLUMNS
from cabstand.reports import facts, marts, raw_trips
from cabstand.sources.datasets import read_table, get_table_path
from cabstand.sources.monthly_files import Month
from cabstand.sources.pages import read_pages
from cabstand.storage.warehouse import Warehouse


def _read_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return GREEN.without_prefix(read_table(spark, data_dir, "green_trips"))


def _read_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return YELLOW.without_prefix(read_table(spark, data_dir, "yellow_trips"))


def _read_yellow_parquet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return YELLOW_PARQUET.without_prefix(
        read_table(spark, data_dir, "yellow_parquet_trips")
    )


def distance_segments(
    spark: SparkSession, data_dir: str, month: str = "2019-10"
) -> DataFrame:
    """Count the given month's green trips in five distance buckets."""
    return raw_trips.distance_segments(
        _read_green_trips(spark, data_dir), *Month.parse(month).days
    )


def trip_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest timestamps in each green source file."""
    return raw_trips.trip_time_bounds(_read_green_trips(spark, data_dir))


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green records by source file and pickup month."""
    return raw_trips.trips_per_month(_read_green_trips(spark, data_dir))


def longest_distance_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and distance of the longest green trip."""
    return raw_trips.longest_distance_trip(_read_green_trips(spark, data_dir))


def high_revenue_zones(
    spark: SparkSession, data_dir: str, day: str = "2019-10-18", above: int = 13_000
) -> DataFrame:
    """Return pickup zones whose green trip revenue on the given day exceeds the ``above`` threshold."""
    zones_df = read_zones(spark, data_dir)
    return raw_trips.high_revenue_zones(
        _read_green_trips(spark, data_dir), zones_df, date.fromisoformat(day), above
    )


def largest_tip(
    spark: SparkSession, data_dir: str, month: str = "2019-10", zone: str | None = None
) -> DataFrame:
    """Return the largest green tip per pickup zone in the given month, with that trip's destination."""
    return raw_trips.largest_tip(
        _read_green_trips(spark, data_dir),
        read_zones(spark, data_dir),
        Month.parse(month),
        zone,
    )


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct pickup location IDs in the yellow Parquet feed."""
    return raw_trips.distinct_pickup_locations(
        _read_yellow_parquet_trips(spark, data_dir)
    )


def zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-fare trips in the yellow Parquet feed."""
    return raw_trips.zero_fare_trips(_read_yellow_parquet_trips(spark, data_dir))


def active_vendors(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-03-01 00:00:00",
    last: str = "2024-03-15 00:00:00",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return vendors in the yellow Parquet feed with a drop-off between two timestamps.

    If ``warehouse`` contains the table written by the ``partition_by_dropoff`` job, only partitions in the range are
    read. Otherwise two columns of the source table are scanned. The result is the same, and nothing is written.
    """
    if (
        warehouse
        and (
            partitioned_table := get_yellow_by_dropoff_date_table(warehouse)
        ).has_files()
    ):
        trips_df = YELLOW_PARQUET.without_prefix(partitioned_table.read())
    else:
        trips_df = _read_yellow_parquet_trips(spark, data_dir)
    return raw_trips.active_vendors(
        trips_df, datetime.fromisoformat(first), datetime.fromisoformat(last)
    )


def trips_on_day(
    spark: SparkSession, data_dir: str, day: str = "2024-10-15"
) -> DataFrame:
    """Count trips in the yellow Parquet feed that start on the given day, and how many also end on it."""
    return raw_trips.trips_on_day(
        _read_yellow_parquet_trips(spark, data_dir), date.fromisoformat(day)
    )


def longest_duration_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest trip duration in the yellow Parquet feed, in whole hours."""
    return raw_trips.longest_duration_hours(_read_yellow_parquet_trips(spark, data_dir))


def trips_with_zones_and_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw yellow trip with pickup and drop-off zone names and three duration metrics."""
    return raw_trips.trips_with_zones_and_durations(
        _read_yellow_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def longest_pickup_streaks(
    spark: SparkSession, data_dir: str, gap_seconds: int = 300
) -> DataFrame:
    """Return each location's longest streak of yellow pickups, using ``gap_seconds`` as the inactivity threshold."""
    return raw_trips.longest_pickup_streaks(
        _read_yellow_trips(spark, data_dir), gap_seconds
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly trips, shared rides, use of other bases' vehicles and valid locations per dispatching base."""
    return raw_trips.fhv_base_activity(
        read_table(spark, data_dir, "fhv_trips"), read_zones(spark, data_dir)
    )


def average_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ride duration in the paginated source, measured in minute boundaries crossed."""
    rides_df = parse_rides(read_pages(spark, get_table_path(data_dir, "ride_pages")))
    return raw_trips.average_trip_minutes(
        rides_df, "trip_pickup_date_time", "trip_dropoff_date_time"
    )


def recent_trips(
    spark: SparkSession,
    data_dir: str,
    days_back: int | None = 30,
    as_of: str | None = "2021-07-31",
) -> DataFrame:
    """Return recent taxi facts. ``days_back=None`` reads the ``DAYS_BACK`` env var; ``as_of=None`` means today."""
    as_of_date = date.fromisoformat(as_of) if as_of else None
    return facts.recent_trips(
        read_taxi_facts(spark, data_dir, *TAXI_COLUMNS), days_back, as_of_date
    )


def trips_with_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid-fare taxi trip with the fare percentiles for its service and month."""
    return facts.trips_with_fare_percentiles(
        read_taxi_facts(spark, data_dir, "vendorid", *FARE_COLUMNS)
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate taxi revenue and its main components by service, pickup zone and month."""
    measures = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    )
    return facts.monthly_zone_revenue(read_taxi_facts(spark, data_dir, *measures))


def borough_flows_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips between each pair of boroughs for the three services."""
    return facts.borough_flows_by_service(read_all_facts(spark, data_dir))


def busiest_routes_per_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the busiest routes per service and month."""
    return facts.busiest_routes_per_month(read_all_facts(spark, data_dir), places)


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup count and median trip duration by zone, weekday and hour, across all services."""
    return facts.hourly_zone_demand(read_all_facts(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's daily peak concurrent trip count, for fleet sizing."""
    return facts.peak_trips_in_progress(read_all_facts(spark, data_dir))


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi payment type shares and tip rates by service and month."""
    payments_df = read_taxi_facts(
        spark, data_dir, "fare_amount", "tip_amount", "payment_type_description"
    )
    return facts.payment_and_tip_mix(payments_df)


def revenue_for_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Return quarterly taxi revenue and growth by service for the given years."""
    return marts.revenue_for_years(
        quarterly_revenue(read_taxi_facts(spark, data_dir, "total_amount")), years
    )


def fare_percentiles_for_month(
    spark: SparkSession, data_dir: str, month: str = "2020-04"
) -> DataFrame:
    """Return each taxi service's fare percentiles for the given month."""
    percentiles_df = monthly_fare_percentiles(
        read_taxi_facts(spark, data_dir, *FARE_COLUMNS)
    )
    return marts.fare_percentiles_for_month(percentiles_df, Month.parse(month))


def nth_slowest_destination(
    spark: SparkSession,
    data_dir: str,
    month: str = "2019-11",
    n: int = 2,
    zones: Sequence[str] = (),
) -> DataFrame:
    """Return the destination with the ``n``-th longest p90 for-hire travel time per pickup zone in the given month."""
    travel_times_df = route_travel_time_p90(
        read_fhv_facts(spark, data_dir), read_zones(spark, data_dir)
    )
    return marts.nth_slowest_destination(travel_times_df, Month.parse(month), n, zones)
