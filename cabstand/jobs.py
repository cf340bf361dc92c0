"""Scheduler entry points that take plain arguments. Every job can be rerun after an interruption.

Months use the ``yyyy-MM`` format. A topic is a directory or ``kafka://<servers>/<name>``. Streaming jobs process
the available data and exit, unless ``every`` sets a trigger interval such as ``"30 seconds"``. ``batch_limit``
caps the number of files or Kafka messages per micro-batch. ``state_partitions`` is fixed on a job's first run.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import CSV_FEEDS, FHV, TAXI_FEEDS, YELLOW_PARQUET, get_feed
from cabstand.ingest import evolution, monthly, rides, to_database
from cabstand.ingest.lake import (
    land_csv_months,
    land_parquet_months,
    store_fhv_trips,
    store_yellow_parquet,
)
from cabstand.ingest.loaded import build_load_summary
from cabstand.maintenance import layout, merging
from cabstand.maintenance.withdrawal import withdraw_file
from cabstand.models.catalog import build_data_dictionary, read_model
from cabstand.models.zones import read_zone_lookup
from cabstand.operators.spread import with_row_position
from cabstand.plans import end_to_end
from cabstand.plans.build import build_models
from cabstand.plans.refresh import refresh_revenue
from cabstand.reports import marts
from cabstand.reports.facts import recent_trips
from cabstand.reports.stored import build_mart_reports
from cabstand.sources.database import Database
from cabstand.sources.monthly_files import Month, build_file_name, month_range
from cabstand.sources.pages import parse_page_records, read_pages
from cabstand.storage.warehouse import Warehouse
from cabstand.streaming import arrivals, consumers, redeliveries, windows
from cabstand.streaming.publish import publish_monthly_files, publish_trips
from cabstand.streaming.topics import resolve_topic

PASSWORD_ENV_VAR = "CABSTAND_DATABASE_PASSWORD"


class ChecksFailedError(Exception):
    """Raised when a data quality check fails and some models are skipped as a result."""


def _build_database(url: str, user: str | None) -> Database:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(url, {key: value for key, value in credentials.items() if value})


def _read_topic_stream(
    warehouse: Warehouse, topic: str, batch_limit: int | None
) -> DataFrame:
    return resolve_topic(topic, batch_limit).stream(warehouse.spark)


def _raise_on_load_failure(outcomes: list[monthly.FileOutcome]) -> None:
    errors = [
        f"{build_file_name(file.service, file.month)}: {file.reason}"
        for file in outcomes
        if file.reason
    ]
    if errors:
        raise monthly.LoadFailedError("; ".join(errors))


def ingest_trips(
    spark: SparkSession, file: str, jdbc_url: str, table: str, user: str | None = None
) -> None:
    """Overwrite a database table with a trip CSV file, inferring its schema.

    The password is read from the environment variable CABSTAND_DATABASE_PASSWORD.
    """
    to_database.ingest_trips(spark, file, _build_database(jdbc_url, user), table)


def ingest_zones(
    spark: SparkSession, file: str, jdbc_url: str, table: str, user: str | None = None
) -> None:
    """Overwrite a database table with the zone lookup CSV file.

    The password is read from the environment variable CABSTAND_DATABASE_PASSWORD.
    """
    to_database.ingest_zones(spark, file, _build_database(jdbc_url, user), table)


def load_month(
    warehouse: Warehouse, folder: str, service: str, year: int, month: int
) -> None:
    """Load one monthly taxi CSV file with strict validation, inserting only new rows."""
    monthly.load_month(warehouse, folder, service, year, month)


def backfill(
    warehouse: Warehouse, folder: str, service: str, first: str, last: str
) -> DataFrame:
    """Load a range of monthly taxi CSV files with strict validation, stopping at the first failure."""
    outcomes = monthly.backfill(warehouse, folder, service, first, last)
    _raise_on_load_failure(outcomes)
    return build_load_summary(warehouse, outcomes, monthly.STRICT_RULES)


def warehouse_load(
    warehouse: Warehouse,
    source: str,
    lake: str,
    service: str,
    first: str | None = None,
    last: str | None = None,
) -> None:
    """Land monthly taxi CSV files in the lake and merge their new trips into the raw table."""
    _raise_on_load_failure(
        monthly.land_and_load(warehouse, source, lake, service, first, last)
    )


def read_months(
    spark: SparkSession, folder: str, first: str, last: str, quarantine: str
) -> DataFrame:
    """Read both taxi services' CSV files for a range of months, quarantining malformed lines."""
    return monthly.read_months(spark, folder, first, last, quarantine)


def land_fhv(
    warehouse: Warehouse,
    source: str,
    lake: str,
    first: str,
    last: str | None = None,
    year: int | None = None,
) -> None:
    """Land monthly for-hire CSV files, then write all landed files, or one year of them, to the raw table."""
    land_csv_months(warehouse.spark, source, lake, FHV, month_range(first, last))
    store_fhv_trips(warehouse, lake, year)


def land_parquet(
    warehouse: Warehouse, source: str, lake: str, first: str, last: str | None = None
) -> None:
    """Land monthly yellow Parquet files, then write all landed files to a single table."""
    land_parquet_months(
        warehouse.spark, source, lake, YELLOW_PARQUET, month_range(first, last)
    )
    store_yellow_parquet(warehouse, lake)


def partition_by_dropoff(warehouse: Warehouse, yellow_parquet_trips: str) -> None:
    """Partition the yellow Parquet feed by drop-off date so the active-vendors query can prune partitions."""
    trips = warehouse.spark.read.parquet(yellow_parquet_trips)
    layout.write_clustered(
        layout.get_yellow_by_dropoff_date_table(warehouse),
        trips,
        YELLOW_PARQUET.dropoff,
    )


def load_rides(
    warehouse: Warehouse,
    location: str,
    first_page: int = 1,
    last_page: int | None = None,
    evolve: bool = False,
    max_fields: int | None = None,
) -> None:
    """Load a paginated JSON source: a URL with a {page} placeholder, or a Parquet archive of its pages.

    A URL source must end with an empty page unless ``last_page`` is given. ``evolve`` enables schema evolution: all
    fields are kept and columns are added as needed. The job fails if ``max_fields`` is set and exceeded.
    """
    if evolve:
        records = parse_page_records(
            read_pages(warehouse.spark, location, first_page, last_page)
        )
        evolution.load_records(
            warehouse, "ride_records", records, ["page_no", "record_no"], max_fields
        )
    else:
        rides.load_rides(warehouse, location, first_page, last_page)


def build(
    warehouse: Warehouse,
    zone_file: str,
    select: str | None = None,
    test_run: bool = False,
) -> DataFrame:
    """Build all models, or one model and its upstream dependencies, from the warehouse's raw tables."""
    tables = {
        feed: warehouse.table(f"{feed.service}_trips", partition_by="pickup_date")
        for feed in CSV_FEEDS
    }
    raw_dfs = {
        feed: table.read() for feed, table in tables.items() if table.has_files()
    }
    summary = build_models(
        warehouse,
        raw_dfs,
        read_zone_lookup(warehouse.spark, zone_file),
        select,
        test_run,
    )
    if skipped := summary.filter("status = 'skipped'").collect():
        raise ChecksFailedError(
            f"a data check failed, so these were skipped: {', '.join(row.model for row in skipped)}"
        )
    return summary


def files_to_revenue(
    warehouse: Warehouse,
    source: str,
    lake: str,
    zone_file: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Load both taxi services' monthly CSV files and rebuild the fact table and quarterly revenue."""
    zones = read_zone_lookup(warehouse.spark, zone_file)
    revenue_df, outcomes = end_to_end.run_revenue_pipeline(
        warehouse, source, lake, zones, first, last
    )
    _raise_on_load_failure(outcomes)
    return revenue_df


def refresh(
    warehouse: Warehouse, batch: str, service: str, zone_file: str
) -> DataFrame:
    """Refresh the facts and revenue from a Parquet batch of raw taxi rows, recomputing only the affected months."""
    spark = warehouse.spark
    batch_by_feed = {get_feed(service, TAXI_FEEDS): spark.read.parquet(batch)}
    return refresh_revenue(warehouse, batch_by_feed, read_zone_lookup(spark, zone_file))


def recent(
    warehouse: Warehouse, days_back: int | None = None, as_of: str | None = None
) -> DataFrame:
    """Return the trip facts for the last ``days_back`` days, defaulting to DAYS_BACK or else 30."""
    facts = read_model(warehouse, "trip_facts")
    return recent_trips(
        facts, days_back, date.fromisoformat(as_of) if as_of else None
    ).drop(merging.PICKUP_MONTH)


def revenue(warehouse: Warehouse, first_year: int, last_year: int) -> DataFrame:
    """Report a range of years from the quarterly revenue mart."""
    return marts.revenue_for_years(
        read_model(warehouse, "quarterly_revenue"), range(first_year, last_year + 1)
    )


def fare_percentiles(warehouse: Warehouse, month: str) -> DataFrame:
    """Report one month from the fare percentiles mart."""
    return marts.fare_percentiles_for_month(
        read_model(warehouse, "monthly_fare_percentiles"), Month.parse(month)
    )


def slow_destinations(
    warehouse: Warehouse, month: str, n: int = 2, zones: Sequence[str] = ()
) -> DataFrame:
    """Report each pickup zone's n-th slowest destination for one month of the travel time mart."""
    return marts.nth_slowest_destination(
        read_model(warehouse, "route_travel_time_p90"), Month.parse(month), n, zones
    )


def report(
    warehouse: Warehouse,
    first_year: int,
    last_year: int,
    fare_month: str,
    travel_month: str,
    n: int = 2,
    zones: Sequence[str] = (),
) -> DataFrame:
    """Report revenue, fare percentiles and slow destinations together, from whichever marts are built."""
    years = range(first_year, last_year + 1)
    return build_mart_reports(
        warehouse, years, Month.parse(fare_month), Month.parse(travel_month), n, zones
    )


def document(warehouse: Warehouse) -> DataFrame:
    """Return a data dictionary of the built models: columns, stored types and descriptions."""
    return build_data_dictionary(warehouse)


def merge(
    warehouse: Warehouse,
    batch: str,
    service: str,
    table: str,
    file_by_file: bool = False,
) -> None:
    """Insert raw trips from a Parquet batch whose trip key is not already in the target table.

    With ``file_by_file``, a trip that appears in several of the batch's monthly files is taken only from the first.
    """
    batch_df = with_row_position(warehouse.spark.read.parquet(batch))
    merging.merge_new_trips(
        merging.get_monthly_table(warehouse, table),
        batch_df,
        get_feed(service),
        file_by_file,
    )


def withdraw(
    warehouse: Warehouse, sources: str, service: str, table: str, filename: str
) -> None:
    """Roll back an incorrectly merged monthly file and insert the rows that were skipped as its duplicates.

    ``sources`` is a Parquet file, directory or glob pattern containing the raw trips of all merged files.
    """
    source_df = with_row_position(warehouse.spark.read.parquet(sources))
    withdraw_file(
        warehouse.partitioned_table(table), source_df, get_feed(service), filename
    )


def upsert(warehouse: Warehouse, batch: str, service: str, table: str) -> None:
    """Upsert a Parquet batch of raw taxi trips into a table that holds each trip's latest version."""
    batch_df = warehouse.spark.read.parquet(batch)
    merging.upsert_corrections(
        merging.get_monthly_table(warehouse, table),
        batch_df,
        get_feed(service, TAXI_FEEDS),
    )


def compact(
    warehouse: Warehouse, table: str, rows_per_file: int = layout.ROWS_PER_FILE
) -> None:
    """Compact the small files of a partitioned table."""
    layout.compact(warehouse.partitioned_table(table), rows_per_file)


def publish(
    spark: SparkSession,
    green_trips: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
    batch_limit: int | None = None,
    csv: bool | None = None,
) -> None:
    """Publish every green trip in a Parquet or CSV file, or a directory of them, as a JSON message.

    The format is inferred from the file names; use ``csv`` to specify it for a directory that is still empty.
    """
    publish_trips(
        spark, green_trips, resolve_topic(topic), checkpoint, every, batch_limit, csv
    )


def publish_months(
    spark: SparkSession,
    folder: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Publish the trips of each new green monthly CSV file in a directory, counting and skipping malformed lines."""
    publish_monthly_files(
        spark, folder, resolve_topic(topic), checkpoint, every, batch_limit
    )


def store_messages(
    warehouse: Warehouse,
    topic: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Consume a topic into decoded_messages, routing unparseable payloads to rejected_messages."""
    tables = warehouse.table("decoded_messages"), warehouse.table("rejected_messages")
    consumers.store_messages(
        _read_topic_stream(warehouse, topic, batch_limit), *tables, every
    )


def route_sessions(
    warehouse: Warehouse,
    topic: str,
    gap: str = "5 minutes",
    every: str | None = None,
    batch_limit: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Append each route's closed session windows to route_sessions."""
    messages = _read_topic_stream(warehouse, topic, batch_limit)
    windows.route_sessions(
        messages, warehouse.table("route_sessions"), gap, every, state_partitions
    )


def hourly_totals(
    warehouse: Warehouse,
    topic: str,
    zone_file: str,
    every: str | None = None,
    batch_limit: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Append each pickup zone's trip and tip totals for closed hourly windows to hourly_zone_totals."""
    messages = _read_topic_stream(warehouse, topic, batch_limit)
    zones = read_zone_lookup(warehouse.spark, zone_file)
    windows.write_hourly_zone_totals(
        messages, zones, warehouse.table("hourly_zone_totals"), every, state_partitions
    )


def running_totals(
    warehouse: Warehouse,
    topic: str,
    every: str | None = None,
    batch_limit: int | None = None,
    state_partitions: int | None = None,
) -> None:
    """Maintain one row of running totals per pickup location in zone_running_totals."""
    messages = _read_topic_stream(warehouse, topic, batch_limit)
    consumers.zone_running_totals(
        messages, warehouse.table("zone_running_totals"), every, state_partitions
    )


def drop_redeliveries(
    warehouse: Warehouse,
    topic: str,
    within_seconds: int = 3600,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Deduplicate redelivered messages and append the result to first_deliveries."""
    messages = _read_topic_stream(warehouse, topic, batch_limit)
    redeliveries.drop_redeliveries(
        messages, warehouse.table("first_deliveries"), within_seconds, every
    )


def slow_trip_alerts(
    warehouse: Warehouse,
    topic: str,
    green_trips: str,
    history_before: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> None:
    """Append trips slower than their route's 90th percentile before ``history_before`` to slow_trip_alerts."""
    route_p90_df = consumers.compute_route_thresholds(
        warehouse.spark.read.parquet(green_trips), date.fromisoformat(history_before)
    )
    thresholds = warehouse.table("route_thresholds").replace(route_p90_df)
    messages = _read_topic_stream(warehouse, topic, batch_limit)
    consumers.write_slow_trip_alerts(
        messages, thresholds, warehouse.table("slow_trip_alerts"), every
    )


def watch(
    warehouse: Warehouse,
    folder: str,
    service: str,
    every: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Watch a directory and merge the new trips from each monthly Parquet file that arrives.

    Set ``batch_limit`` only if each month is a single file.
    """
    return arrivals.watch_monthly_files(
        warehouse, folder, get_feed(service, TAXI_FEEDS), every, batch_limit
    )
