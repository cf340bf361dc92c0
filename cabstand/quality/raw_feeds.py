"""Raw feed audits that show which records staging will drop, deduplicate or pass through."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
)

from cabstand.feeds import PAYMENT_TYPES, TRIP_KEY, Feed
from cabstand.functions.parsing import parse_id
from cabstand.functions.times import date_of, month_start, format_timestamp_micros
from cabstand.models.staging import LOCATION_TIME_COLUMNS, stage_taxi
from cabstand.models.zones import UNKNOWN_BOROUGH, with_zones
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.operators.lookups import broadcast_if_small
from cabstand.operators.periods import filter_date_range
from cabstand.quality.checks import AcceptedValues, find_violations

RawFeeds = Mapping[Feed, DataFrame]

# Documented values for each code column.
DOCUMENTED_CODES = {
    "vendorid": (1, 2),
    "ratecodeid": (1, 2, 3, 4, 5, 6),
    "payment_type": tuple(PAYMENT_TYPES),
    "store_and_fwd_flag": ("Y", "N"),
    "trip_type": (1, 2),
}


def union_feeds(raw_dfs: RawFeeds, *columns: str) -> DataFrame:
    """Union all feeds, selecting ``service`` and the given columns, which may include ``operator_id``."""
    return union_all(
        feed.without_prefix(df)
        .withColumn("operator_id", col(feed.operator))
        .selectExpr(f"'{feed.service}' AS service", *columns)
        for feed, df in raw_dfs.items()
    )


def find_duplicate_trips(raw_dfs: RawFeeds) -> DataFrame:
    """Return duplicate (vendor, pickup time) keys with their record and source file counts."""
    return (
        union_feeds(raw_dfs, "vendorid", "pickup_datetime", "filename")
        .filter("vendorid IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy("service", "vendorid", "pickup_datetime")
        .agg(
            count("*").alias("records"),
            count_distinct("filename").alias("source_files"),
        )
        .filter("records > 1")
    )


def find_incomplete_trips(raw_dfs: RawFeeds) -> DataFrame:
    """Return rows with a null operator, timestamp or location, listing the affected columns in ``null_columns``."""
    required_columns = (
        "operator_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
    )
    null_names_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in required_columns
    )
    return (
        union_feeds(raw_dfs, "filename", *required_columns)
        .filter(" OR ".join(f"{name} IS NULL" for name in required_columns))
        .withColumn("null_columns", expr(f"concat_ws(',', {null_names_sql})"))
    )


def find_unknown_locations(raw_dfs: RawFeeds, zones_df: DataFrame) -> DataFrame:
    """Return location IDs missing from the zone lookup, by service and trip end (pickup or drop-off)."""
    raw_id_counts_df = (
        union_feeds(
            raw_dfs, "filename", "pulocationid AS pickup", "dolocationid AS dropoff"
        )
        .unpivot(
            ["service", "filename"], ["pickup", "dropoff"], "trip_end", "written_id"
        )
        .groupBy("service", "trip_end", "written_id", "filename")
        .count()
    )
    id_counts_df = raw_id_counts_df.groupBy(
        "service", "trip_end", parse_id("written_id").alias("locationid")
    ).agg(F.sum("count").alias("records"), F.min("filename").alias("first_file"))
    # An anti-join would be pushed below the aggregation, parsing the ID once per row instead of per distinct raw value.
    joined_df = id_counts_df.join(
        broadcast_if_small(zones_df.select("locationid", "zone")), "locationid", "left"
    )
    return joined_df.filter("if(locationid IS NULL, false, zone IS NULL)").select(
        *id_counts_df.columns
    )


def find_undocumented_codes(raw_dfs: RawFeeds) -> DataFrame:
    """Return code column values that are not in ``DOCUMENTED_CODES``, using exact string comparison."""

    def find_feed_violations(feed: Feed) -> DataFrame:
        checks = [
            AcceptedValues(name, name, values)
            for name, values in DOCUMENTED_CODES.items()
            if name in feed.fields
        ]
        return find_violations(raw_dfs[feed], checks).selectExpr(
            f"'{feed.service}' AS service",
            "check_name AS column_name",
            "bad_value",
            "records",
        )

    return union_all(map(find_feed_violations, raw_dfs))


def reconcile_raw_to_facts(raw_dfs: RawFeeds, zones_df: DataFrame) -> DataFrame:
    """Break down raw taxi row counts into fact rows and dropped rows by reason, per service and month."""
    outcome = expr(f"""
        CASE WHEN pickup_borough IS NULL OR dropoff_borough IS NULL THEN 'unmatched_zone'
             WHEN '{UNKNOWN_BOROUGH}' IN (pickup_borough, dropoff_borough) THEN 'unknown_zone'
             ELSE 'fact_rows' END""")
    vendor_status = expr("if(vendorid IS NULL, 'no_vendor', 'has_vendor')")
    labeled_dfs = []
    for feed, df in raw_dfs.items():
        group_keys = [
            lit(feed.label).alias("service_type"),
            month_start("pickup_datetime").alias("pickup_month"),
        ]
        staged_df = with_zones(stage_taxi(df, feed, LOCATION_TIME_COLUMNS), zones_df)
        labeled_dfs.append(
            feed.without_prefix(df).select(*group_keys, vendor_status.alias("entry"))
        )
        labeled_dfs.append(staged_df.select(*group_keys, outcome.alias("entry")))
    outcome_labels = ("unmatched_zone", "unknown_zone", "fact_rows")
    return (
        union_all(labeled_dfs)
        .groupBy("service_type", "pickup_month")
        .agg(
            *(
                expr(f"count_if(entry = '{name}') AS {name}")
                for name in ("no_vendor", "has_vendor", *outcome_labels)
            )
        )
        .selectExpr(
            "service_type",
            "pickup_month",
            "no_vendor + has_vendor AS raw_rows",
            "no_vendor",
            "has_vendor - unmatched_zone - unknown_zone - fact_rows AS duplicates",
            *outcome_labels,
        )
    )


def compare_trip_keys(raw_dfs: RawFeeds) -> DataFrame:
    """Count distinct trips by the two-, five- and seven-column keys and by the concatenated five-column key.

    The three longer keys share one aggregation chain, each rolled up from the distinct values of the next finer key.
    """
    seven_column_keys_df = union_feeds(
        raw_dfs, *TRIP_KEY, "trip_distance", "fare_amount"
    )
    timestamp_strings = [
        format_timestamp_micros(name)
        for name in ("pickup_datetime", "dropoff_datetime")
    ]
    key_counts_df = (
        seven_column_keys_df.groupBy(*seven_column_keys_df.columns)
        .count()
        .groupBy("service", *TRIP_KEY)
        .agg(F.sum("count").alias("records"), count("*").alias("sevens"))
        .withColumn(
            "joined",
            concat_ws(
                "", "vendorid", *timestamp_strings, "pulocationid", "dolocationid"
            ),
        )
        .groupBy("service", "joined")
        .agg(
            F.sum("records").alias("records"),
            F.sum("sevens").alias("sevens"),
            count("*").alias("fives"),
        )
        .selectExpr("service", "records", "fives", "sevens", "1 AS joined")
    )
    two_column_keys_df = (
        union_feeds(raw_dfs, "vendorid", "pickup_datetime")
        .distinct()
        .selectExpr("service", "1 AS twos")
    )
    services_df = create_small_dataframe(
        key_counts_df.sparkSession,
        [(feed.service,) for feed in raw_dfs],
        {"service": "string"},
    )
    return (
        union_all([key_counts_df, two_column_keys_df, services_df], fill_missing=True)
        .groupBy("service")
        .sum("records", "twos", "fives", "sevens", "joined")
        .toDF(
            "service",
            "raw_rows",
            "keys_of_two",
            "keys_of_five",
            "keys_of_seven",
            "joined_keys_of_five",
        )
        .fillna(0)
    )


def build_daily_trip_calendar(
    raw_dfs: RawFeeds, start_date: date, end_date: date
) -> DataFrame:
    """Count pickups per service for every day in an inclusive date range. Zero counts reveal data delivery gaps."""
    pickups_df = filter_date_range(
        union_feeds(raw_dfs, "pickup_datetime"), "pickup_datetime", start_date, end_date
    )
    trips_df = pickups_df.select(
        "service",
        date_of("pickup_datetime").alias("pickup_date"),
        lit(1).alias("trips"),
    )
    date_spine_df = trips_df.sparkSession.range(
        (end_date - start_date).days + 1
    ).select(
        explode(lit([feed.service for feed in raw_dfs])).alias("service"),
        expr(f"date_add(DATE '{start_date}', int(id)) AS pickup_date"),
        lit(0).alias("trips"),
    )
    return (
        union_all([trips_df, date_spine_df])
        .groupBy("service", "pickup_date")
        .agg(F.sum("trips").alias("trips"))
        .selectExpr(
            "service",
            "pickup_date",
            f"bigint(datediff(pickup_date, DATE '{start_date}') + 1) AS day_no",
            "trips",
        )
    )
