"""Reports on raw trips, including duplicates and implausible values.

They accept any feed whose timestamp columns are named ``pickup_datetime`` and ``dropoff_datetime``; see
``Feed.without_prefix``. Zones that share a name are grouped together, and ties are broken deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
)

from cabstand.functions.codes import normalize_base_number
from cabstand.functions.parsing import parse_id
from cabstand.functions.times import (
    date_of,
    hours_between,
    minute_boundaries,
    month_start,
    seconds_between,
)
from cabstand.models.staging import with_location_ids
from cabstand.models.zones import filter_known_zones, with_zones
from cabstand.operators.periods import filter_date_range, filter_time_range
from cabstand.operators.ranking import first_per_group
from cabstand.operators.sessions import sessionize
from cabstand.sources.monthly_files import Month

_TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")


def distance_segments(
    trips: DataFrame,
    start_date: date,
    end_date: date,
    bounds: Sequence[int] = (1, 3, 7, 10),
) -> DataFrame:
    """Return one row of trip counts per distance bucket for the date range. Upper bounds are inclusive."""
    buckets = {
        f"up_to_{bounds[0]}_{'mile' if bounds[0] == 1 else 'miles'}": f"trip_distance <= {bounds[0]}"
    }
    for lower, upper in pairwise(bounds):
        buckets[f"from_{lower}_to_{upper}_miles"] = (
            f"trip_distance > {lower} AND trip_distance <= {upper}"
        )
    buckets[f"over_{bounds[-1]}_miles"] = f"trip_distance > {bounds[-1]}"
    for column in _TIME_COLUMNS:
        trips = filter_date_range(trips, column, start_date, end_date)
    return trips.agg(
        *(count_if(expr(condition)).alias(name) for name, condition in buckets.items())
    )


def trip_time_bounds(trips: DataFrame) -> DataFrame:
    """Return the earliest and latest pickup and drop-off per file, to help detect bad timestamps."""
    return trips.groupBy("filename").agg(
        F.min("pickup_datetime").alias("min_pickup"),
        F.max("pickup_datetime").alias("max_pickup"),
        F.min("dropoff_datetime").alias("min_dropoff"),
        F.max("dropoff_datetime").alias("max_dropoff"),
    )


def trips_per_month(trips: DataFrame) -> DataFrame:
    """Count records per file and pickup month, to help detect rows outside the file's month."""
    month = month_start("pickup_datetime").alias("pickup_month")
    return trips.groupBy("filename", month).agg(count("*").alias("records"))


def longest_distance_trip(trips: DataFrame) -> DataFrame:
    """Return the pickup date and distance of the longest trip, breaking ties by earliest pickup."""
    return (
        trips.filter("trip_distance IS NOT NULL")
        .orderBy(desc("trip_distance"), asc_nulls_last("pickup_datetime"))
        .limit(1)
        .select(date_of("pickup_datetime").alias("pickup_date"), "trip_distance")
    )


def high_revenue_zones(
    trips: DataFrame, zones: DataFrame, day: date, threshold: int
) -> DataFrame:
    """Return pickup zones whose revenue on ``day`` exceeds ``threshold``. Unmatched IDs are grouped as a null zone."""
    day_trips = with_location_ids(filter_date_range(trips, "pickup_datetime", day, day))
    return (
        with_zones(day_trips, zones, ends=["pickup"])
        .groupBy(col("pickup_zone").alias("zone"))
        .agg(F.sum("total_amount").alias("total_amount"))
        .filter(col("total_amount") > threshold)
    )


def largest_tip(
    trips: DataFrame, zones: DataFrame, month: Month, pickup_zone: str | None = None
) -> DataFrame:
    """Return the month's largest tip and its drop-off zone for each pickup zone, or only for ``pickup_zone``."""
    trips_with_tips = with_location_ids(
        filter_date_range(trips, "pickup_datetime", *month.days).filter(
            "tip_amount IS NOT NULL"
        )
    )
    routes = trips_with_tips.groupBy("pickup_locationid", "dropoff_locationid").agg(
        F.max("tip_amount").alias("tip_amount")
    )
    zone_col = col("pickup_zone")
    zone_routes = with_zones(routes, zones).filter(
        zone_col.isNotNull() if pickup_zone is None else zone_col == pickup_zone
    )
    top_tips = first_per_group(
        zone_routes, ["pickup_zone"], ["tip_amount DESC", "dropoff_zone NULLS LAST"]
    )
    return top_tips.select("pickup_zone", "tip_amount", "dropoff_zone")


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """Return the record count and the exact distinct count of pickup location IDs."""
    return trips.agg(
        count("*").alias("records"),
        count_distinct("pulocationid").alias("pickup_locations"),
    )


def zero_fare_trips(trips: DataFrame) -> DataFrame:
    """Count trips with a fare of exactly zero."""
    # A filter would be pushed down to the Parquet reader, whose dictionary filtering distinguishes 0.0 from -0.0.
    return trips.agg(count_if(col("fare_amount") == 0).alias("trips"))


def active_vendors(
    trips: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return vendors with a drop-off in the time range. Partitions on ``dropoff_date`` are pruned."""
    return (
        filter_time_range(trips, "dropoff_datetime", start_time, end_time)
        .select("vendorid")
        .distinct()
    )


def trips_on_day(trips: DataFrame, day: date) -> DataFrame:
    """Count the trips that start on ``day``, and those that both start and end on it."""
    return filter_date_range(trips, "pickup_datetime", day, day).agg(
        count("*").alias("started"),
        count_if(date_of("dropoff_datetime") == lit(day)).alias("started_and_ended"),
    )


def longest_duration_hours(trips: DataFrame) -> DataFrame:
    """Return the maximum trip duration in whole hours."""
    return trips.agg(F.max(hours_between(*_TIME_COLUMNS)).alias("longest_trip_hours"))


def least_used_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone with the fewest pickups, ignoring zones with none. Either join key may be a string."""
    pickup_counts = (
        trips.groupBy("pulocationid")
        .count()
        .selectExpr("string(pulocationid) AS pulocationid", "count")
    )
    zone_lookup = zones.withColumn("locationid", col("locationid").try_cast("bigint"))
    return (
        with_zones(
            pickup_counts.withColumn("pickup_locationid", parse_id("pulocationid")),
            zone_lookup,
            ends=["pickup"],
        )
        .groupBy(col("pickup_zone").alias("zone"))
        .agg(F.sum("count").alias("rides"))
        .orderBy("rides", asc_nulls_last("zone"))
        .limit(1)
    )


def trips_with_zones_and_durations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every trip with its pickup and drop-off zones, where matched, and three duration metrics."""
    return with_zones(with_location_ids(trips), zones).select(
        *_TIME_COLUMNS,
        *(
            f"{prefix}_{field}"
            for prefix in ("pickup", "dropoff")
            for field in ("locationid", "borough", "zone")
        ),
        seconds_between(*_TIME_COLUMNS).alias("duration_seconds"),
        minute_boundaries(*_TIME_COLUMNS).alias("minute_boundaries"),
        hours_between(*_TIME_COLUMNS).alias("whole_hours"),
    )


def longest_pickup_streaks(trips: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Return each pickup location's session count and its session with the most trips (the earliest on ties)."""
    trips_with_location = with_location_ids(trips).filter(
        "pickup_locationid IS NOT NULL"
    )
    sessions = sessionize(
        trips_with_location, ["pickup_locationid"], "pickup_datetime", gap_seconds
    )
    longest_session = expr("min(struct(-events AS minus_trips, first_time, last_time))")
    return (
        sessions.groupBy("pickup_locationid")
        .agg(count("*").alias("sessions"), longest_session.alias("longest"))
        .selectExpr(
            "pickup_locationid",
            "sessions",
            "-longest.minus_trips AS trips",
            "longest.first_time AS first_pickup",
            "longest.last_time AS last_pickup",
        )
    )


def fhv_base_activity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per dispatching base and month: total, shared, affiliated with another base, and between known zones."""
    dispatched_trips = trips.withColumns(
        {
            "base": normalize_base_number("dispatching_base_num"),
            "own_base": normalize_base_number("affiliated_base_number"),
        }
    ).filter("base IS NOT NULL")
    return (
        with_zones(with_location_ids(dispatched_trips), filter_known_zones(zones))
        .groupBy("base", month_start("pickup_datetime").alias("pickup_month"))
        .agg(
            expr("count(*) AS trips"),
            expr("count(sr_flag) AS shared_trips"),
            expr("count_if(own_base <> base) AS other_base_trips"),
            expr(
                "count_if(pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL) AS located_trips"
            ),
        )
    )


def average_trip_minutes(
    rides: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Return the number of rides with both timestamps and their mean duration in minute boundaries crossed."""
    durations = rides.select(
        minute_boundaries(start_column, end_column).alias("minutes")
    )
    return durations.agg(
        count("minutes").alias("rides"), avg("minutes").alias("average_minutes")
    )
