"""Reports on the fact tables."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from cabstand.feeds import CSV_FEEDS
from cabstand.functions.times import calendar_part, month_start, seconds_between
from cabstand.models.marts import (
    FARE_COLUMNS,
    FARE_GROUP_KEYS,
    FARE_PERCENTILES,
    monthly_fare_percentiles,
    filter_valid_fares,
    with_pickup_date_parts,
)
from cabstand.operators.lookups import broadcast_if_small, join_null_safe
from cabstand.operators.overlaps import compute_daily_peak_concurrency
from cabstand.operators.percentiles import compute_exact_percentiles
from cabstand.operators.periods import filter_date_range
from cabstand.operators.ranking import top_n_per_group
from cabstand.storage.scratch import materialize

DEFAULT_DAYS_BACK = 30


def _with_pickup_month(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn("pickup_month", month_start("pickup_datetime"))


def recent_trips(
    facts_df: DataFrame, days_back: int | None = None, as_of: date | None = None
) -> DataFrame:
    """Return trips picked up since midnight ``days_back`` days before ``as_of``, including future-dated trips.

    ``days_back`` defaults to the ``DAYS_BACK`` environment variable, or 30 if unset. ``as_of`` defaults to today.
    """
    if days_back is None:
        days_back = int(os.environ.get("DAYS_BACK", DEFAULT_DAYS_BACK))
    return filter_date_range(
        facts_df, "pickup_datetime", (as_of or date.today()) - timedelta(days=days_back)
    )


def trips_with_fare_percentiles(facts_df: DataFrame) -> DataFrame:
    """Return each valid-fare trip with the fare percentiles for its service and month.

    A window function would shuffle a whole month to one task, so the percentiles are aggregated and joined back instead.
    """
    trip_columns = ["service_type", "vendorid", "pickup_datetime"]
    fares_df = materialize(
        filter_valid_fares(facts_df).select(*trip_columns, *FARE_COLUMNS)
    )
    percentiles_df = broadcast_if_small(materialize(monthly_fare_percentiles(fares_df)))
    joined_df = join_null_safe(
        with_pickup_date_parts(fares_df, "year", "month"),
        percentiles_df,
        FARE_GROUP_KEYS,
    )
    return joined_df.select(*trip_columns, "fare_amount", *FARE_PERCENTILES)


def monthly_zone_revenue(facts_df: DataFrame) -> DataFrame:
    """Aggregate revenue and its main components by service, pickup zone name and month."""
    return facts_df.groupBy(
        "service_type",
        "pickup_zone",
        month_start("pickup_datetime").alias("revenue_month"),
    ).agg(
        count("*").alias("trips"),
        *(
            F.sum(name).alias(name)
            for name in ("fare_amount", "tip_amount", "tolls_amount", "total_amount")
        ),
        avg("passenger_count").alias("avg_passenger_count"),
        expr(
            "try_divide(double(sum(trip_distance)), count(trip_distance)) AS avg_trip_distance"
        ),
    )


def borough_flows_by_service(facts_df: DataFrame) -> DataFrame:
    """Return monthly trip counts per service and the for-hire share for each pickup and drop-off borough pair."""
    return (
        _with_pickup_month(facts_df)
        .groupBy("pickup_month", "pickup_borough", "dropoff_borough")
        .agg(
            *(
                expr(f"count_if(service_type = '{feed.label}') AS {feed.service}_count")
                for feed in CSV_FEEDS
            )
        )
        .withColumn(
            "fhv_share", expr("fhv_count / (green_count + yellow_count + fhv_count)")
        )
    )


def busiest_routes_per_month(facts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` busiest directed routes per service and month, breaking ties by ascending location ID."""
    group_keys = ["service_type", "pickup_month"]
    route_columns = [
        "pickup_locationid",
        "dropoff_locationid",
        "pickup_zone",
        "dropoff_zone",
    ]
    trips_df = _with_pickup_month(facts_df.filter("pickup_datetime IS NOT NULL"))
    routes_df = trips_df.groupBy(*group_keys, *route_columns).agg(
        count("*").alias("trips")
    )
    ranked_df = top_n_per_group(
        routes_df,
        group_keys,
        ["trips DESC", "pickup_locationid", "dropoff_locationid"],
        top_n,
    )
    return ranked_df.selectExpr(
        *group_keys, "bigint(place) AS place", *route_columns, "trips"
    )


def hourly_zone_demand(facts_df: DataFrame) -> DataFrame:
    """Return the pickup count and median positive trip duration by zone, ISO weekday (Monday is 1) and hour."""
    duration_seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    trips_df = facts_df.filter("pickup_datetime IS NOT NULL").withColumns(
        {
            "pickup_weekday": calendar_part("pickup_datetime", "dayofweek_iso"),
            "pickup_hour": calendar_part("pickup_datetime", "hour"),
            "seconds": when(duration_seconds > 0, duration_seconds),
        }
    )
    group_keys = ["pickup_locationid", "pickup_weekday", "pickup_hour"]
    return compute_exact_percentiles(
        trips_df,
        group_keys,
        "seconds",
        {"median_seconds": 0.5},
        counts={"trips": lit(True)},
    )


def payment_and_tip_mix(facts_df: DataFrame) -> DataFrame:
    """Return each payment type's share of trips and tip-to-fare ratio by service and month."""
    tip_rate_filter = "FILTER (WHERE fare_amount > 0 AND tip_amount >= 0)"
    group_keys = ["service_type", "pickup_month"]
    trip_share = col("trips") / F.sum("trips").over(Window.partitionBy(*group_keys))
    return (
        _with_pickup_month(facts_df)
        .groupBy(*group_keys, "payment_type_description")
        .agg(
            count("*").alias("trips"),
            expr(
                f"double(sum(tip_amount) {tip_rate_filter}) / double(sum(fare_amount) {tip_rate_filter}) AS tip_rate"
            ),
        )
        .select(
            *group_keys,
            "payment_type_description",
            "trips",
            trip_share.alias("trip_share"),
            "tip_rate",
        )
    )


def peak_trips_in_progress(facts_df: DataFrame) -> DataFrame:
    """Return each service's peak concurrent trip count, and when it is first reached, for every day with a pickup.

    Trips are half-open intervals [pickup, drop-off), so back-to-back trips do not overlap. Trips that started on
    earlier days are included, and those in progress at midnight are counted in ``carried_over``.
    """
    peaks_df = compute_daily_peak_concurrency(
        facts_df, ["service_type"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks_df.withColumnsRenamed(
        {"day": "trip_date", "started": "trips_started", "peak": "peak_trips"}
    )
