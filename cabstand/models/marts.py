"""Marts: revenue, fare and travel-time aggregates over the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sign, when

from cabstand.functions.times import calendar_part, month_start, seconds_between
from cabstand.models.zones import with_zones
from cabstand.operators.percentiles import compute_exact_percentiles

FARE_PERCENTILES = {"pct90": 0.9, "pct95": 0.95, "pct97": 0.97}
FARE_GROUP_KEYS = ("service_type", "year", "month")

# Fact columns required by ``filter_valid_fares``.
FARE_COLUMNS = ("fare_amount", "trip_distance", "payment_type_description")


def with_pickup_date_parts(facts: DataFrame, *parts: str) -> DataFrame:
    """Add a column for each given date part of the pickup time, named after that part."""
    return facts.withColumns(
        {part: calendar_part("pickup_datetime", part) for part in parts}
    )


def compute_quarterly_revenue(facts: DataFrame) -> DataFrame:
    """Sum ``total_amount`` by pickup year, quarter and service."""
    return (
        with_pickup_date_parts(facts, "year", "quarter")
        .groupBy("year", "quarter", "service_type")
        .agg(F.sum("total_amount").alias("quarterly_revenue"))
    )


def with_yoy_growth(revenue: DataFrame) -> DataFrame:
    """Add each quarter's year-over-year growth, as a percentage and as a ratio.

    The window frame is range-based rather than row-based, so growth is null if the prior-year quarter has no trips.
    """
    prior_year_window = (
        Window.partitionBy("service_type", "quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    prior_revenue = when(
        col("year").isNotNull(), F.max("quarterly_revenue").over(prior_year_window)
    )
    growth_cols = {
        "yoy_growth": expr(
            "try_divide(100 * double(quarterly_revenue - prior), double(prior))"
        ),
        "yoy_growth_fixed": expr(
            "try_divide(double(quarterly_revenue), double(prior))"
        ),
    }
    return (
        revenue.withColumn("prior", prior_revenue)
        .withColumns(growth_cols)
        .drop("prior")
    )


def quarterly_revenue(facts: DataFrame) -> DataFrame:
    """Compute taxi revenue and year-over-year growth per quarter and service."""
    return with_yoy_growth(compute_quarterly_revenue(facts))


def filter_valid_fares(facts: DataFrame) -> DataFrame:
    """Keep trips that are valid for price analysis: positive fare and distance, paid by cash or credit card."""
    return facts.filter(
        "fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')"
    )


def monthly_fare_percentiles(facts: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the exact 90th, 95th and 97th percentiles of valid fares per service and pickup month.

    For pre-aggregated input, ``weight`` names the column that holds each row's trip count.
    """
    fares = with_pickup_date_parts(filter_valid_fares(facts), "year", "month")
    return compute_exact_percentiles(
        fares, FARE_GROUP_KEYS, "fare_amount", FARE_PERCENTILES, weight=weight
    )


def trip_totals(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts to the grain both taxi marts need, with a ``trips`` count and summed ``total_amount``.

    Pickup time is truncated to the month and distance is reduced to its sign, which is all ``filter_valid_fares``
    needs. The row count therefore scales with the number of months and distinct fares, not the number of trips.
    """
    bucketed_cols = {
        "pickup_datetime": month_start("pickup_datetime"),
        "trip_distance": sign("trip_distance"),
    }
    return (
        facts.withColumns(bucketed_cols)
        .groupBy("service_type", "pickup_datetime", *FARE_COLUMNS)
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def quarterly_revenue_of_totals(totals: DataFrame) -> DataFrame:
    """Compute ``quarterly_revenue`` from ``trip_totals``, undoing the decimal widening caused by the second sum."""
    revenue = col("quarterly_revenue").cast(totals.schema["total_amount"].dataType)
    return quarterly_revenue(totals).withColumn("quarterly_revenue", revenue)


def route_travel_time_p90(fhv_facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the exact 90th percentile of for-hire travel time in seconds per month and pair of zone names.

    Distinct zones can share a name, so percentiles are computed per location ID pair and the maximum is reported.
    Zone names are joined back at the end to keep them out of the large shuffles.
    """
    durations = fhv_facts.withColumn(
        "seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    group_keys = ["pickup_locationid", "dropoff_locationid", "year", "month"]
    routes = with_zones(
        compute_exact_percentiles(durations, group_keys, "seconds", {"pct90": 0.9}),
        zones,
    )
    return routes.groupBy("year", "month", "pickup_zone", "dropoff_zone").agg(
        F.max("pct90").alias("pct90")
    )
