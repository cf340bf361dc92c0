"""Approximate percentiles and distinct counts, using sketches whose size does not grow with the trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, hll_sketch_agg, percentile_approx

from cabstand.feeds import Feed
from cabstand.functions.keys import key_hash
from cabstand.models.marts import (
    FARE_PERCENTILES,
    filter_valid_fares,
    with_pickup_date_parts,
)
from cabstand.operators.frames import union_all

# 2 ** 14 registers give a standard error of 0.8% and use 16 KB.
_SKETCH_PRECISION = 14


def approx_fare_percentiles(facts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles of valid fares per service and ``period`` (each month, each year and ``all``).

    The rank of each estimate is off by at most ``rank_error`` times the period's trip count.
    """
    fares = with_pickup_date_parts(
        filter_valid_fares(facts).filter("pickup_datetime IS NOT NULL"), "year", "month"
    )
    grouping_sets = [
        ["service_type", "year", "month"],
        ["service_type", "year"],
        ["service_type"],
    ]
    estimates = percentile_approx(
        "fare", list(FARE_PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        fares.withColumn("fare", col("fare_amount").cast("double"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(count("*").alias("trips"), estimates.alias("estimates"))
        .selectExpr(
            "service_type",
            """CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN format_string('%04d', year)
               ELSE format_string('%04d-%02d', year, month) END AS period""",
            "trips",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(FARE_PERCENTILES)
            ),
        )
    )


def build_file_sketches(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per file with its row count and HyperLogLog sketches of its trip keys and routes."""
    return raw_df.groupBy("filename").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_hash(feed.trip_key), _SKETCH_PRECISION).alias("trips"),
        hll_sketch_agg(
            key_hash(["pulocationid", "dolocationid"]), _SKETCH_PRECISION
        ).alias("routes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per file from the sketches, plus a total row with a null ``filename``."""
    total_df = sketches.selectExpr(
        "string(NULL) AS filename",
        "coalesce(sum(row_count), 0) AS row_count",
        "hll_union_agg(trips) AS trips",
        "hll_union_agg(routes) AS routes",
    )
    return union_all([sketches, total_df]).selectExpr(
        "filename",
        "row_count",
        "hll_sketch_estimate(trips) AS approx_trips",
        "hll_sketch_estimate(routes) AS approx_routes",
    )
