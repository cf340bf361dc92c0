"""Reports on the marts. If a mart is not materialized, Spark pushes the report's filters down to the raw scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.operators.ranking import nth_per_group
from cabstand.sources.monthly_files import Month


def _filter_by_month(mart_df: DataFrame, month: Month) -> DataFrame:
    return mart_df.filter(f"year = {month.year} AND month = {month.month}").drop(
        "year", "month"
    )


def revenue_for_years(quarterly_revenue: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return revenue and growth for the given years, sorted by service, year and quarter."""
    return quarterly_revenue.filter(col("year").isin(*years)).orderBy(
        "service_type", "year", "quarter"
    )


def fare_percentiles_for_month(
    monthly_fare_percentiles: DataFrame, month: Month
) -> DataFrame:
    """Return each service's fare percentiles for the given month."""
    return _filter_by_month(monthly_fare_percentiles, month)


def nth_slowest_destination(
    route_travel_time_p90: DataFrame,
    month: Month,
    n: int = 2,
    pickup_zones: Sequence[str] = (),
) -> DataFrame:
    """Return the destination with the ``n``-th longest p90 travel time per pickup zone, limited to ``pickup_zones`` if set.

    Travel times are rounded to six decimal places for ranking, and ties are broken by destination name.
    """
    routes_df = _filter_by_month(route_travel_time_p90, month)
    if pickup_zones:
        routes_df = routes_df.filter(col("pickup_zone").isin(*pickup_zones))
    return nth_per_group(
        routes_df,
        ["pickup_zone"],
        ["round(pct90, 6) DESC NULLS LAST", "dropoff_zone"],
        n,
    )
