"""Fact tables: staged trips that start and end in known zones, enriched with borough and zone names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabstand.feeds import FHV, Feed
from cabstand.functions.times import calendar_part
from cabstand.models.zones import filter_known_zones, with_zones
from cabstand.operators.frames import union_all

_COLUMNS_INSERTED_AFTER = {
    "vendorid": ("service_type",),
    "pickup_locationid": ("pickup_borough", "pickup_zone"),
    "dropoff_locationid": ("dropoff_borough", "dropoff_zone"),
}


def _get_fact_columns(staged_columns: Sequence[str]) -> list[str]:
    columns = [
        name
        for column in staged_columns
        for name in (column, *_COLUMNS_INSERTED_AFTER.get(column, ()))
    ]
    return columns if "service_type" in columns else [*columns, "service_type"]


def trip_facts(staged: Mapping[Feed, DataFrame], zones: DataFrame) -> DataFrame:
    """Union staged feeds with the same columns, adding ``service_type`` and pickup and drop-off boroughs and zones.

    Trips are not deduplicated across services: ``tripid`` is unique only within a service.
    """
    trips = union_all(
        df.withColumn("service_type", lit(feed.label)) for feed, df in staged.items()
    )
    columns = _get_fact_columns(next(iter(staged.values())).columns)
    return with_zones(trips, filter_known_zones(zones), "inner").selectExpr(*columns)


def fhv_facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the for-hire facts, including the pickup ``year`` and ``month``."""
    date_parts = {
        part: calendar_part("pickup_datetime", part) for part in ("year", "month")
    }
    return trip_facts({FHV: staged}, zones).withColumns(date_parts)
