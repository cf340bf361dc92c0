"""The zone dimension and its role-playing joins for pickup and drop-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from cabstand.models.catalog import store_model
from cabstand.operators.lookups import broadcast_if_small
from cabstand.sources.lookup_files import read_lookup_csv
from cabstand.storage.warehouse import Warehouse

UNKNOWN_BOROUGH = "Unknown"
TRIP_ENDS = ("pickup", "dropoff")


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV file. ``locationid`` is the only numeric column."""
    return read_lookup_csv(spark, path, types={"locationid": "bigint"})


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Return the zone lookup with "Boro" service zones relabeled "Green", since green cabs serve them."""
    service_zone = replace("service_zone", lit("Boro"), lit("Green"))
    return zones.select(
        "locationid", "borough", "zone", service_zone.alias("service_zone")
    )


def build_zone_dimension(warehouse: Warehouse, path: str) -> DataFrame:
    """Load the lookup file into the ``zone_lookup`` table and rebuild ``zone_dimension`` from it."""
    lookup = warehouse.table("zone_lookup").replace(
        read_zone_lookup(warehouse.spark, path)
    )
    return store_model(warehouse, "zone_dimension", zone_dimension(lookup))


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Filter out placeholder zones that represent an unrecorded location."""
    return zones.filter(f"borough <> '{UNKNOWN_BOROUGH}'")


def with_zones(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "left",
    ends: Sequence[str] = TRIP_ENDS,
) -> DataFrame:
    """Join zones on ``<end>_locationid`` to add ``<end>_borough`` and ``<end>_zone`` for each of ``ends``."""
    lookup = broadcast_if_small(zones)
    for end in ends:
        dim_df = lookup.selectExpr(
            f"locationid AS {end}_locationid",
            f"borough AS {end}_borough",
            f"zone AS {end}_zone",
        )
        trips = trips.join(dim_df, f"{end}_locationid", how)
    return trips
