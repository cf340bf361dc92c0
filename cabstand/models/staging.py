"""Staging: clean each raw feed and cast it to the schema that the fact tables are built from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cabstand.feeds import AMOUNT_TYPE, FHV, Feed
from cabstand.functions.codes import payment_description
from cabstand.functions.keys import trip_id
from cabstand.functions.parsing import parse_id
from cabstand.operators.ranking import first_per_group

TEST_RUN_ROW_LIMIT = 100

# The columns of a staged taxi feed, in order.
TAXI_COLUMNS = (
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
)

# Pickup and drop-off location IDs and timestamps, common to all staged feeds.
LOCATION_TIME_COLUMNS = (
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
)

FHV_COLUMNS = (
    *LOCATION_TIME_COLUMNS,
    "sr_flag",
    "dispatching_base_num",
    "affiliated_base_number",
)

_PRIMARY_TIE_BREAKERS = (
    "dropoff_datetime",
    "pickup_locationid",
    "dropoff_locationid",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "payment_type",
)


def with_location_ids(raw: DataFrame) -> DataFrame:
    """Add integer ``pickup_locationid`` and ``dropoff_locationid`` columns parsed from the raw string IDs."""
    return raw.withColumns(
        {
            "pickup_locationid": parse_id("pulocationid"),
            "dropoff_locationid": parse_id("dolocationid"),
        }
    )


def _get_tie_breakers(feed: Feed, columns: Sequence[str]) -> list[str]:
    """Return the sort columns for deduplication, truncated after the last one that ``columns`` depend on.

    Records that tie on this prefix produce the same ``columns``, so the remaining fields need not be read.
    """
    sort_cols = [*_PRIMARY_TIE_BREAKERS]
    sort_cols += [
        name
        for name in feed.raw_columns
        if name not in sort_cols and name not in feed.trip_key
    ]
    required_cols = {name.removesuffix("_description") for name in columns}
    return sort_cols[
        : 1
        + max(
            (i for i, name in enumerate(sort_cols) if name in required_cols), default=0
        )
    ]


def deduplicate_trips(
    raw: DataFrame, feed: Feed, columns: Sequence[str] = TAXI_COLUMNS
) -> DataFrame:
    """Deduplicate raw records by vendor and pickup time, with unprefixed timestamps and integer location IDs.

    Keeps the first record ordered by drop-off time, locations, distance, fare, tip, payment type and then the
    other raw columns, ascending with nulls last. The result is therefore independent of input order.
    """
    records = with_location_ids(feed.without_prefix(raw).filter("vendorid IS NOT NULL"))
    order_by = [f"{name} NULLS LAST" for name in _get_tie_breakers(feed, columns)]
    # Pickup time goes first because Spark sorts fastest on a high-cardinality leading key.
    return first_per_group(records, ["pickup_datetime", "vendorid"], order_by)


def conform_taxi(
    deduplicated_df: DataFrame, feed: Feed, columns: Sequence[str] = TAXI_COLUMNS
) -> DataFrame:
    """Cast and decode deduplicated records. Yellow cab trips are always street hails with no e-hail fee."""
    conformed_cols = {
        "tripid": trip_id("vendorid", "pickup_datetime"),
        "vendorid": parse_id("vendorid"),
        "ratecodeid": parse_id("ratecodeid"),
        "passenger_count": expr("bigint(passenger_count)"),
        "trip_type": (
            parse_id("trip_type") if "trip_type" in feed.fields else expr("1L")
        ),
        "ehail_fee": expr(
            "ehail_fee" if "ehail_fee" in feed.fields else f"CAST(0 AS {AMOUNT_TYPE})"
        ),
        "payment_type": expr("bigint(coalesce(payment_type, 0))"),
        "payment_type_description": payment_description("payment_type"),
    }
    return deduplicated_df.withColumns(conformed_cols).selectExpr(*columns)


def stage_taxi(
    raw: DataFrame, feed: Feed, columns: Sequence[str] = TAXI_COLUMNS
) -> DataFrame:
    """Stage a taxi feed: drop rows with a null vendor, deduplicate, parse IDs and decode payment types.

    Pass the ``columns`` you need here rather than selecting them afterwards, so fewer are read and shuffled.
    """
    return conform_taxi(deduplicate_trips(raw, feed, columns), feed, columns)


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Stage for-hire trips that have a dispatching base. The feed has no key, so duplicates are kept."""
    return with_location_ids(raw.filter("dispatching_base_num IS NOT NULL")).selectExpr(
        *FHV_COLUMNS
    )


def create_staging_view(
    raw: DataFrame, feed: Feed, test_run: bool = False
) -> DataFrame:
    """Stage a feed and register it as the temp view ``stage_<service>``.

    A test run limits the output to ``TEST_RUN_ROW_LIMIT`` rows, so downstream models are cheap to test.
    """
    staged = stage_fhv(raw) if feed is FHV else stage_taxi(raw, feed)
    if test_run:
        staged = staged.limit(TEST_RUN_ROW_LIMIT)
    staged.createOrReplaceTempView(f"stage_{feed.service}")
    return staged
