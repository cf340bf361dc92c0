"""Trip feed schemas, with fields in source file order, and column descriptions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Natural key of a taxi trip. Fare corrections do not change these fields.
TRIP_KEY = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

# Documented payment type codes.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and metadata for one service's trip feed.

    ``service`` is the name used in file names and ``label`` the name used in the fact tables. ``operator`` is
    the column identifying who reported the trip, and ``time_prefix`` is the prefix of the two timestamp columns.
    """

    service: str
    label: str
    operator: str
    time_prefix: str
    fields: Mapping[str, str]

    @property
    def pickup(self) -> str:
        return f"{self.time_prefix}pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.time_prefix}dropoff_datetime"

    @property
    def trip_key(self) -> tuple[str, ...]:
        """The ``TRIP_KEY`` columns as named in this feed."""
        return (
            self.operator,
            self.pickup,
            self.dropoff,
            "pulocationid",
            "dolocationid",
        )

    @property
    def raw_columns(self) -> dict[str, str]:
        """The raw table schema: ``filename`` followed by the feed's fields."""
        return {"filename": "string", **self.fields}

    def without_prefix(self, trips: DataFrame) -> DataFrame:
        """Rename the timestamp columns to ``pickup_datetime`` and ``dropoff_datetime``."""
        return trips.withColumnsRenamed(
            {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}
        )


GREEN = Feed(
    service="green",
    label="Green",
    operator="vendorid",
    time_prefix="lpep_",
    fields={
        "vendorid": "string",
        "lpep_pickup_datetime": TIMESTAMP_TYPE,
        "lpep_dropoff_datetime": TIMESTAMP_TYPE,
        "store_and_fwd_flag": "string",
        "ratecodeid": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "passenger_count": "int",
        "trip_distance": AMOUNT_TYPE,
        "fare_amount": AMOUNT_TYPE,
        "extra": AMOUNT_TYPE,
        "mta_tax": AMOUNT_TYPE,
        "tip_amount": AMOUNT_TYPE,
        "tolls_amount": AMOUNT_TYPE,
        "ehail_fee": AMOUNT_TYPE,
        "improvement_surcharge": AMOUNT_TYPE,
        "total_amount": AMOUNT_TYPE,
        "payment_type": "int",
        "trip_type": "string",
        "congestion_surcharge": AMOUNT_TYPE,
    },
)

YELLOW = Feed(
    service="yellow",
    label="Yellow",
    operator="vendorid",
    time_prefix="tpep_",
    fields={
        "vendorid": "string",
        "tpep_pickup_datetime": TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": TIMESTAMP_TYPE,
        "passenger_count": "int",
        "trip_distance": AMOUNT_TYPE,
        "ratecodeid": "string",
        "store_and_fwd_flag": "string",
        "pulocationid": "string",
        "dolocationid": "string",
        "payment_type": "int",
        "fare_amount": AMOUNT_TYPE,
        "extra": AMOUNT_TYPE,
        "mta_tax": AMOUNT_TYPE,
        "tip_amount": AMOUNT_TYPE,
        "tolls_amount": AMOUNT_TYPE,
        "improvement_surcharge": AMOUNT_TYPE,
        "total_amount": AMOUNT_TYPE,
        "congestion_surcharge": AMOUNT_TYPE,
    },
)

# Newer yellow files are Parquet, with numeric ids, double amounts and an additional airport_fee column.
YELLOW_PARQUET = Feed(
    service="yellow",
    label="Yellow",
    operator="vendorid",
    time_prefix="tpep_",
    fields={
        **{
            name: {AMOUNT_TYPE: "double", TIMESTAMP_TYPE: TIMESTAMP_TYPE}.get(
                data_type, "bigint"
            )
            for name, data_type in YELLOW.fields.items()
        },
        "store_and_fwd_flag": "string",
        "airport_fee": "double",
    },
)

FHV = Feed(
    service="fhv",
    label="FHV",
    operator="dispatching_base_num",
    time_prefix="",
    fields={
        "dispatching_base_num": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "dropoff_datetime": TIMESTAMP_TYPE,
        "pulocationid": "string",
        "dolocationid": "string",
        "sr_flag": "string",
        "affiliated_base_number": "string",
    },
)

TAXI_FEEDS = (GREEN, YELLOW)
CSV_FEEDS = (GREEN, YELLOW, FHV)

COLUMN_COMMENTS = {
    "unique_row_id": "MD5 fingerprint that decides whether a row is new",
    "filename": "Monthly file that supplied the row",
    "vendorid": "Meter vendor, as written; 1 and 2 are documented",
    "pickup_datetime": "Wall-clock time at the start of the trip",
    "dropoff_datetime": "Wall-clock time at the end of the trip",
    "store_and_fwd_flag": "Y if the car held the record back while offline, else N",
    "ratecodeid": "Tariff, as written; 1 is the standard metered rate",
    "pulocationid": "Pickup zone id, as written",
    "dolocationid": "Drop-off zone id, as written",
    "passenger_count": "Riders, as keyed in by hand",
    "trip_distance": "Metered miles",
    "fare_amount": "Metered fare",
    "extra": "Time-of-day surcharge",
    "mta_tax": "Transit tax",
    "tip_amount": "Card tip; cash tips are not recorded",
    "tolls_amount": "Road, bridge and tunnel charges passed on to the rider",
    "ehail_fee": "Booking fee",
    "improvement_surcharge": "Flat levy",
    "total_amount": "All that was charged",
    "payment_type": "Payment code; 1 to 6 are documented",
    "trip_type": "1 for a street hail, 2 for a dispatch, as written",
    "congestion_surcharge": "Congestion levy",
    "pickup_date": "Date of the pickup time",
    "pickup_month": "First day of the month of the pickup time",
}


def get_feed(service: str, feeds: tuple[Feed, ...] = CSV_FEEDS) -> Feed:
    """Look up a feed by service name, raising ``ValueError`` if it is not in ``feeds``."""
    for feed in feeds:
        if feed.service == service:
            return feed
    raise ValueError(
        f"service must be one of {[feed.service for feed in feeds]}, not {service!r}"
    )
