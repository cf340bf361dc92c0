"""Encoding, decoding and analysis of trip messages (seven-field JSON objects) in streams and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from cabstand.feeds import TIMESTAMP_TYPE, to_ddl
from cabstand.functions.json_values import json_scalar, parse_fields, parse_json_strict
from cabstand.functions.parsing import parse_text, parse_id
from cabstand.functions.times import date_of, microseconds_between
from cabstand.operators.frames import with_column_evaluated_once
from cabstand.operators.percentiles import compute_exact_percentiles
from cabstand.operators.sessions import sessionize
from cabstand.storage.scratch import materialize

# Message schema: field names as they appear on the wire, mapped to their decoded types.
MESSAGE_FIELDS = {
    "lpep_pickup_datetime": TIMESTAMP_TYPE,
    "lpep_dropoff_datetime": TIMESTAMP_TYPE,
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "tip_amount": "double",
}
TRIP_COLUMNS = {name.lower(): data_type for name, data_type in MESSAGE_FIELDS.items()}

_WIRE_TYPES = {
    name: "string" if data_type == TIMESTAMP_TYPE else data_type
    for name, data_type in MESSAGE_FIELDS.items()
}
_WIRE_RECORD_TYPE = f"struct<{to_ddl(_WIRE_TYPES)}>"

# A message is timely if it reaches the topic at most this long after the drop-off.
MAX_DELAY_SECONDS = 3600
_MICROS_PER_SECOND = 1_000_000


def with_payload(green_trips: DataFrame) -> DataFrame:
    """Serialize each raw green trip to a JSON ``payload`` column, keeping null fields and writing IDs as numbers."""
    fields = [
        parse_id(name) if data_type == "bigint" else col(name)
        for name, data_type in TRIP_COLUMNS.items()
    ]
    message = struct(
        *(value.alias(name) for value, name in zip(fields, MESSAGE_FIELDS))
    )
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    return green_trips.withColumn("payload", to_json(message, options))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``readable`` and the seven typed fields, each null if it is missing or has the wrong type.

    A payload is readable if it is a JSON object or, for publishers that double-encode, a JSON string
    containing one.
    """
    is_double_encoded = expr(r"""payload RLIKE r'\A\s*+"'""")
    json_text = when(
        is_double_encoded, parse_json_strict("payload", "string")
    ).otherwise(col("payload"))
    records = with_column_evaluated_once(
        messages.withColumn("text", json_text),
        "typed",
        parse_json_strict("text", _WIRE_RECORD_TYPE),
    )
    # A single type mismatch nulls the whole typed record. Fall back to per-field parsing for those few rows only.
    records = with_column_evaluated_once(
        records,
        "loose",
        when(isnull("typed"), parse_fields("text", list(MESSAGE_FIELDS))),
    )
    records = records.selectExpr(
        "*", *(f"loose.{name} AS {name.lower()}" for name in MESSAGE_FIELDS)
    )
    field_exprs = {
        name.lower(): coalesce(f"typed.{name}", json_scalar(name.lower(), data_type))
        for name, data_type in _WIRE_TYPES.items()
    }
    timestamp_exprs = {
        name: parse_text(name, TIMESTAMP_TYPE)
        for name, data_type in TRIP_COLUMNS.items()
        if data_type == TIMESTAMP_TYPE
    }
    readable_expr = "typed IS NOT NULL OR loose IS NOT NULL AS readable"
    return (
        records.withColumns(field_exprs)
        .withColumns(timestamp_exprs)
        .selectExpr(*messages.columns, readable_expr, *TRIP_COLUMNS)
    )


def with_arrival_status(decoded: DataFrame) -> DataFrame:
    """Add ``delay``, the microseconds from drop-off to ``sent_at``, and the resulting ``arrival`` status."""
    arrival_status = expr(
        f"""
        CASE WHEN NOT readable THEN 'unreadable' WHEN delay IS NULL THEN 'no_time' WHEN delay < 0 THEN 'early'
             WHEN delay <= {MAX_DELAY_SECONDS * _MICROS_PER_SECOND} THEN 'timely' ELSE 'late' END"""
    )
    with_delay = decoded.withColumn(
        "delay", microseconds_between("lpep_dropoff_datetime", "sent_at")
    )
    return with_delay.withColumn("arrival", arrival_status)


def build_delay_report(messages: DataFrame) -> DataFrame:
    """Return message counts by arrival status and the median and 95th percentile delay in seconds, per send date."""
    statuses = ("unreadable", "no_time", "early", "timely", "late")
    arrivals = materialize(
        with_arrival_status(decode_messages(messages)).select(
            date_of("sent_at").alias("sent_date"),
            "arrival",
            expr("if(delay >= 0, delay, NULL) AS delay"),
        )
    )
    counts = {"messages": lit(True)} | {
        name: expr(f"arrival = '{name}'") for name in statuses
    }
    percentiles = {"p50_delay": 0.5, "p95_delay": 0.95}
    daily_stats = compute_exact_percentiles(
        arrivals,
        ["sent_date"],
        "delay",
        percentiles,
        counts=counts,
        range_width=_MICROS_PER_SECOND,
    )
    return daily_stats.withColumns(
        {name: col(name) / _MICROS_PER_SECOND for name in percentiles}
    )


def find_longest_sessions(
    messages: DataFrame, places: int = 10, gap_seconds: int = 300
) -> DataFrame:
    """Sessionize drop-offs per route and return the top ``places`` sessions by trip count.

    Late messages are included. Messages missing either location ID or the drop-off time are excluded.
    """
    route_keys = ["pulocationid", "dolocationid"]
    sessions = sessionize(
        decode_messages(messages).dropna(subset=route_keys),
        route_keys,
        "lpep_dropoff_datetime",
        gap_seconds,
    )
    top_sessions = sessions.orderBy(desc("events"), "first_time", *route_keys).limit(
        places
    )
    return top_sessions.toDF(*route_keys, "first_dropoff", "last_dropoff", "trips")
