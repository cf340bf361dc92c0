"""Data quality checks that the staged taxi feeds must pass before the fact tables are built."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cabstand.feeds import GREEN, PAYMENT_TYPES, Feed
from cabstand.operators.frames import union_all
from cabstand.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    ForeignKey,
    NotNull,
    Unique,
    run_checks,
)

CHECKED_COLUMNS = ("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")


def get_declared_checks(feed: Feed, zones_df: DataFrame) -> list[Check]:
    """Return the five checks for a staged feed. Only an unmatched green drop-off zone is an error; the rest warn."""
    dropoff_severity = ERROR if feed is GREEN else WARN
    return [
        Unique("unique_tripid", "tripid"),
        NotNull("not_null_tripid", "tripid"),
        ForeignKey("pickup_zone_exists", "pickup_locationid", zones_df, "locationid"),
        ForeignKey(
            "dropoff_zone_exists",
            "dropoff_locationid",
            zones_df,
            "locationid",
            severity=dropoff_severity,
        ),
        AcceptedValues("accepted_payment_type", "payment_type", list(PAYMENT_TYPES)),
    ]


def build_quality_report(
    staged_dfs: Mapping[Feed, DataFrame], zones_df: DataFrame
) -> DataFrame:
    """Return the result of every declared check. Callers should abort if any ``status`` is ``error``."""
    return union_all(
        run_checks(df, get_declared_checks(feed, zones_df)).selectExpr(
            f"'stage_{feed.service}' AS model", "*"
        )
        for feed, df in staged_dfs.items()
    )
