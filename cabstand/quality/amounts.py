"""Audits of monetary amounts in the raw taxi feeds, used to assess the reliability of reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lag, least, row_number, xxhash64

from cabstand.feeds import AMOUNT_TYPE, TRIP_KEY, Feed
from cabstand.functions.times import month_start
from cabstand.operators.lookups import is_small
from cabstand.quality.raw_feeds import RawFeeds, union_feeds
from cabstand.storage.scratch import materialize


def find_unbalanced_totals(raw: RawFeeds) -> DataFrame:
    """Count records whose total is above or below the sum of its components, per file and vendor.

    Also reports the net difference. Null components are treated as zero; records with a null total count as
    neither above nor below.
    """

    def with_difference(feed: Feed, df: DataFrame) -> DataFrame:
        amount_columns = [
            name for name, data_type in feed.fields.items() if data_type == AMOUNT_TYPE
        ]
        component_exprs = [
            f"coalesce({name}, 0)"
            for name in amount_columns
            if name not in ("trip_distance", "total_amount")
        ]
        return df.withColumn(
            "difference", expr(" - ".join(["total_amount", *component_exprs]))
        )

    return (
        union_feeds(
            {feed: with_difference(feed, df) for feed, df in raw.items()},
            "filename",
            "vendorid",
            "difference",
        )
        .groupBy("service", "filename", "vendorid")
        .agg(
            expr("count(*) AS records"),
            expr("count_if(difference > 0) AS above_parts"),
            expr("count_if(difference < 0) AS below_parts"),
            expr(
                "CAST(coalesce(sum(difference), 0) AS DECIMAL(28, 2)) AS net_difference"
            ),
        )
    )


def matched_refunds(raw: RawFeeds) -> DataFrame:
    """Summarize refunds per pickup month, including how many match a charge for the same trip and amount.

    A refund is a record with a negative total. Staging deduplicates to a trip's lowest fare, so a refund
    replaces the charge it cancels and reduces revenue by an amount that was never added. Charges and refunds
    are counted per trip and absolute amount rather than paired, and each charge matches at most one refund.
    """
    trips_df = union_feeds(raw, *TRIP_KEY, "total_amount").filter("total_amount <> 0")
    # Refunds are rare. If their key hashes are small enough to broadcast, prefilter to avoid shuffling other trips.
    trips_df = trips_df.withColumn(
        "digest", xxhash64("service", *TRIP_KEY, F.abs("total_amount"))
    )
    refund_hashes_df = materialize(
        trips_df.filter("total_amount < 0").select("digest").distinct()
    )
    if is_small(refund_hashes_df):
        trips_df = trips_df.join(broadcast(refund_hashes_df), "digest", "left_semi")
    return (
        trips_df.groupBy("service", *TRIP_KEY, F.abs("total_amount").alias("size"))
        .agg(
            expr("count_if(total_amount < 0) AS refunds"),
            expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("refunds > 0")
        .withColumn("matched", least("refunds", "charges"))
        .groupBy("service", month_start("pickup_datetime").alias("pickup_month"))
        .agg(
            expr("sum(refunds) AS refunds"),
            expr("sum(matched) AS matched_refunds"),
            expr("CAST(sum(refunds * size) AS DECIMAL(28, 2)) AS refunded_amount"),
            expr("CAST(sum(matched * size) AS DECIMAL(28, 2)) AS matched_amount"),
        )
    )


def summarize_resent_trips(raw: RawFeeds) -> DataFrame:
    """Count the trips in each file that are new, resent unchanged, or resent with a corrected total.

    An insert-only load ignores corrections, so ``corrected_by`` is the revenue adjustment it misses. Each
    trip's maximum total in a file is compared with its maximum in the most recent earlier file containing it.
    Null totals are treated as zero in ``corrected_by``.
    """
    trip_versions = union_feeds(raw, *TRIP_KEY, "filename", "total_amount").groupBy(
        "service", *TRIP_KEY, "filename"
    )
    trip_window = Window.partitionBy(xxhash64(*TRIP_KEY), "service", *TRIP_KEY).orderBy(
        "filename"
    )
    corrections_sql = (
        "sum(coalesce(total, 0) - coalesce(earlier, 0)) FILTER (WHERE NOT is_new)"
    )
    return (
        trip_versions.agg(F.max("total_amount").alias("total"))
        .withColumns(
            {
                "is_new": row_number().over(trip_window) == 1,
                "earlier": lag("total").over(trip_window),
            }
        )
        .groupBy("service", "filename")
        .agg(
            expr("count_if(is_new) AS new_trips"),
            expr("count_if(NOT is_new AND total <=> earlier) AS unchanged_trips"),
            expr("count_if(NOT is_new AND NOT total <=> earlier) AS corrected_trips"),
            expr(
                f"CAST(coalesce({corrections_sql}, 0) AS DECIMAL(28, 2)) AS corrected_by"
            ),
        )
    )
