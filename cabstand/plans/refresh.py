"""Incremental refresh of the taxi facts and quarterly revenue.

``<service>_survivors`` holds the deduplicated raw record for each vendor and pickup time. It includes records
that produce no fact row, because later records must be deduplicated against them. ``incremental_trip_facts``
and ``incremental_quarterly_revenue`` are derived from these tables and are separate from those of a full
build. Only the pickup months present in the new rows are recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from cabstand.feeds import TAXI_FEEDS, Feed
from cabstand.maintenance.merging import (
    PICKUP_MONTH,
    get_monthly_table,
    upsert,
    with_pickup_month,
)
from cabstand.models.facts import trip_facts
from cabstand.models.marts import compute_quarterly_revenue, with_yoy_growth
from cabstand.models.staging import conform_taxi, deduplicate_trips, with_location_ids
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.operators.lookups import join_null_safe
from cabstand.operators.spread import count_rows_per_partition
from cabstand.storage.tables import Table
from cabstand.storage.warehouse import Warehouse

MonthSet = set[date | None]


def refresh_revenue(
    warehouse: Warehouse, batches: Mapping[Feed, DataFrame], zones: DataFrame
) -> DataFrame:
    """Merge new raw rows into the fact and revenue tables, and return the updated revenue table.

    The result matches a full build over all rows ingested so far. The refresh is idempotent, so it is safe
    to rerun after an interruption.
    """
    affected_months: MonthSet = set()
    for feed, batch_df in batches.items():
        affected_months |= _upsert_deduplicated_trips(
            _get_deduplicated_table(warehouse, feed), batch_df, feed
        )

    deduplicated_tables = {
        feed: _get_deduplicated_table(warehouse, feed) for feed in TAXI_FEEDS
    }
    staged_dfs = {
        feed: conform_taxi(
            with_location_ids(table.read_partitions(affected_months)), feed
        )
        for feed, table in deduplicated_tables.items()
        if feed in batches or table.has_files()
    }
    new_facts_df = with_pickup_month(trip_facts(staged_dfs, zones))
    fact_table = get_monthly_table(warehouse, "incremental_trip_facts")
    fact_table.create(new_facts_df.schema)
    fact_table.overwrite_partitions(new_facts_df, affected_months)
    return _update_revenue(
        warehouse.table("incremental_quarterly_revenue"), fact_table, affected_months
    )


def _get_deduplicated_table(warehouse: Warehouse, feed: Feed) -> Table:
    return get_monthly_table(warehouse, f"{feed.service}_survivors")


def _upsert_deduplicated_trips(
    table: Table, batch_df: DataFrame, feed: Feed
) -> MonthSet:
    trips_df = with_pickup_month(
        feed.without_prefix(batch_df.select(*feed.raw_columns))
    )
    upsert(table, trips_df, lambda df: deduplicate_trips(df, feed))
    return set(count_rows_per_partition(trips_df, PICKUP_MONTH))


def _update_revenue(
    revenue_table: Table, fact_table: Table, affected_months: MonthSet
) -> DataFrame:
    """Recompute revenue for the affected quarters only. Growth is cheap, so it is recomputed for all quarters."""
    quarters = {
        (month.year, (month.month + 2) // 3) for month in affected_months if month
    }
    quarter_months = {
        date(year, 3 * quarter - offset, 1)
        for year, quarter in quarters
        for offset in range(3)
    }
    recomputed_df = compute_quarterly_revenue(
        fact_table.read_partitions(quarter_months | {None})
    )
    revenue_table.create(with_yoy_growth(recomputed_df).schema)
    affected_quarters_df = create_small_dataframe(
        revenue_table.spark,
        [*quarters, (None, None)],
        {"year": "bigint", "quarter": "bigint"},
    )
    unchanged_df = join_null_safe(
        revenue_table.read().select(*recomputed_df.columns),
        affected_quarters_df,
        ["year", "quarter"],
        "left_anti",
    )
    revenue_table.rewrite(with_yoy_growth(union_all([recomputed_df, unchanged_df])))
    return revenue_table.read()
