"""End-to-end pipeline from monthly CSV files to quarterly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstand.feeds import TAXI_FEEDS
from cabstand.ingest.monthly import TOLERANT_RULES, FileOutcome, land_and_load
from cabstand.models.catalog import store_model
from cabstand.models.facts import trip_facts
from cabstand.models.marts import quarterly_revenue
from cabstand.models.staging import stage_taxi
from cabstand.storage.warehouse import Warehouse


def run_revenue_pipeline(
    warehouse: Warehouse,
    source: str,
    lake: str,
    zones: DataFrame,
    first_month: str | None = None,
    last_month: str | None = None,
) -> tuple[DataFrame, list[FileOutcome]]:
    """Load both taxi services' files, then rebuild ``trip_facts`` and ``quarterly_revenue`` from the raw tables.

    Returns the revenue and each file's load outcome. Loads are idempotent and builds overwrite their tables,
    so an interrupted job is safe to rerun.
    """
    outcomes = [
        outcome
        for feed in TAXI_FEEDS
        for outcome in land_and_load(
            warehouse, source, lake, feed.service, first_month, last_month
        )
    ]
    staged_dfs = {
        feed: stage_taxi(TOLERANT_RULES.table(warehouse, feed).read(), feed)
        for feed in TAXI_FEEDS
    }
    facts_df = store_model(warehouse, "trip_facts", trip_facts(staged_dfs, zones))
    return (
        store_model(warehouse, "quarterly_revenue", quarterly_revenue(facts_df)),
        outcomes,
    )
