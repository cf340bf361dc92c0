"""Read and summarize the tables written by the monthly loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from cabstand.feeds import AMOUNT_TYPE, TAXI_FEEDS, Feed, get_feed
from cabstand.ingest.monthly import STRICT_RULES, TOLERANT_RULES, FileOutcome, LoadRules
from cabstand.maintenance.merging import compute_totals_per_file
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.sources.monthly_files import build_file_name
from cabstand.storage.warehouse import Warehouse

_OUTCOME_SCHEMA = {
    "service": "string",
    "file_month": "string",
    "status": "string",
    "data_lines": "bigint",
}


def read_strict_records(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a table loaded in strict mode, casting amounts to double for tools without a decimal type."""
    amount_casts = {
        name: col(name).cast("double")
        for name, data_type in feed.fields.items()
        if data_type == AMOUNT_TYPE
    }
    return (
        STRICT_RULES.table(warehouse, feed)
        .read()
        .drop(STRICT_RULES.partition_by)
        .withColumns(amount_casts)
    )


def read_warehouse_trips(warehouse: Warehouse) -> DataFrame:
    """Union both taxi services' raw tables, adding a ``service`` column and hex-encoding the row fingerprint."""
    service_dfs = (
        feed.without_prefix(TOLERANT_RULES.table(warehouse, feed).read()).selectExpr(
            f"'{feed.service}' AS service", "*"
        )
        for feed in TAXI_FEEDS
    )
    trips_df = union_all(service_dfs, fill_missing=True).drop(
        TOLERANT_RULES.partition_by
    )
    return trips_df.withColumn("unique_row_id", lower(F.hex("unique_row_id")))


def build_load_summary(
    warehouse: Warehouse, outcomes: Sequence[FileOutcome], rules: LoadRules
) -> DataFrame:
    """Return each file's load outcome with the count and total amount of its rows in the target table."""
    outcomes_df = create_small_dataframe(
        warehouse.spark,
        [
            (
                f.service,
                str(f.month),
                f.status,
                f.data_lines,
                build_file_name(f.service, f.month),
            )
            for f in outcomes
        ],
        _OUTCOME_SCHEMA | {"filename": "string"},
    )
    services = {outcome.service for outcome in outcomes}
    totals_df = union_all(
        compute_totals_per_file(rules.table(warehouse, get_feed(service)))
        for service in services
    )
    return outcomes_df.join(totals_df, "filename", "left").selectExpr(
        *_OUTCOME_SCHEMA,
        "coalesce(row_count, 0) AS rows_inserted",
        "coalesce(total_amount, 0) AS total_amount",
    )
