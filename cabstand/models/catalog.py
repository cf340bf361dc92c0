"""Model storage and metadata: partitioning, plus table and column descriptions for the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cabstand.feeds import COLUMN_COMMENTS
from cabstand.functions.times import month_start
from cabstand.operators.frames import create_small_dataframe
from cabstand.storage.comments import get_table_comment, with_comments
from cabstand.storage.tables import Table
from cabstand.storage.warehouse import Warehouse, list_columns

MODEL_DESCRIPTIONS = {
    "stage_green": "One cleaned green trip per vendor and pickup time; records without a vendor are left out",
    "stage_yellow": "One cleaned yellow trip per vendor and pickup time; records without a vendor are left out",
    "stage_fhv": "One row per for-hire record that names its dispatching base, repeats included",
    "zone_dimension": "One row per zone of the lookup, placeholders for unknown places included",
    "trip_facts": "One green or yellow trip between known zones per service, vendor and pickup time",
    "fhv_facts": "One row per for-hire record between known zones; the feed has no key, so repeats stay",
    "quarterly_revenue": "One row per pickup quarter and taxi service, with all that its riders were charged",
    "monthly_fare_percentiles": "One row per service and month: high percentiles of fares paid by cash or card",
    "route_travel_time_p90": "One row of for-hire seconds per month and zone name pair; of namesakes, the slowest",
}

_COLUMN_DESCRIPTIONS = COLUMN_COMMENTS | {
    "locationid": "Zone id",
    "borough": "Borough of the zone; Unknown marks a placeholder",
    "zone": "Name of the zone, which another may share",
    "service_zone": "Which cabs may be hailed in the zone",
    "tripid": "Hash of vendor and pickup time, unique within a service",
    "service_type": "Green, Yellow or FHV",
    "vendorid": "Meter vendor; null if it was not written as an integer",
    "ratecodeid": "Tariff; 1 is the standard metered rate",
    "trip_type": "1 for a street hail, 2 for a dispatch; always 1 for yellow cabs",
    "payment_type": "Payment code; 0 if none was recorded",
    "payment_type_description": "The payment code in words; EMPTY if it is not documented",
    "pickup_locationid": "Id of the zone where the trip started",
    "pickup_borough": "Borough where the trip started",
    "pickup_zone": "Name of the zone where the trip started",
    "dropoff_locationid": "Id of the zone where the trip ended",
    "dropoff_borough": "Borough where the trip ended",
    "dropoff_zone": "Name of the zone where the trip ended",
    "sr_flag": "Set if the ride was shared",
    "dispatching_base_num": "Base that sent the car, as written",
    "affiliated_base_number": "The car's own base, as written",
    "year": "Year of the pickup time",
    "quarter": "Quarter of the pickup time, from 1",
    "month": "Month of the pickup time, from 1",
    "quarterly_revenue": "Sum of the trips' totals",
    "yoy_growth": "Change in percent against the same quarter a year earlier",
    "yoy_growth_fixed": "Ratio to the same quarter a year earlier",
    "pct90": "90th percentile, interpolated",
    "pct95": "95th percentile, interpolated",
    "pct97": "97th percentile, interpolated",
}


class MissingModel(Exception):
    """Raised when a model was never built, or its build was interrupted during the file swap."""


def with_model_comments(model: str, df: DataFrame) -> DataFrame:
    """Attach the model's table and column descriptions to the DataFrame's schema."""
    return with_comments(df, MODEL_DESCRIPTIONS[model], _COLUMN_DESCRIPTIONS)


def get_model_table(warehouse: Warehouse, model: str) -> Table:
    """Return a model's table. Taxi facts are partitioned so that queries on recent trips can prune older months."""
    return warehouse.table(
        model, partition_by="pickup_month" if model == "trip_facts" else None
    )


def store_model(warehouse: Warehouse, model: str, df: DataFrame) -> DataFrame:
    """Overwrite a model's table with ``df`` and read the same columns back."""
    table = get_model_table(warehouse, model)
    output_df = (
        df.withColumn(table.partition_by, month_start("pickup_datetime"))
        if table.partition_by
        else df
    )
    return table.replace(
        with_model_comments(model, output_df), comment=MODEL_DESCRIPTIONS[model]
    ).selectExpr(*df.columns)


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a model's table without building or modifying it. Raise ``MissingModel`` if it is missing."""
    if (df := get_model_table(warehouse, model).peek()) is None:
        raise MissingModel(f"{model} is not built in {warehouse.root}")
    return df


def build_data_dictionary(
    warehouse: Warehouse, known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row per column of each built model, with its type, row count and descriptions from the warehouse.

    Partition columns only affect physical layout and are excluded. Views appear only in the session that built them.
    Counting a view reruns its staging query, so after a build pass the build's row counts as ``known_counts``.
    """
    models, metadata = {}, []
    for name in MODEL_DESCRIPTIONS:
        table = get_model_table(warehouse, name)
        if (df := warehouse.view(name)) is not None:
            models[name] = df
            metadata.append((name, "view", get_table_comment(df.schema)))
        elif (df := table.peek()) is not None:
            models[name] = df.drop(table.partition_by) if table.partition_by else df
            metadata.append((name, "table", table.comment()))
    metadata_df = create_small_dataframe(
        warehouse.spark,
        metadata,
        dict.fromkeys(["table_name", "kind", "description"], "string"),
    )
    columns_df = list_columns(warehouse.spark, models, known_counts).join(
        metadata_df, "table_name"
    )
    return columns_df.selectExpr(
        "table_name AS model",
        "column_name",
        "kind",
        "column_no",
        "data_type",
        "row_count",
        "description AS model_description",
        "comment AS column_description",
    ).orderBy("model", "column_no")
