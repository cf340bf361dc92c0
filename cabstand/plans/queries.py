"""Warehouse jobs that read their input tables from a data directory.

Each job writes to ``warehouse``, or to a scratch warehouse if none is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabstand.feeds import CSV_FEEDS, TAXI_FEEDS
from cabstand.models.catalog import build_data_dictionary
from cabstand.models.inputs import read_zones
from cabstand.operators.frames import union_all
from cabstand.plans.build import build_models
from cabstand.plans.refresh import refresh_revenue
from cabstand.reports.stored import build_mart_reports
from cabstand.sources.datasets import read_feeds
from cabstand.sources.monthly_files import Month, build_file_name
from cabstand.storage.scratch import materialize
from cabstand.storage.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    select: str | None = None,
    test_run: bool = False,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build all nine models, or one model and its ancestors, skipping any blocked by data quality checks."""
    raw = read_feeds(spark, data_dir, CSV_FEEDS)
    return build_models(
        warehouse or Warehouse.scratch(spark),
        raw,
        read_zones(spark, data_dir),
        select,
        test_run,
    )


def report_stored_marts(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2019, 2020),
    fare_month: str = "2020-04",
    travel_month: str = "2019-11",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the warehouse, then run the revenue, fare and travel-time reports using only its stored marts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_warehouse(spark, data_dir, warehouse=warehouse)
    return build_mart_reports(
        warehouse, years, Month.parse(fare_month), Month.parse(travel_month)
    )


def document_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the warehouse, then return a data dictionary of its models' columns, types and descriptions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    built_models_df = build_warehouse(spark, data_dir, warehouse=warehouse).filter(
        "status = 'built'"
    )
    return build_data_dictionary(
        warehouse, dict(built_models_df.select("model", "row_count").collect())
    )


def refresh_revenue_incrementally(
    spark: SparkSession,
    data_dir: str,
    new_from: str = "2021-04",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return quarterly revenue ``before`` and ``after`` ingesting the files from month ``new_from`` onward.

    The difference shows how late-arriving and duplicate rows restate previously reported quarters.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_feeds(spark, data_dir, TAXI_FEEDS)
    zones = read_zones(spark, data_dir)
    snapshots = []
    for phase, comparison in (("before", "<"), ("after", ">=")):
        batches = {
            feed: df.filter(
                f"filename {comparison} '{build_file_name(feed.service, Month.parse(new_from))}'"
            )
            for feed, df in raw.items()
        }
        snapshots.append(
            materialize(
                refresh_revenue(warehouse, batches, zones).selectExpr(
                    f"'{phase}' AS phase", "*"
                )
            )
        )
    return union_all(snapshots)
