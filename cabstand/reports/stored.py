"""Read-only reports that query only the marts persisted by a build."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cabstand.models.catalog import MissingModel, read_model
from cabstand.operators.frames import create_small_dataframe, union_all
from cabstand.reports.marts import (
    fare_percentiles_for_month,
    nth_slowest_destination,
    revenue_for_years,
)
from cabstand.sources.monthly_files import Month
from cabstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REPORT_COLUMNS = {
    "report": "string",
    "service_type": "string",
    "year": "bigint",
    "quarter": "bigint",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "quarterly_revenue": "decimal(28,2)",
    "yoy_growth": "double",
    "yoy_growth_fixed": "double",
    "pct90": "double",
    "pct95": "double",
    "pct97": "double",
}


def build_mart_reports(
    warehouse: Warehouse,
    years: Sequence[int],
    fare_month: Month,
    travel_month: Month,
    n: int = 2,
    pickup_zones: Sequence[str] = (),
) -> DataFrame:
    """Union the revenue, fare and travel-time reports, filling columns that a report lacks with nulls.

    If a mart is missing from the warehouse, a warning is logged and its report contributes no rows.
    """
    reports_by_mart = {
        "quarterly_revenue": partial(revenue_for_years, years=years),
        "monthly_fare_percentiles": partial(
            fare_percentiles_for_month, month=fare_month
        ),
        "route_travel_time_p90": partial(
            nth_slowest_destination, month=travel_month, n=n, pickup_zones=pickup_zones
        ),
    }
    report_dfs = [create_small_dataframe(warehouse.spark, [], _REPORT_COLUMNS)]
    for mart, report_fn in reports_by_mart.items():
        try:
            report_dfs.append(
                report_fn(read_model(warehouse, mart)).withColumn(
                    "report", lit(report_fn.func.__name__)
                )
            )
        except MissingModel as error:
            logger.warning("%s", error)
    return union_all(report_dfs, fill_missing=True)
