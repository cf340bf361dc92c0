"""DuckDB SQL equivalents of the warehouse jobs' results."""

from cabstand.models import sql as models
from cabstand.quality.sql import QUALITY_REPORT_SQL
from cabstand.reports import sql as reports

_QUALITY_GATE_CTE = (
    f"gate AS (SELECT bool_or(status = 'error') AS failed FROM ({QUALITY_REPORT_SQL}))"
)


def _build_model_summary_sql(
    name: str, kind: str, model_sql: str, gated: bool = False
) -> str:
    skip_condition = "(SELECT failed FROM gate)" if gated else "false"
    return f"""
SELECT '{name}' AS model, '{kind}' AS kind, if({skip_condition}, 'skipped', 'built') AS status,
       if({skip_condition}, NULL, count(*)) AS row_count
FROM ({model_sql})"""


_MODEL_SUMMARY_QUERIES = (
    _build_model_summary_sql("stage_green", "view", models.STAGE_GREEN_SQL),
    _build_model_summary_sql("stage_yellow", "view", models.STAGE_YELLOW_SQL),
    _build_model_summary_sql("stage_fhv", "view", models.STAGE_FHV_SQL),
    _build_model_summary_sql("zone_dimension", "table", "FROM taxi_zones"),
    _build_model_summary_sql("trip_facts", "table", models.TRIP_FACTS_SQL, gated=True),
    _build_model_summary_sql("fhv_facts", "table", models.FHV_FACTS_SQL),
    _build_model_summary_sql(
        "quarterly_revenue", "table", models.QUARTERLY_REVENUE_SQL, gated=True
    ),
    _build_model_summary_sql(
        "monthly_fare_percentiles",
        "table",
        models.MONTHLY_FARE_PERCENTILES_SQL,
        gated=True,
    ),
    _build_model_summary_sql(
        "route_travel_time_p90", "table", models.ROUTE_TRAVEL_TIME_P90_SQL
    ),
)

BUILD_SUMMARY_SQL = f"""
WITH {_QUALITY_GATE_CTE}
{" UNION ALL ".join(_MODEL_SUMMARY_QUERIES)}"""

MART_REPORTS_SQL = f"""
WITH {_QUALITY_GATE_CTE},
on_taxis AS (
    SELECT 'revenue_for_years' AS report, * FROM ({reports.REVENUE_FOR_YEARS_SQL})
    UNION ALL BY NAME SELECT 'fare_percentiles_for_month' AS report, * FROM ({reports.FARE_PERCENTILES_FOR_MONTH_SQL}))
SELECT report, service_type, year, quarter, pickup_zone, dropoff_zone, quarterly_revenue, yoy_growth, yoy_growth_fixed,
       pct90, pct95, pct97
FROM (FROM on_taxis WHERE NOT (SELECT failed FROM gate)
      UNION ALL BY NAME SELECT 'nth_slowest_destination' AS report, * FROM ({reports.NTH_SLOWEST_DESTINATION_SQL}))"""

REVENUE_BEFORE_AND_AFTER_SQL = f"""
WITH early_green AS (FROM green_trips WHERE filename < 'green_tripdata_2021-04.csv'),
     early_yellow AS (FROM yellow_trips WHERE filename < 'yellow_tripdata_2021-04.csv')
SELECT 'before' AS phase, *
FROM (WITH green_trips AS (FROM early_green), yellow_trips AS (FROM early_yellow) FROM ({models.QUARTERLY_REVENUE_SQL}))
UNION ALL SELECT 'after', * FROM ({models.QUARTERLY_REVENUE_SQL})"""
