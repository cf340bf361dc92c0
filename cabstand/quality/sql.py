"""DuckDB SQL equivalents of the data quality checks and audits."""

from cabstand.feeds import AMOUNT_TYPE, CSV_FEEDS, TIMESTAMP_TYPE
from cabstand.functions.sql import month_start_sql, parse_id_sql
from cabstand.models.sql import STAGED_TAXIS_SQL

_RAW_TAXIS_SQL = """
SELECT 'green' AS service, * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
FROM green_trips
UNION ALL BY NAME
SELECT 'yellow' AS service,
       * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM yellow_trips"""

_RAW_TRIPS_SQL = f"""
SELECT *, vendorid AS operator_id FROM ({_RAW_TAXIS_SQL})
UNION ALL BY NAME SELECT 'fhv' AS service, *, dispatching_base_num AS operator_id FROM fhv_trips"""

QUALITY_REPORT_SQL = f"""
WITH staged AS (
    SELECT *, count(*) OVER (PARTITION BY service_type, tripid) AS namesakes, true AS is_row FROM ({STAGED_TAXIS_SQL})),
tallies AS (
    SELECT 'stage_' || lower(service_type) AS model,
           count(DISTINCT tripid) FILTER (namesakes > 1) AS unique_tripid,
           count(is_row) FILTER (tripid IS NULL) AS not_null_tripid,
           count(pickup_locationid) FILTER (a.locationid IS NULL) AS pickup_zone_exists,
           count(dropoff_locationid) FILTER (b.locationid IS NULL) AS dropoff_zone_exists,
           count(DISTINCT payment_type) FILTER (payment_type NOT BETWEEN 1 AND 6) AS accepted_payment_type
    FROM (VALUES ('Green'), ('Yellow')) services(service_type) LEFT JOIN staged USING (service_type)
    LEFT JOIN taxi_zones a ON a.locationid = pickup_locationid
    LEFT JOIN taxi_zones b ON b.locationid = dropoff_locationid
    GROUP BY ALL)
SELECT model, check_name,
       if(model = 'stage_green' AND check_name = 'dropoff_zone_exists', 'error', 'warn') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE model) INTO NAME check_name VALUE failures)"""

REPEATED_TRIPS_SQL = f"""
SELECT service, vendorid, pickup_datetime, count(*) AS records, count(DISTINCT filename) AS source_files
FROM ({_RAW_TAXIS_SQL}) WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

INCOMPLETE_TRIPS_SQL = f"""
SELECT service, filename, operator_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       concat_ws(',', if(operator_id IS NULL, 'operator_id', NULL),
                 if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
                 if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
                 if(pulocationid IS NULL, 'pulocationid', NULL),
                 if(dolocationid IS NULL, 'dolocationid', NULL)) AS null_columns
FROM ({_RAW_TRIPS_SQL}) WHERE null_columns <> ''"""

UNKNOWN_LOCATIONS_SQL = f"""
SELECT service, trip_end, locationid, count(*) AS records, min(filename) AS first_file
FROM (SELECT service, filename, unnest(['pickup', 'dropoff']) AS trip_end,
             unnest([{parse_id_sql("pulocationid")}, {parse_id_sql("dolocationid")}]) AS locationid
      FROM ({_RAW_TRIPS_SQL}))
WHERE locationid NOT IN (SELECT locationid FROM taxi_zones) GROUP BY ALL"""

UNDOCUMENTED_CODES_SQL = f"""
SELECT service, column_name, bad_value, count(*) AS records
FROM (SELECT service,
             unnest(['vendorid', 'ratecodeid', 'payment_type', 'store_and_fwd_flag', 'trip_type']) AS column_name,
             unnest([vendorid, ratecodeid, CAST(payment_type AS VARCHAR), store_and_fwd_flag, trip_type]) AS bad_value,
             unnest(['[12]', '[1-6]', '[1-6]', '[YN]', '[12]']) AS accepted
      FROM ({_RAW_TAXIS_SQL}))
WHERE NOT regexp_full_match(bad_value, accepted) GROUP BY ALL"""

RAW_TO_FACTS_RECONCILIATION_SQL = f"""
WITH arrived AS (
    SELECT if(service = 'green', 'Green', 'Yellow') AS service_type, {month_start_sql()} AS pickup_month,
           count(*) AS raw_rows, count(*) - count(vendorid) AS no_vendor,
           count(vendorid) - count(DISTINCT (vendorid, pickup_datetime)) FILTER (vendorid IS NOT NULL) AS duplicates
    FROM ({_RAW_TAXIS_SQL}) GROUP BY ALL),
survived AS (
    SELECT service_type, {month_start_sql()} AS pickup_month, a.borough || b.borough IS NULL AS unmatched,
           a.borough = 'Unknown' OR b.borough = 'Unknown' AS unrecorded
    FROM ({STAGED_TAXIS_SQL}) LEFT JOIN taxi_zones a ON a.locationid = pickup_locationid
    LEFT JOIN taxi_zones b ON b.locationid = dropoff_locationid)
SELECT arrived.*, count(*) FILTER (unmatched) AS unmatched_zone,
       count(*) FILTER (NOT unmatched AND unrecorded) AS unknown_zone,
       count(*) FILTER (NOT unmatched AND NOT unrecorded) AS fact_rows
FROM arrived LEFT JOIN survived
    ON arrived.service_type = survived.service_type AND arrived.pickup_month IS NOT DISTINCT FROM survived.pickup_month
GROUP BY ALL"""

TRIP_KEY_COMPARISON_SQL = f"""
WITH keyed AS (
    SELECT *, (vendorid, pickup_datetime) AS two, (two, dropoff_datetime, pulocationid, dolocationid) AS five,
           (five, trip_distance, fare_amount) AS seven,
           concat(vendorid, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'),
                  strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), pulocationid, dolocationid) AS joined
    FROM ({_RAW_TAXIS_SQL}))
SELECT service, count(joined) AS raw_rows, count(DISTINCT two) AS keys_of_two, count(DISTINCT five) AS keys_of_five,
       count(DISTINCT seven) AS keys_of_seven, count(DISTINCT joined) AS joined_keys_of_five
FROM (VALUES ('green'), ('yellow')) services(service) LEFT JOIN keyed USING (service) GROUP BY ALL"""


def _build_column_profile_sql(table: str, column: str, data_type: str) -> str:
    numeric_expr = column if data_type in ("int", AMOUNT_TYPE) else "NULL"
    timestamp_expr = (
        column if data_type == TIMESTAMP_TYPE else "CAST(NULL AS TIMESTAMP)"
    )
    string_expr = column if data_type == "string" else "CAST(NULL AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, CAST(min({numeric_expr}) AS {AMOUNT_TYPE}) AS min_number,
       CAST(max({numeric_expr}) AS {AMOUNT_TYPE}) AS max_number, min({timestamp_expr}) AS min_time, max({timestamp_expr}) AS max_time,
       max(length({string_expr})) AS max_length
FROM {table}"""


TRIP_COLUMN_PROFILES_SQL = " UNION ALL ".join(
    _build_column_profile_sql(f"{feed.service}_trips", column, data_type)
    for feed in CSV_FEEDS
    for column, data_type in feed.raw_columns.items()
)

DAILY_TRIP_CALENDAR_SQL = f"""
SELECT service, pickup_date, day_no, count(pickup_datetime) AS trips
FROM (SELECT unnest(['green', 'yellow']) AS service, CAST(day AS DATE) AS pickup_date,
             date_diff('day', DATE '2018-12-31', day) AS day_no
      FROM generate_series(DATE '2019-01-01', DATE '2021-07-31', INTERVAL 1 DAY) days(day))
LEFT JOIN (SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM ({_RAW_TAXIS_SQL})) USING (service, pickup_date)
GROUP BY ALL"""

UNBALANCED_TOTALS_SQL = f"""
SELECT service, filename, vendorid, count(*) AS records, count(*) FILTER (total_amount > parts) AS above_parts,
       count(*) FILTER (total_amount < parts) AS below_parts,
       CAST(coalesce(sum(total_amount - parts), 0) AS DECIMAL(28, 2)) AS net_difference
FROM (SELECT *, list_sum([0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
                          congestion_surcharge]) AS parts
      FROM ({_RAW_TAXIS_SQL}))
GROUP BY ALL"""

_TRIP_KEY_COLUMNS = (
    "service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid"
)

MATCHED_REFUNDS_SQL = f"""
SELECT service, {month_start_sql()} AS pickup_month, count(*) AS refunds, count(*) FILTER (has_charge) AS matched_refunds,
       CAST(-sum(total_amount) AS DECIMAL(28, 2)) AS refunded_amount,
       CAST(-sum(if(has_charge, total_amount, 0)) AS DECIMAL(28, 2)) AS matched_amount
FROM (SELECT *, row_number() OVER (PARTITION BY {_TRIP_KEY_COLUMNS}, total_amount)
                <= count(*) FILTER (total_amount > 0) OVER (PARTITION BY {_TRIP_KEY_COLUMNS}, abs(total_amount)) AS has_charge
      FROM ({_RAW_TAXIS_SQL}))
WHERE total_amount < 0 GROUP BY ALL"""

RESENT_TRIPS_SQL = f"""
WITH versions AS (SELECT {_TRIP_KEY_COLUMNS}, filename, max(total_amount) AS total FROM ({_RAW_TAXIS_SQL}) GROUP BY ALL),
linked AS (SELECT *, lag([total]) OVER (PARTITION BY {_TRIP_KEY_COLUMNS} ORDER BY filename) AS previous FROM versions)
SELECT service, filename, count(*) - count(previous) AS new_trips,
       count(previous) FILTER (previous[1] IS NOT DISTINCT FROM total) AS unchanged_trips,
       count(previous) FILTER (previous[1] IS DISTINCT FROM total) AS corrected_trips,
       CAST(coalesce(sum(total) FILTER (previous IS NOT NULL), 0) - coalesce(sum(previous[1]), 0)
            AS DECIMAL(28, 2)) AS corrected_by
FROM linked GROUP BY ALL"""
