"""DuckDB SQL equivalents of the maintenance job outputs."""

from cabstand.functions.sql import parse_id_sql

CLUSTERED_TRIPS_SUMMARY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, vendorid, count(*) AS trips,
       min(tpep_dropoff_datetime) AS first_dropoff, max(tpep_dropoff_datetime) AS last_dropoff
FROM yellow_parquet_trips GROUP BY ALL"""

_TEXT_ID_CASTS = ", ".join(
    f"{parse_id_sql(name)} AS {name}"
    for name in ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
)
_DOUBLE_COLUMNS = """trip_distance fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount
              congestion_surcharge airport_fee"""
_DECIMAL_CASTS = ", ".join(
    f"try_cast(CAST({name} AS VARCHAR) AS DECIMAL(18, 2)) AS {name}"
    for name in _DOUBLE_COLUMNS.split()
)

YELLOW_HISTORY_SQL = f"""
SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
FROM (SELECT * REPLACE ({_DECIMAL_CASTS}) FROM yellow_parquet_trips
      UNION ALL BY NAME SELECT * REPLACE ({_TEXT_ID_CASTS}) FROM yellow_trips)"""

TABLE_DESCRIPTIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, name AS column_name, CAST(cid + 1 AS BIGINT) AS column_no,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(type) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count
FROM pragma_table_info('{table}')"""
    for table in (
        "green_trips",
        "yellow_trips",
        "fhv_trips",
        "yellow_parquet_trips",
        "taxi_zones",
    )
)
