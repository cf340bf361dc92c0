"""DuckDB SQL equivalents of the models."""

from cabstand.functions.sql import seconds, parse_id_sql


def _build_staged_taxi_sql(
    table: str, prefix: str, tie_breakers: str, trip_type: str, ehail_fee: str
) -> str:
    return f"""
SELECT md5(vendorid || '|' || coalesce(CAST({prefix}_pickup_datetime AS VARCHAR), '')) AS tripid,
       {parse_id_sql("vendorid")} AS vendorid, {parse_id_sql("ratecodeid")} AS ratecodeid,
       {parse_id_sql("pulocationid")} AS pickup_locationid, {parse_id_sql("dolocationid")} AS dropoff_locationid,
       {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST({trip_type} AS BIGINT) AS trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       CAST({ehail_fee} AS DECIMAL(18, 2)) AS ehail_fee, improvement_surcharge, total_amount,
       CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
            WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM (
    SELECT * FROM {table} WHERE vendorid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, {prefix}_pickup_datetime
        ORDER BY {prefix}_dropoff_datetime, {parse_id_sql("pulocationid")}, {parse_id_sql("dolocationid")},
                 trip_distance, fare_amount, tip_amount, payment_type, filename, {tie_breakers}) = 1)"""


STAGE_GREEN_SQL = _build_staged_taxi_sql(
    "green_trips",
    "lpep",
    """store_and_fwd_flag, ratecodeid, passenger_count, extra, mta_tax, tolls_amount, ehail_fee,
       improvement_surcharge, total_amount, trip_type""",
    trip_type=parse_id_sql("trip_type"),
    ehail_fee="ehail_fee",
)

STAGE_YELLOW_SQL = _build_staged_taxi_sql(
    "yellow_trips",
    "tpep",
    """passenger_count, ratecodeid, store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge,
       total_amount""",
    trip_type="1",
    ehail_fee="0",
)

STAGE_FHV_SQL = f"""
SELECT {parse_id_sql("pulocationid")} AS pickup_locationid, {parse_id_sql("dolocationid")} AS dropoff_locationid,
       pickup_datetime, dropoff_datetime, sr_flag, dispatching_base_num, affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""

STAGED_TAXIS_SQL = f"""
SELECT 'Green' AS service_type, * FROM ({STAGE_GREEN_SQL})
UNION ALL SELECT 'Yellow', * FROM ({STAGE_YELLOW_SQL})"""

_ZONE_SELECT_LIST = """pickup_locationid, a.borough AS pickup_borough, a.zone AS pickup_zone,
       dropoff_locationid, b.borough AS dropoff_borough, b.zone AS dropoff_zone"""

_KNOWN_ZONE_JOINS = """JOIN taxi_zones a ON a.locationid = pickup_locationid AND a.borough <> 'Unknown'
JOIN taxi_zones b ON b.locationid = dropoff_locationid AND b.borough <> 'Unknown'"""

TRIP_FACTS_SQL = f"""
SELECT tripid, vendorid, service_type, ratecodeid, {_ZONE_SELECT_LIST},
       t.* EXCLUDE (tripid, vendorid, service_type, ratecodeid, pickup_locationid, dropoff_locationid)
FROM ({STAGED_TAXIS_SQL}) t {_KNOWN_ZONE_JOINS}"""

FHV_FACTS_SQL = f"""
SELECT {_ZONE_SELECT_LIST}, t.* EXCLUDE (pickup_locationid, dropoff_locationid),
       'FHV' AS service_type, year(pickup_datetime) AS year, month(pickup_datetime) AS month
FROM ({STAGE_FHV_SQL}) t {_KNOWN_ZONE_JOINS}"""

ALL_FACTS_SQL = f"({TRIP_FACTS_SQL}) UNION ALL BY NAME ({FHV_FACTS_SQL})"

QUARTERLY_REVENUE_SQL = f"""
WITH sums AS (
    SELECT year(pickup_datetime) AS year, quarter(pickup_datetime) AS quarter, service_type,
           CAST(sum(total_amount) AS DECIMAL(28, 2)) AS quarterly_revenue
    FROM ({TRIP_FACTS_SQL}) GROUP BY ALL),
priors AS (SELECT year + 1 AS year, quarter, service_type, nullif(quarterly_revenue, 0) AS prior FROM sums)
SELECT sums.*, 100 * CAST(quarterly_revenue - prior AS DOUBLE) / prior AS yoy_growth,
       CAST(quarterly_revenue AS DOUBLE) / prior AS yoy_growth_fixed
FROM sums LEFT JOIN priors USING (year, quarter, service_type)"""

VALID_FARES_SQL = f"""
SELECT *, year(pickup_datetime) AS year, month(pickup_datetime) AS month, CAST(fare_amount AS DOUBLE) AS fare
FROM ({TRIP_FACTS_SQL}) WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type IN (1, 2)"""

MONTHLY_FARE_PERCENTILES_SQL = f"""
SELECT service_type, year, month,
       quantile_cont(fare, 0.9) AS pct90, quantile_cont(fare, 0.95) AS pct95, quantile_cont(fare, 0.97) AS pct97
FROM ({VALID_FARES_SQL}) GROUP BY ALL"""

ROUTE_TRAVEL_TIME_P90_SQL = f"""
SELECT year, month, pickup_zone, dropoff_zone, max(pct90) AS pct90
FROM (SELECT year, month, pickup_zone, dropoff_zone, pickup_locationid, dropoff_locationid,
             quantile_cont(CAST({seconds()} AS DOUBLE), 0.9) AS pct90
      FROM ({FHV_FACTS_SQL}) GROUP BY ALL)
GROUP BY ALL"""
