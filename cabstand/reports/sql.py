"""DuckDB SQL equivalents of the reports, using their default parameters."""

from cabstand.functions.sql import month_start_sql, seconds, parse_id_sql
from cabstand.ingest.sql import PAGED_RIDES_SQL
from cabstand.models.sql import (
    ALL_FACTS_SQL,
    MONTHLY_FARE_PERCENTILES_SQL,
    QUARTERLY_REVENUE_SQL,
    ROUTE_TRAVEL_TIME_P90_SQL,
    TRIP_FACTS_SQL,
    VALID_FARES_SQL,
)

_ZONE_JOINS = f"""LEFT JOIN taxi_zones a ON a.locationid = {parse_id_sql("pulocationid")}
LEFT JOIN taxi_zones b ON b.locationid = {parse_id_sql("dolocationid")}"""

_YELLOW_DURATION_SECONDS = seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")

DISTANCE_SEGMENTS_SQL = f"""
SELECT count(*) FILTER (miles <= 1) AS up_to_1_mile,
       count(*) FILTER (miles > 1 AND miles <= 3) AS from_1_to_3_miles,
       count(*) FILTER (miles > 3 AND miles <= 7) AS from_3_to_7_miles,
       count(*) FILTER (miles > 7 AND miles <= 10) AS from_7_to_10_miles,
       count(*) FILTER (miles > 10) AS over_10_miles
FROM (SELECT trip_distance AS miles FROM green_trips
      WHERE {month_start_sql("lpep_pickup_datetime")} = '2019-10-01' AND {month_start_sql("lpep_dropoff_datetime")} = '2019-10-01')"""

TRIP_TIME_BOUNDS_SQL = """
SELECT filename, min(started) AS min_pickup, max(started) AS max_pickup,
       min(ended) AS min_dropoff, max(ended) AS max_dropoff
FROM (SELECT filename, lpep_pickup_datetime AS started, lpep_dropoff_datetime AS ended FROM green_trips)
GROUP BY ALL"""

TRIPS_PER_MONTH_SQL = f"""
SELECT filename, {month_start_sql("lpep_pickup_datetime")} AS pickup_month, count(*) AS records
FROM green_trips GROUP BY ALL"""

LONGEST_DISTANCE_TRIP_SQL = """
SELECT CAST(min(lpep_pickup_datetime) AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance = (SELECT max(trip_distance) FROM green_trips) GROUP BY trip_distance"""

HIGH_REVENUE_ZONES_SQL = f"""
SELECT a.zone, CAST(sum(t.total_amount) AS DECIMAL(28, 2)) AS total_amount
FROM green_trips t {_ZONE_JOINS}
WHERE CAST(lpep_pickup_datetime AS DATE) = '2019-10-18' GROUP BY a.zone HAVING sum(t.total_amount) > 13000"""

LARGEST_TIP_SQL = f"""
SELECT a.zone AS pickup_zone, tip_amount, b.zone AS dropoff_zone
FROM green_trips {_ZONE_JOINS}
WHERE {month_start_sql("lpep_pickup_datetime")} = '2019-10-01' AND tip_amount IS NOT NULL AND a.zone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.zone ORDER BY tip_amount DESC, b.zone NULLS LAST) = 1"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT count(*) AS records, count(DISTINCT pulocationid) AS pickup_locations FROM yellow_parquet_trips"""

ZERO_FARE_TRIPS_SQL = (
    "SELECT count(*) FILTER (abs(fare_amount) = 0) AS trips FROM yellow_parquet_trips"
)

ACTIVE_VENDORS_SQL = """
SELECT vendorid FROM yellow_parquet_trips
WHERE tpep_dropoff_datetime >= '2024-03-01 00:00:00' AND tpep_dropoff_datetime <= '2024-03-15 00:00:00'
GROUP BY vendorid"""

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS started, count(*) FILTER (CAST(tpep_dropoff_datetime AS DATE) = '2024-10-15') AS started_and_ended
FROM yellow_parquet_trips WHERE CAST(tpep_pickup_datetime AS DATE) = '2024-10-15'"""

LONGEST_DURATION_HOURS_SQL = f"SELECT max({_YELLOW_DURATION_SECONDS}) // 3600 AS longest_trip_hours FROM yellow_parquet_trips"

TRIPS_WITH_ZONES_AND_DURATIONS_SQL = f"""
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       {parse_id_sql("pulocationid")} AS pickup_locationid, a.borough AS pickup_borough, a.zone AS pickup_zone,
       {parse_id_sql("dolocationid")} AS dropoff_locationid, b.borough AS dropoff_borough, b.zone AS dropoff_zone,
       {_YELLOW_DURATION_SECONDS} AS duration_seconds,
       date_sub('minute', date_trunc('minute', tpep_pickup_datetime), date_trunc('minute', tpep_dropoff_datetime))
           AS minute_boundaries,
       {_YELLOW_DURATION_SECONDS} // 3600 AS whole_hours
FROM yellow_trips {_ZONE_JOINS}"""

LONGEST_PICKUP_STREAKS_SQL = f"""
WITH moments AS (
    SELECT {parse_id_sql("pulocationid")} AS pickup_locationid, tpep_pickup_datetime AS moment, count(*) AS n
    FROM yellow_trips WHERE pickup_locationid IS NOT NULL AND moment IS NOT NULL GROUP BY ALL),
pauses AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY pickup_locationid ORDER BY moment) + INTERVAL 5 MINUTE AS paused
    FROM moments),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY pickup_locationid ORDER BY moment) AS streak FROM pauses),
streaks AS (
    SELECT pickup_locationid, CAST(sum(n) AS BIGINT) AS trips, min(moment) AS first_pickup, max(moment) AS last_pickup
    FROM numbered GROUP BY pickup_locationid, streak)
SELECT pickup_locationid, count(*) OVER (PARTITION BY pickup_locationid) AS sessions, trips, first_pickup, last_pickup
FROM streaks QUALIFY row_number() OVER (PARTITION BY pickup_locationid ORDER BY trips DESC, first_pickup) = 1"""

FHV_BASE_ACTIVITY_SQL = f"""
SELECT base, {month_start_sql()} AS pickup_month, count(*) AS trips, count(sr_flag) AS shared_trips,
       count(*) FILTER (upper(trim(affiliated_base_number, ' ')) NOT IN ('', base)) AS other_base_trips,
       count(*) FILTER (a.borough <> 'Unknown' AND b.borough <> 'Unknown') AS located_trips
FROM (SELECT *, upper(trim(dispatching_base_num, ' ')) AS base FROM fhv_trips) {_ZONE_JOINS}
WHERE base <> '' GROUP BY ALL"""

AVERAGE_TRIP_MINUTES_SQL = f"""
SELECT count(length) AS rides, avg(length) AS average_minutes
FROM (SELECT date_sub('minute', date_trunc('minute', trip_pickup_date_time),
                      date_trunc('minute', trip_dropoff_date_time)) AS length
      FROM ({PAGED_RIDES_SQL}))"""

RECENT_TRIPS_SQL = (
    f"SELECT * FROM ({TRIP_FACTS_SQL}) WHERE pickup_datetime >= '2021-07-01'"
)

TRIPS_WITH_FARE_PERCENTILES_SQL = f"""
SELECT service_type, vendorid, pickup_datetime, fare_amount, quantile_cont(fare, 0.9) OVER peers AS pct90,
       quantile_cont(fare, 0.95) OVER peers AS pct95, quantile_cont(fare, 0.97) OVER peers AS pct97
FROM ({VALID_FARES_SQL}) WINDOW peers AS (PARTITION BY service_type, year, month)"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT service_type, pickup_zone, {month_start_sql()} AS revenue_month, count(*) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(28, 2)) AS fare_amount, CAST(sum(tip_amount) AS DECIMAL(28, 2)) AS tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28, 2)) AS tolls_amount,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_amount,
       avg(passenger_count) AS avg_passenger_count, avg(trip_distance) AS avg_trip_distance
FROM ({TRIP_FACTS_SQL}) GROUP BY ALL"""

BOROUGH_FLOWS_BY_SERVICE_SQL = f"""
SELECT {month_start_sql()} AS pickup_month, pickup_borough, dropoff_borough,
       count(*) FILTER (service_type = 'Green') AS green_count,
       count(*) FILTER (service_type = 'Yellow') AS yellow_count,
       count(*) FILTER (service_type = 'FHV') AS fhv_count,
       count(*) FILTER (service_type = 'FHV') / count(*) AS fhv_share
FROM ({ALL_FACTS_SQL}) GROUP BY ALL"""

BUSIEST_ROUTES_PER_MONTH_SQL = f"""
SELECT service_type, pickup_month,
       row_number() OVER (PARTITION BY service_type, pickup_month
                          ORDER BY trips DESC, pickup_locationid, dropoff_locationid) AS place,
       pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, trips
FROM (SELECT service_type, {month_start_sql()} AS pickup_month, pickup_locationid, dropoff_locationid,
             pickup_zone, dropoff_zone, count(*) AS trips
      FROM ({ALL_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

HOURLY_ZONE_DEMAND_SQL = f"""
SELECT pickup_locationid, isodow(pickup_datetime) AS pickup_weekday, hour(pickup_datetime) AS pickup_hour,
       count(*) AS trips, median(CAST({seconds()} AS DOUBLE)) FILTER ({seconds()} > 0) AS median_seconds
FROM ({ALL_FACTS_SQL}) WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH trips AS (FROM ({ALL_FACTS_SQL}) WHERE dropoff_datetime > pickup_datetime),
changes AS (
    SELECT service_type, pickup_datetime AS moment, 1 AS change FROM trips
    UNION ALL SELECT service_type, dropoff_datetime, -1 FROM trips
    UNION ALL SELECT service_type, CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP), 0 FROM trips),
moments AS (
    SELECT service_type, moment, count(*) FILTER (change = 1) AS started,
           CAST(sum(sum(change)) OVER (PARTITION BY service_type ORDER BY moment) AS BIGINT) AS under_way
    FROM changes GROUP BY service_type, moment)
SELECT service_type, CAST(moment AS DATE) AS trip_date, CAST(sum(started) AS BIGINT) AS trips_started,
       first(under_way - started ORDER BY moment) AS carried_over, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM moments GROUP BY ALL HAVING trips_started > 0"""

PAYMENT_AND_TIP_MIX_SQL = f"""
SELECT service_type, pickup_month, payment_type_description, trips,
       trips / sum(trips) OVER (PARTITION BY service_type, pickup_month) AS trip_share, tips / fares AS tip_rate
FROM (SELECT service_type, {month_start_sql()} AS pickup_month, payment_type_description, count(*) AS trips,
             CAST(sum(tip_amount) FILTER (fare_amount > 0 AND tip_amount >= 0) AS DOUBLE) AS tips,
             CAST(sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount >= 0) AS DOUBLE) AS fares
      FROM ({TRIP_FACTS_SQL}) GROUP BY ALL)"""

REVENUE_FOR_YEARS_SQL = f"""
SELECT * FROM ({QUARTERLY_REVENUE_SQL}) WHERE year BETWEEN 2019 AND 2020 ORDER BY service_type, year, quarter"""

FARE_PERCENTILES_FOR_MONTH_SQL = f"""
SELECT * EXCLUDE (year, month) FROM ({MONTHLY_FARE_PERCENTILES_SQL}) WHERE year = 2020 AND month = 4"""

NTH_SLOWEST_DESTINATION_SQL = f"""
SELECT * EXCLUDE (year, month) FROM ({ROUTE_TRAVEL_TIME_P90_SQL}) WHERE year = 2019 AND month = 11
QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY round(pct90, 6) DESC NULLS LAST, dropoff_zone) = 2"""
