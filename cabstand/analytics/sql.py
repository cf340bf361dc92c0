"""DuckDB reference queries for the fare model and the edges of the shortest-path graph."""

from cabstand.functions.sql import seconds
from cabstand.models.sql import ALL_FACTS_SQL, TRIP_FACTS_SQL

FARE_MODEL_SQL = f"""
WITH metered AS (
    SELECT service_type, CAST(trip_distance AS DOUBLE) AS x, {seconds()} / 60 AS y, CAST(fare_amount AS DOUBLE) AS z,
           pickup_datetime < '2020-01-01' AS trains
    FROM ({TRIP_FACTS_SQL})
    WHERE ratecodeid = 1 AND z > 0 AND z <= 500 AND x > 0 AND x <= 100 AND y BETWEEN 1 AND 180),
slopes AS (
    SELECT service_type, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z,
           (regr_slope(z, x) - regr_slope(y, x) * regr_slope(z, y)) / (1 - pow(corr(x, y), 2)) AS per_mile,
           (regr_slope(z, y) - regr_slope(x, y) * regr_slope(z, x)) / (1 - pow(corr(x, y), 2)) AS per_minute
    FROM metered WHERE trains GROUP BY service_type
    HAVING min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) < 1 - 1e-12),
fits AS (SELECT *, mean_z - per_mile * mean_x - per_minute * mean_y AS intercept FROM slopes)
SELECT service_type, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS test_rows,
       intercept, per_mile, per_minute,
       sqrt(avg(pow(z - intercept - per_mile * x - per_minute * y, 2)) FILTER (NOT trains)) AS test_rmse
FROM metered LEFT JOIN fits USING (service_type) GROUP BY service_type, intercept, per_mile, per_minute"""

ZONE_LEGS_SQL = f"""
SELECT pickup_locationid AS from_locationid, dropoff_locationid AS to_locationid,
       median(CAST({seconds()} AS DOUBLE)) AS direct_seconds
FROM ({ALL_FACTS_SQL}) WHERE pickup_locationid <> dropoff_locationid AND {seconds()} > 0
GROUP BY ALL HAVING count(*) >= 3"""
