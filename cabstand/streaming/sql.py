"""DuckDB SQL equivalents of the message jobs' final results."""

from cabstand.functions.sql import json_value_sql, seconds, parse_id_sql
from cabstand.streaming.messages import MESSAGE_FIELDS

_JSON_FIELD_EXPRS = ", ".join(
    f"""{json_value_sql(f"json_extract(doc, '$.{name}')", data_type)} AS {name.lower()}"""
    for name, data_type in MESSAGE_FIELDS.items()
)
_DURATION_SECONDS = seconds("lpep_pickup_datetime", "lpep_dropoff_datetime")

DECODED_MESSAGES_SQL = f"""
WITH parsed AS (SELECT *, try_cast(payload AS JSON) AS outer_doc FROM trip_messages),
unwrapped AS (
    SELECT *, if(json_type(outer_doc) = 'VARCHAR', try_cast(json_extract_string(outer_doc, '$') AS JSON), outer_doc)
                  AS doc
    FROM parsed)
SELECT message_id, sent_at, if(json_type(doc) = 'OBJECT', 'ok', 'rejected') AS status, {_JSON_FIELD_EXPRS} FROM unwrapped"""

SLOW_TRIP_ALERTS_SQL = f"""
WITH history AS (
    SELECT {parse_id_sql("pulocationid")} AS pulocationid, {parse_id_sql("dolocationid")} AS dolocationid, {_DURATION_SECONDS} AS took
    FROM green_trips WHERE lpep_pickup_datetime < '2019-10-01' AND took > 0),
limits AS (
    SELECT pulocationid, dolocationid, list_sort(list(took))[(9 * count(*) + 9) // 10] AS p90_seconds
    FROM history GROUP BY ALL HAVING count(*) >= 5)
SELECT message_id, pulocationid, dolocationid, {_DURATION_SECONDS} AS duration_seconds, p90_seconds
FROM ({DECODED_MESSAGES_SQL}) JOIN limits USING (pulocationid, dolocationid) WHERE duration_seconds > p90_seconds"""

MESSAGE_DELAYS_SQL = f"""
SELECT CAST(sent_at AS DATE) AS sent_date, count(*) AS messages, count(*) FILTER (status <> 'ok') AS unreadable,
       count(*) FILTER (status = 'ok' AND delay IS NULL) AS no_time, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 3600) AS timely, count(*) FILTER (delay > 3600) AS late,
       quantile_cont(delay, 0.5) FILTER (delay >= 0) AS p50_delay,
       quantile_cont(delay, 0.95) FILTER (delay >= 0) AS p95_delay
FROM (SELECT *, (epoch_us(sent_at) - epoch_us(lpep_dropoff_datetime)) / 1e6 AS delay FROM ({DECODED_MESSAGES_SQL}))
GROUP BY ALL"""

LONGEST_ROUTE_SESSIONS_SQL = f"""
WITH pauses AS (
    SELECT pulocationid, dolocationid, lpep_dropoff_datetime AS ended,
           ended > lag(ended) OVER (PARTITION BY pulocationid, dolocationid ORDER BY ended) + INTERVAL 5 MINUTE
               AS paused
    FROM ({DECODED_MESSAGES_SQL}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND ended IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY pulocationid, dolocationid ORDER BY ended) AS run FROM pauses)
SELECT pulocationid, dolocationid, min(ended) AS first_dropoff, max(ended) AS last_dropoff, count(*) AS trips
FROM numbered GROUP BY pulocationid, dolocationid, run
ORDER BY trips DESC, first_dropoff, pulocationid, dolocationid LIMIT 10"""
