"""DuckDB SQL equivalents of the CSV line audits and the paginated source queries."""

from cabstand.feeds import CSV_FEEDS, Feed
from cabstand.functions.sql import json_value_sql, cast_field_sql
from cabstand.ingest.rides import RIDE_COLUMNS

SPLIT_LINES_SQL = r"""
SELECT *, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda f: replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"?', '')
) AS fields
FROM trip_csv_lines"""


def parsed_lines_sql(feed: Feed) -> str:
    """Build a query that parses a feed's data lines into typed fields, ``field_count``, ``bad_field`` and ``problem``."""
    raw_exprs = [
        f"nullif(fields[{position}], '')" for position in range(1, len(feed.fields) + 1)
    ]
    cast_exprs = [
        f"{cast_field_sql(raw_expr, data_type)} AS {name}"
        for raw_expr, (name, data_type) in zip(raw_exprs, feed.fields.items())
    ]
    invalid_conditions = [
        f"{raw_expr} IS NOT NULL AND {name} IS NULL"
        for raw_expr, name in zip(raw_exprs, feed.fields)
    ]
    return rf"""
SELECT *, CASE WHEN field_count >= {len(raw_exprs)} THEN CAST(list_position([{", ".join(invalid_conditions)}], true) AS BIGINT) END
              AS bad_field,
       CASE WHEN field_count < {len(raw_exprs)} THEN 'too_few_fields' WHEN bad_field > 0 THEN 'bad_value'
            WHEN field_count > {len(raw_exprs)} THEN 'surplus_fields' END AS problem
FROM (SELECT filename, line_no, line_text, fields, len(fields) AS field_count, {", ".join(cast_exprs)}
      FROM ({SPLIT_LINES_SQL})
      WHERE line_no <> 1 AND regexp_full_match(filename, '{feed.service}_tripdata_\d{{4}}-(0[1-9]|1[0-2])\.csv'))"""


FAULTY_CSV_LINES_SQL = " UNION ALL ".join(
    f"""SELECT filename, line_no, problem, field_count, bad_field, line_text
        FROM ({parsed_lines_sql(feed)}) WHERE problem IS NOT NULL"""
    for feed in CSV_FEEDS
)

INFERRED_CSV_SCHEMA_SQL = f"""
WITH cells AS (
    SELECT filename, line_no, len(fields) AS width, unnest(fields) AS text, generate_subscripts(fields, 1) AS column_no
    FROM ({SPLIT_LINES_SQL})),
tallies AS (
    SELECT filename, column_no, head.text AS column_name, count(nullif(cell.text, '')) AS filled_values,
           count(*) FILTER (cell.text = '') AS empty_values, count({cast_field_sql("cell.text", "bigint")}) AS integers,
           count({cast_field_sql("cell.text", "double")}) AS numbers,
           count({cast_field_sql("cell.text", "timestamp_ntz")}) AS times
    FROM (FROM cells WHERE line_no = 1) head LEFT JOIN (FROM cells WHERE line_no <> 1) cell
        USING (filename, width, column_no)
    GROUP BY ALL)
SELECT filename, column_no, column_name,
       CASE filled_values WHEN 0 THEN 'string' WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
            WHEN times THEN 'timestamp' ELSE 'string' END AS inferred_type,
       filled_values, empty_values
FROM tallies"""

_RECORDS_CTE = """
pages AS (SELECT page_no, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM ride_pages),
arrays AS (SELECT page_no, json_extract(doc, '$[*]') AS items FROM pages WHERE json_type(doc) = 'ARRAY'),
records AS (
    SELECT page_no, generate_subscripts(items, 1) AS record_no, unnest(items) AS record FROM arrays
    WHERE NOT EXISTS (FROM arrays empty WHERE len(empty.items) = 0 AND empty.page_no <= arrays.page_no)
      AND len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)),
fields AS (
    SELECT page_no, record_no, field_name, json_extract(record, '/' || field_name) AS value,
           lower(regexp_replace(field_name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS column_name
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM records))"""

_RIDE_VALUES = ", ".join(
    f"any_value({json_value_sql('value', data_type)}) FILTER (column_name = '{name}') AS {name}"
    for name, data_type in RIDE_COLUMNS.items()
)

PAGED_RIDES_SQL = f"""
WITH {_RECORDS_CTE}
SELECT page_no, record_no, {_RIDE_VALUES} FROM records LEFT JOIN fields USING (page_no, record_no) GROUP BY ALL"""

RIDE_FIELD_INVENTORY_SQL = f"""
WITH {_RECORDS_CTE}
SELECT field_name,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(json_type(value)) END AS json_kind,
       column_name, count(*) AS records, min(page_no) AS first_page, max(page_no) AS last_page
FROM fields GROUP BY ALL"""
