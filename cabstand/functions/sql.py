"""DuckDB SQL fragments shared by the reference queries in each package's ``sql`` module.

The reference queries compute expected results without Spark, over views named after the raw tables. The tests
compare them with the Spark output.
"""

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_id_sql(expr: str) -> str:
    """Build SQL that parses a string id as a bigint."""
    trimmed_sql = (
        f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    )
    return f"(CASE WHEN regexp_full_match({trimmed_sql}, '{INTEGER_PATTERN}') THEN try_cast({trimmed_sql} AS BIGINT) END)"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless the format matches exactly."""
    parsed_sql = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN strftime({parsed_sql}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed_sql}) > 0 THEN {parsed_sql} END)"


def cast_field_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a CSV field to its Spark type."""
    if data_type == "string":
        return expr
    if data_type == "timestamp_ntz":
        return parse_timestamp_sql(expr)
    pattern = INTEGER_PATTERN if data_type in ("int", "bigint") else DECIMAL_PATTERN
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END)"


def seconds(start: str = "pickup_datetime", end: str = "dropoff_datetime") -> str:
    """Build SQL for the seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def month_start_sql(timestamp: str = "pickup_datetime") -> str:
    """Build SQL that truncates a timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def json_value_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a JSON value to its Spark type, yielding null if its JSON type is incompatible."""
    compatible_types = {
        "bigint": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }.get(data_type, "'VARCHAR'")
    extracted_sql = f"(CASE WHEN json_type({expr}) IN ({compatible_types}) THEN json_extract_string({expr}, '$') END)"
    return (
        parse_timestamp_sql(extracted_sql)
        if data_type == "timestamp_ntz"
        else f"try_cast({extracted_sql} AS {data_type})"
    )
