"""Strict JSON parsing. Values are stored as ``VARIANT`` to distinguish ``42``, ``42.0`` and ``"42"``."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, regexp_replace

from cabstand.functions.names import quote_identifier

# The key is random so that input data cannot spoof the envelope it is wrapped in for parsing.
_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "~"
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'corrupt')"""

# Maps the first three letters of a variant's Spark type name to its JSON type.
_JSON_KIND_BY_PREFIX = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}
_COMPATIBLE_KINDS = {
    "string": ("string",),
    "bigint": ("integer",),
    "double": ("integer", "number"),
    "boolean": ("boolean",),
}


def parse_json_strict(column: str, data_type: str) -> Column:
    """Parse a string as exactly one JSON value of ``data_type``, returning null otherwise.

    Plain ``from_json`` ignores content after the first value and returns partial results for malformed input.
    To detect both, the input is wrapped in an envelope that parses to exactly its own two entries only if
    the input is complete and has no trailing content.
    """
    return expr(_strict_parse_sql(quote_identifier(column), data_type))


def parse_fields(column: str, field_names: Sequence[str]) -> Column:
    """Extract ``field_names`` as a struct of variants, or null if the input is not exactly one JSON object.

    A value that a variant cannot represent (an object with duplicate keys) becomes null without affecting
    the other fields.
    """
    plain_schema, marked_schema = (
        ", ".join(f"{quote_identifier(prefix + name)}: string" for name in field_names)
        for prefix in ("", _STRING_MARKER)
    )
    field_exprs = (
        f"{_to_variant_sql(f'one.{quote_identifier(name)}', f'twin.{quote_identifier(_STRING_MARKER + name)}')} AS {quote_identifier(name)}"
        for name in field_names
    )
    zip_args_sql = f"array({_strict_parse_sql(quote_identifier(column), f'struct<{plain_schema}>')}), array({_strict_parse_sql(_mark_strings_sql(column), f'struct<{marked_schema}>')})"
    return expr(
        f"zip_with({zip_args_sql}, (one, twin) -> if(one IS NULL, NULL, struct({', '.join(field_exprs)})))[0]"
    )


def parse_records(column: str) -> Column:
    """Parse a JSON array of objects into maps of variants, or null if the input is not exactly one such array.

    Values are handled as in ``parse_fields``.
    """
    zip_args_sql = ", ".join(
        _strict_parse_sql(json_sql, "array<map<string, string>>")
        for json_sql in (quote_identifier(column), _mark_strings_sql(column))
    )
    variant_map_sql = f"transform_values(one, (name, value) -> {_to_variant_sql('value', f'twin[concat({_STRING_MARKER!r}, name)]')})"
    direct_parse_sql = _strict_parse_sql(
        quote_identifier(column), "array<map<string, variant>>"
    )
    return expr(
        f"coalesce({direct_parse_sql}, zip_with({zip_args_sql}, (one, twin) -> {variant_map_sql}))"
    )


def _strict_parse_sql(json_sql: str, data_type: str) -> str:
    envelope_sql = f"""concat('{{"{_SENTINEL}":{{"items":[', {json_sql}, '],"{_SENTINEL}":[]}}}}')"""
    parsed_sql = f"from_json({envelope_sql}, '{_SENTINEL} map<string, array<{data_type}>>, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid_sql = f"e.corrupt IS NULL AND size(e.{_SENTINEL}) = 2 AND e.{_SENTINEL}.{_SENTINEL} IS NOT NULL"
    items_sql = f"e.{_SENTINEL}.items"
    return f"transform(array({parsed_sql}), e -> CASE WHEN {is_valid_sql} AND size({items_sql}) = 1 THEN {items_sql}[0] END)[0]"


def _mark_strings_sql(column: str) -> str:
    """Build SQL that prefixes each JSON string with a marker, to identify strings once all values are read as text."""
    return f"""regexp_replace({quote_identifier(column)}, r'{_STRING_PATTERN}', '"{_STRING_MARKER}$1"')"""


def _to_variant_sql(value_sql: str, marked_value_sql: str) -> str:
    return f"if(startswith({marked_value_sql}, '{_STRING_MARKER}'), CAST({value_sql} AS VARIANT), try_parse_json({value_sql}))"


def _type_prefix_sql(column: str) -> str:
    return f"substring(schema_of_variant({quote_identifier(column)}), 1, 3)"


def json_kind(column: str, integers: bool = True) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``.

    If ``integers`` is true, a number with no decimal point or exponent that fits in 64 bits is reported as ``integer``.
    """
    kind_by_prefix = (
        _JSON_KIND_BY_PREFIX if integers else {**_JSON_KIND_BY_PREFIX, "BIG": "number"}
    )
    when_clauses = " ".join(
        f"WHEN '{prefix}' THEN '{kind}'" for prefix, kind in kind_by_prefix.items()
    )
    return expr(f"CASE {_type_prefix_sql(column)} {when_clauses} ELSE 'null' END")


def json_scalar(column: str, data_type: str) -> Column:
    """Cast a variant to ``string``, ``bigint``, ``double`` or ``boolean``; null if its JSON type is incompatible."""
    compatible_prefixes = ", ".join(
        f"'{prefix}'"
        for prefix, kind in _JSON_KIND_BY_PREFIX.items()
        if kind in _COMPATIBLE_KINDS[data_type]
    )
    cast_sql = f"try_cast({quote_identifier(column)} AS {data_type})"
    return expr(
        f"CASE WHEN {_type_prefix_sql(column)} IN ({compatible_prefixes}) THEN {cast_sql} END"
    )


def snake_case(name: Column | str) -> Column:
    """Convert a field name to snake_case, so that ``tripPickupDateTime`` and ``Trip_Pickup_DateTime`` match."""
    return lower(regexp_replace(name, "([a-z0-9])([A-Z])", "$1_$2"))
