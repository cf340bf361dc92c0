"""Load semi-structured JSON records into tables with automatic schema evolution.

* A new field becomes a new column, using its most common value type. Fields that are always null are skipped.
* Fields map to the same column only if their snake_case names match. Characters that are invalid in a column name
  or would cause a collision are escaped as ``u`` plus their hex code: ``fare$`` becomes ``fareu0024``.
* A value incompatible with its column's type goes to a fallback column, ``<column>__as_<type>``, so no data is lost.
* Nested objects are flattened into columns named ``<field>__<inner field>``.
* An array becomes a child table ``<table>__<field>``. Its rows contain the parent key and their position in the
  array, ``item_no_<depth>``. Elements that are not objects are stored under ``value``.

Loads are append-only and idempotent: existing rows are never rewritten, and existing keys are skipped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, posexplode, when

from cabstand.feeds import TIMESTAMP_TYPE
from cabstand.functions.json_values import json_kind, json_scalar, snake_case
from cabstand.functions.parsing import parse_text
from cabstand.storage.scratch import materialize, scratch_scope
from cabstand.storage.warehouse import Warehouse

_SCALAR_TYPES = {
    "string": "string",
    "time": TIMESTAMP_TYPE,
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
}
_WIDENS_FROM = {"double": "bigint", "string": TIMESTAMP_TYPE}
_OBJECT_TYPE = "map<string, variant>"
# Matches invalid characters and the start of anything resembling an escape sequence, separator or reserved suffix.
_ESCAPE_PATTERN = re.compile(
    rf"[^a-z0-9_]|u(?=[0-9a-f]{{4}})|\A_|_\Z|(?<=_)_|\A(?=(?:as_(?:{'|'.join(_SCALAR_TYPES.values())}))\Z)a"
)


@dataclass(frozen=True)
class _Field:
    """A distinct combination of source field name and JSON type. ``path`` locates it within nested objects."""

    path: tuple[str, ...]
    column: str
    kind: str
    records: int


@scratch_scope()
def load_records(
    warehouse: Warehouse,
    name: str,
    records: DataFrame,
    key: Sequence[str],
    max_fields: int | None = None,
) -> dict[str, dict[str, str]]:
    """Append records, each with a unique ``key`` and a ``fields`` map, to the table ``name`` and its child tables.

    Returns the names and types of the columns added to each table. ``max_fields`` guards against sources that
    use data values as field names: ``ValueError`` is raised if a table's non-key column count would exceed it.
    """
    records = materialize(records)
    fields = _discover_fields(records)
    table = warehouse.table(name)
    is_new = not table.has_files()
    table.create(records.select(*key).schema if is_new else table.read().schema)
    existing_df = table.read()
    existing_columns = dict(existing_df.dtypes)

    column_mapping = _map_fields_to_columns(
        [field for field in fields if field.kind in _SCALAR_TYPES],
        existing_columns,
        key,
    )
    new_columns = {
        column: data_type
        for column, data_type in column_mapping
        if column not in existing_columns
    }
    if (
        max_fields is not None
        and len(existing_columns) + len(new_columns) - len(key) > max_fields
    ):
        raise ValueError(f"{name} would have more than {max_fields} different fields")
    table.add_columns(new_columns)
    table.append(
        _project(records, column_mapping, key).join(
            existing_df.select(*key), list(key), "left_anti"
        )
    )

    schema_changes = {
        name: {**existing_columns, **new_columns} if is_new else new_columns
    }
    arrays_by_column = defaultdict(list)
    for field in fields:
        if field.kind == "array":
            arrays_by_column[field.column].append(
                _get_value_at(field.path).try_cast("array<variant>")
            )
    for column, array_exprs in arrays_by_column.items():
        position_column = f"item_no_{sum(key_column.startswith('item_no_') for key_column in key) + 1}"
        items_df = _explode_list_items(
            records, coalesce(*array_exprs), key, position_column
        )
        schema_changes |= load_records(
            warehouse,
            f"{name}__{column}",
            items_df,
            [*key, position_column],
            max_fields,
        )
    return schema_changes


def _get_value_at(path: Sequence[str]) -> Column:
    return _get_object_at(path[:-1])[path[-1]]


def _get_object_at(path: Sequence[str]) -> Column:
    return _get_value_at(path).try_cast(_OBJECT_TYPE) if path else col("fields")


def _with_kinds(df: DataFrame, variant_columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_kind`` with each variant column's JSON type. Valid timestamp strings are classified as ``time``."""
    text_exprs = {
        f"{name}_text": json_scalar(name, "string") for name in variant_columns
    }
    kind_exprs = {
        f"{name}_kind": when(
            parse_text(f"{name}_text", TIMESTAMP_TYPE).isNotNull(), "time"
        ).otherwise(json_kind(name))
        for name in variant_columns
    }
    return df.withColumns(text_exprs).withColumns(kind_exprs)


def _discover_fields(records: DataFrame) -> list[_Field]:
    """Return all top-level and nested object fields. Only aggregated counts are collected to the driver."""
    fields: list[_Field] = []
    pending_objects = [((), "")]
    while pending_objects:
        path, prefix = pending_objects.pop()
        field_counts = (
            _with_kinds(records.select(explode(_get_object_at(path))), ["value"])
            .groupBy("key", "value_kind")
            .count()
            .withColumn("column", snake_case("key"))
            .collect()
        )
        child_fields = [
            _Field((*path, name), prefix + _escape_name(column), kind, n)
            for name, kind, n, column in sorted(field_counts)
        ]
        pending_objects += [
            (field.path, f"{field.column}__")
            for field in child_fields
            if field.kind == "object"
        ]
        fields += child_fields
    return fields


def _escape_name(name: str) -> str:
    """Encode a name without collisions, using only lowercase letters, digits and single inner underscores."""

    def escape_match(match: re.Match) -> str:
        return "u" + match[0].encode("utf-16-be").hex("u", 2)

    return _ESCAPE_PATTERN.sub(escape_match, name) or "_"


def _map_fields_to_columns(
    scalar_fields: Sequence[_Field],
    existing_columns: Mapping[str, str],
    key: Sequence[str],
) -> dict[tuple[str, str], list[_Field]]:
    """Map each target column's name and type to the source fields that populate it."""
    type_counts: dict[str, Counter] = defaultdict(Counter)
    for field in scalar_fields:
        type_counts[field.column][_SCALAR_TYPES[field.kind]] += field.records
    column_mapping = defaultdict(list)
    for field in scalar_fields:
        column = f"{field.column}__field" if field.column in key else field.column
        target_type = existing_columns.get(column) or _infer_dominant_type(
            type_counts[field.column]
        )
        source_type = _SCALAR_TYPES[field.kind]
        is_compatible = source_type in (target_type, _WIDENS_FROM.get(target_type))
        column_mapping[
            (
                (column, target_type)
                if is_compatible
                else (f"{column}__as_{source_type}", source_type)
            )
        ].append(field)
    return column_mapping


def _infer_dominant_type(type_counts: Counter) -> str:
    dominant_type = max(sorted(type_counts), key=type_counts.get)
    return (
        "double"
        if dominant_type == "bigint" and "double" in type_counts
        else dominant_type
    )


def _project(
    records: DataFrame,
    column_mapping: Mapping[tuple[str, str], list[_Field]],
    key: Sequence[str],
) -> DataFrame:
    paths = sorted(
        {field.path for fields in column_mapping.values() for field in fields}
    )
    aliases = {path: f"_value_{index}" for index, path in enumerate(paths)}
    values_df = records.withColumns(
        {alias: _get_value_at(path) for path, alias in aliases.items()}
    )
    select_exprs = []
    for (column, data_type), fields in column_mapping.items():
        when_clauses = " ".join(
            f"WHEN {aliases[field.path]}_kind = '{field.kind}' THEN CAST({aliases[field.path]} AS {data_type})"
            for field in fields
        )
        select_exprs.append(f"CASE {when_clauses} END AS `{column}`")
    return _with_kinds(values_df, list(aliases.values())).selectExpr(
        *key, *select_exprs
    )


def _explode_list_items(
    records: DataFrame, items: Column, key: Sequence[str], position_column: str
) -> DataFrame:
    return records.select(*key, posexplode(items).alias("place", "item")).selectExpr(
        *key,
        f"bigint(place + 1) AS {position_column}",
        f"coalesce(try_cast(item AS {_OBJECT_TYPE}), map('value', item)) AS fields",
    )
