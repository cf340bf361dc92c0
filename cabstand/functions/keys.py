"""Hash keys that identify trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, md5

from cabstand.functions.names import quote_identifier


def _canonical_text_sql(column: str, data_type: str) -> str:
    cast_sql = f"CAST({quote_identifier(column)} AS STRING)"
    if data_type.startswith("decimal") and not data_type.endswith(",0)"):
        return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {cast_sql}))"
    return cast_sql


def fingerprint(fields: Mapping[str, str], separator: str = "") -> Column:
    """Return the lowercase hex MD5 of ``fields``, a mapping of column names to types.

    Nulls are hashed as empty strings and decimals drop trailing zeros, so ``5`` and ``5.00`` have the same hash.
    Without a separator, location pairs such as (1, 23) and (12, 3) collide; this is the default for
    compatibility with the fingerprints in existing tables.
    """
    values_sql = ", ".join(
        f"coalesce({_canonical_text_sql(name, data_type)}, '')"
        for name, data_type in fields.items()
    )
    return md5(concat_ws(separator, expr(f"array({values_sql})")))


def trip_id(vendor_column: str, pickup_column: str) -> Column:
    """Return the surrogate key of a staged trip.

    Timestamps never contain the separator, so distinct vendor and pickup pairs produce distinct hash inputs.
    """
    return expr(
        f"md5(concat({quote_identifier(vendor_column)}, '|', coalesce(CAST({quote_identifier(pickup_column)} AS STRING), '')))"
    )


def key_hash(columns: Sequence[str]) -> Column:
    """Return a null-aware 64-bit hash of ``columns``; plain ``xxhash64`` skips nulls."""
    hash_args_sql = ", ".join(
        f"{quote_identifier(name)}, {quote_identifier(name)} IS NULL"
        for name in columns
    )
    return expr(f"xxhash64({hash_args_sql})")
