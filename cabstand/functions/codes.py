"""Decoding and normalization of the feeds' code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cabstand.feeds import PAYMENT_TYPES
from cabstand.functions.names import quote_identifier


def payment_description(column: str) -> Column:
    """Map a payment code to its description, or ``EMPTY`` for null and undocumented codes."""
    when_clauses = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in PAYMENT_TYPES.items()
    )
    return expr(f"CASE {quote_identifier(column)} {when_clauses} ELSE 'EMPTY' END")


def normalize_base_number(column: str) -> Column:
    """Trim and uppercase a for-hire base number, returning null if it is blank."""
    return expr(f"nullif(upper(trim({quote_identifier(column)})), '')")
