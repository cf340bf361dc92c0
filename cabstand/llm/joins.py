"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, count, desc, expr

from cabstand.llm.steps import materialize
from cabstand.operators.lookups import is_small

# The tables joined here are materialized and keyed by incompressible hashes, so this is at most half a million rows.
SMALL_BYTES = 4 * 1024 * 1024
HOT_ROWS = 1_000
MAX_HOT_KEYS = 5_000
BLOOM_FILTER_WORDS = 1 << 19


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    return is_small(df, SMALL_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; otherwise leave it for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a DataFrame of per-document results that is joined back to the corpus.

    It grows with the corpus, so it is never broadcast. A hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def bloom_prefilter(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the ``rows`` whose keys are in ``keys_df``, plus some false positives, without shuffling ``rows``.

    The Bloom filter has at most ``num_words`` 64-bit words and each key sets three bits in one word, so the
    broadcast size is bounded regardless of the key count. At two keys per word, the false positive rate is a few
    per thousand; once the filter saturates, every row passes.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({hash_sql}, {num_words:d})")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bitwise_not(bit_or(bit_mask)).alias("_unset")
    )
    return rows.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_unset")) == 0),
        "semi",
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup_df`` that has one row per key; ``how`` is inner or left.

    Small lookup tables are broadcast, and larger ones use ``skew_join``.
    """
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return skew_join(rows, lookup_df, keys, how, size)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Perform a ``lookup_join`` as a shuffle join, handling hot keys separately to avoid skew.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys use a broadcast join, so only less frequent keys are
    shuffled. ``size`` names a column of ``lookup_df`` that holds the row count per key; if it is omitted, the
    counts are computed from ``rows``.
    """
    keys = list(keys)
    key_counts_df = (
        lookup_df.select(*keys, col(size).alias("count"))
        if size
        else rows.groupBy(*keys).count()
    )
    hash_sql = f"xxhash64({', '.join(keys)})"
    hot_keys_df = (
        key_counts_df.filter(col("count") > HOT_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_hashes = [str(row[0]) for row in hot_keys_df.selectExpr(hash_sql).collect()]
    if not hot_hashes:
        return rows.join(lookup_df, keys, how)
    is_hot = expr(f"{hash_sql} IN ({', '.join(hot_hashes)})")
    hot_joined_df = rows.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return rows.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_joined_df)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add ``group_size`` and ``aggregates`` to each row. Unlike a window, this lets a group span partitions."""
    groups_df = materialize(
        rows.groupBy(*keys).agg(count("*").alias("group_size"), *aggregates)
    )
    return lookup_join(rows, groups_df, keys, size="group_size")
